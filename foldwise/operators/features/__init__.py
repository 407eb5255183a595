"""Feature preprocessing: fit once on training data, then apply to any DataFrame."""
