"""End-to-end jobs composed from operators: training, scoring and model selection."""
