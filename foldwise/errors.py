"""Exceptions that callers can catch separately from a generic ``ValueError``."""


class NotFittedError(ValueError):
    """Raised when an operation that requires fitted state is called on an unfitted object."""


class EmptyFoldError(ValueError):
    """Raised when a cross-validation fold has no rows."""


class NoTrainingValueError(ValueError):
    """Raised when a feature has only missing values in the training data."""

    def __init__(self, column: str):
        super().__init__(f"Feature {column!r} has no training value")
