"""Exceptions that callers may want to handle."""


class UnknownNameError(ValueError):
    """Raised when a universe or series group is not in its catalogue."""


class ValidationError(ValueError):
    """Raised when input fails strict validation, for example because a price column is missing."""


class MissingTableError(FileNotFoundError):
    """Raised when a table that a job depends on is missing or empty."""


class MissingModelError(FileNotFoundError):
    """Raised when a model required for scoring has not been saved."""


class NotFittedError(RuntimeError):
    """Raised when a classifier is used before it has been fitted."""
