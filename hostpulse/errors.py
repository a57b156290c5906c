"""Exceptions that callers may want to handle separately."""


class NotFittedError(ValueError):
    """Raised when a detector is used for scoring, or saved, before it is trained or calibrated."""


class NotEnoughDataError(ValueError):
    """Raised when the input has no rows, or no complete window, to fit a model on."""
