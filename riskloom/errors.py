"""Exceptions for expected job failures."""


class RiskloomError(Exception):
    """Base class for riskloom exceptions."""


class MissingInputError(RiskloomError):
    """Raised when a required table, file, column or model is missing."""


class DataCheckError(RiskloomError):
    """Raised when data fails a validation check that downstream steps rely on."""
