"""Exceptions for job failures that users can act on."""


class RaceformError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingTableError(RaceformError):
    """A required table does not exist."""


class DataQualityError(RaceformError):
    """A critical data quality check failed."""


class ModelInputError(RaceformError):
    """The input data is unsuitable for training or lacks a feature required by a saved model."""
