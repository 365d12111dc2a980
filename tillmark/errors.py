"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised when a data quality check fails, stopping the job before any output is published."""


class ConfigurationError(RuntimeError):
    """Raised when a required setting is missing."""
