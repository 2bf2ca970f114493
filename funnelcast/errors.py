"""Exceptions raised by funnelcast jobs."""


class FunnelcastError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SettingsError(FunnelcastError, ValueError):
    """A setting or option has an invalid value."""


class MissingInputError(FunnelcastError, FileNotFoundError):
    """A required table, dataset or model bundle does not exist."""


class MissingColumnsError(FunnelcastError, ValueError):
    """An input lacks required columns."""


class DataQualityError(FunnelcastError, ValueError):
    """An input has data quality problems that would make the result unreliable."""
