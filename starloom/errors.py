"""Exceptions raised when a job cannot proceed."""


class StarloomError(Exception):
    """Base class for this library's exceptions."""


class ConfigurationError(StarloomError):
    """A required setting is missing or invalid."""


class SchemaMismatch(StarloomError):
    """A table or file does not match its declared schema."""


class ConcurrentChange(StarloomError):
    """A concurrent writer modified the part of a table that this write depends on."""


class BackdatedLoad(StarloomError):
    """The load date is earlier than the latest date already loaded into a dimension."""


class DimensionsNotReady(StarloomError):
    """A fact load was requested before its dimensions were loaded through that date."""


class StaleKeys(StarloomError):
    """A fact row references a dimension version that is not valid on the row's date."""


class DuplicateKey(StarloomError):
    """A key column does not uniquely identify its rows."""


class UnknownJob(StarloomError):
    """A requested job does not exist."""
