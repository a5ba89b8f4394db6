"""Exceptions raised explicitly by chatlake jobs, as opposed to those raised by Spark."""


class ChatlakeError(Exception):
    """Base class for chatlake exceptions."""


class UnreadableInputError(ChatlakeError):
    """An input does not exist or cannot be opened."""


class SchemaMismatchError(ChatlakeError):
    """A column in the expected schema is missing or has a different type."""


class ConcurrentWriteError(ChatlakeError):
    """Another writer committed a version of the table first."""


class VerificationError(ChatlakeError):
    """A job's output does not reconcile with its input."""


class UnsafeOutputPathError(ChatlakeError):
    """Writing to a path would shadow or corrupt data other than a previous result."""
