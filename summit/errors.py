"""Exceptions raised by the library."""


class SchemaMismatchError(ValueError):
    """A source lacks a required field or holds it with another type."""


class MissingInputError(FileNotFoundError):
    """A named input path matched no file, or a file would be skipped."""


class ReconciliationError(AssertionError):
    """A strict reconciliation check failed."""


class TruncatedFileError(OSError):
    """An input file ends before its records do."""
