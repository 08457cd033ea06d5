"""Data sources and sinks."""

from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """Provides the current operational tables from an extract archive, landing zone or database."""

    # Whether a table can change between two reads of the same DataFrame.
    is_live: bool = False

    # Whether extracts are known to be complete, so a missing list means it was emptied at the source.
    has_whole_extracts: bool = False

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read all rows and columns of the table."""


class MissingTableError(LookupError):
    """Raised when a requested table does not exist."""
