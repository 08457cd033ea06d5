"""Read snapshot extracts from a source, as full tables or, for ``lookups``, one list at a time.

An extract is scoped to the lookup lists it contains, so a missing list causes no deletes and no
spurious new versions of dimension members.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.model import (
    LOOKUP_LISTS,
    SNAPSHOT_TABLES,
    SOURCE_TABLES,
    SourceTable,
)
from starmart.sources import Source

log = logging.getLogger(__name__)

LOOKUPS = "lookups"

# All names under which a load can be recorded in the ledger.
ALL_EXTRACT_NAMES = (*SOURCE_TABLES, *LOOKUP_LISTS)


@dataclass(frozen=True)
class SourceExtract:
    """A full snapshot (``rows``) of the part of a table that matches the ``scope`` predicate."""

    name: str
    table: SourceTable
    rows: DataFrame
    scope: Column


def possible_extract_names(table: str) -> list[str]:
    """Return all extract names under which any source can provide a table or part of it."""
    return [table, *LOOKUP_LISTS] if table == LOOKUPS else [table]


def expected_extract_names(source: Source, table: str) -> list[str]:
    """Return the extract names under which this source is expected to provide a table."""
    return list(LOOKUP_LISTS) if table == LOOKUPS and not source.has(table) else [table]


def read(source: Source, name: str) -> SourceExtract:
    """Read a table or lookup list from the source, with the columns of its bronze table."""
    df = source.read(name)
    if name not in LOOKUP_LISTS:
        is_full_snapshot = name != LOOKUPS or source.has_whole_extracts
        scope = (
            F.lit(True)
            if is_full_snapshot
            else F.col("listname").isin(_get_lookup_names(df))
        )
        return SourceExtract(name, SNAPSHOT_TABLES[name], df, scope)
    id_column, name_column = LOOKUP_LISTS[name]
    entries = df.select(
        F.col(id_column).cast("bigint").alias("lookupid"),
        F.lit(name).alias("listname"),
        F.col(name_column).alias("lookupname"),
    )
    return SourceExtract(
        name, SNAPSHOT_TABLES[LOOKUPS], entries, F.col("listname") == name
    )


def _get_lookup_names(lookups: DataFrame) -> list[str]:
    names = [row.listname for row in lookups.select("listname").distinct().collect()]
    for missing_name in sorted(LOOKUP_LISTS.keys() - names):
        log.warning("The lookups hold no list %s; keeping its entries", missing_name)
    return names


class SplitLookupSource(Source):
    """Source wrapper that exposes each non-empty list in ``lookups`` as a separate table."""

    def __init__(self, source: Source) -> None:
        self._source = source
        self.is_live = source.is_live

    def has(self, name: str) -> bool:
        if name in LOOKUP_LISTS:
            return self._source.has(LOOKUPS) and not self.read(name).isEmpty()
        return name != LOOKUPS and self._source.has(name)

    def read(self, name: str) -> DataFrame:
        if name not in LOOKUP_LISTS:
            return self._source.read(name)
        entries = self._source.read(LOOKUPS).where(F.col("listname") == name)
        return entries.select("lookupid", "lookupname").toDF(*LOOKUP_LISTS[name])
