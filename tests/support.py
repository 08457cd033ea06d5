"""Helpers for comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.session import map_concurrently
from starmart.sources import Source

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first and ignoring float values."""

    def sort_key(row):
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(statement: str, archive: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on an archive in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(archive).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_same_rows(actual: Iterable, expected: Iterable, context: str = "") -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for doubles."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), context
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{context}: {actual_row} is not {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def assert_matches_sql(spark, query, statement: str, archives: Iterable[str]) -> None:
    """Assert that ``query`` and ``statement`` return the same schema and rows on each archive."""

    def compare(archive: str) -> None:
        actual_df = query(spark, archive)
        expected_dtypes, expected_rows = run_sql(statement, archive)
        assert actual_df.dtypes == expected_dtypes, archive
        assert_same_rows(actual_df.collect(), expected_rows, archive)

    map_concurrently(spark, compare, archives)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and count the shuffle records written, including those of subqueries."""

    def count_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        records_written = node.metrics().get("shuffleRecordsWritten")
        child_seqs = node.children(), node.subqueries()
        inputs = [
            nodes.apply(index) for nodes in child_seqs for index in range(nodes.size())
        ]
        return (
            records_written.get().value() if records_written.isDefined() else 0
        ) + sum(map(count_subtree, inputs))

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def count_scanned_files(df: DataFrame, table: str) -> int:
    """Count the files of ``table`` that the query scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if table in scan.relation().location().rootPaths().toString()
    )


def write_file(path: Path, text: str) -> None:
    """Write text without newline translation, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


class InMemorySource(Source):
    """A source backed by the given DataFrames, keyed by table name."""

    def __init__(self, **tables: DataFrame) -> None:
        self.tables = tables

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name]
