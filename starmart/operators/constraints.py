"""Declarative table constraints. Parquet does not enforce them, so violations are counted."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_all
from starmart.operators.dimensions import open_rows
from starmart.operators.packed_ids import may_have_duplicates
from starmart.operators.quality import dangling_counts, duplicate_keys


@dataclass(frozen=True)
class TableConstraints:
    """The constraints a relational database would enforce on one table.

    ``foreign_keys`` maps a column to its parent table and column. ``max_lengths`` are in code
    points. ``one_open_row`` is a dimension's business key, which must be unique among open rows.
    """

    table: str
    primary_key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    one_open_row: Sequence[str] = ()

    def subject(self, *columns: str) -> str:
        """Return the table-qualified label that identifies a rule's columns in reports."""
        return f"{self.table}.{','.join(columns)}"

    def declared(self) -> list[tuple[str, str]]:
        """Return the type and subject of every declared rule."""
        key_rules = {"primary_key": self.primary_key, "one_open_row": self.one_open_row}
        column_rules = {
            "not_null": self.not_null,
            "foreign_key": self.foreign_keys,
            "max_length": self.max_lengths,
        }
        return [
            (rule, self.subject(*key)) for rule, key in key_rules.items() if key
        ] + [
            (rule, self.subject(column))
            for rule, columns in column_rules.items()
            for column in columns
        ]


def count_violations(
    constraints: Sequence[TableConstraints], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per ``rule`` and ``subject``, with ``violations`` and a ``failed`` flag.

    Uniqueness rules count duplicated key values; all other rules count rows.
    """
    counts = union_all(
        rule_counts.toDF("rule", "subject", "violations")
        for table_constraints in constraints
        for rule_counts in _count_violations_by_kind(table_constraints, read_table)
    )
    return counts.withColumn("failed", F.col("violations") > 0)


def _count_violations_by_kind(
    constraints: TableConstraints, read_table: Callable[[str], DataFrame]
) -> Iterator[DataFrame]:
    """Count violations in one scan per rule type. Keys known to be unique are not shuffled."""
    df = read_table(constraints.table)
    if constraints.primary_key:
        possible_duplicates = df.where(
            may_have_duplicates(df, *constraints.primary_key)
        )
        yield _repeats(
            "primary_key", possible_duplicates, constraints.primary_key, constraints
        )
    if constraints.one_open_row:
        yield _repeats(
            "one_open_row", open_rows(df), constraints.one_open_row, constraints
        )

    row_checks = [
        ("not_null", column, F.col(column).isNull()) for column in constraints.not_null
    ]
    row_checks += [
        ("max_length", name, F.length(name) > n)
        for name, n in constraints.max_lengths.items()
    ]
    if row_checks:
        results = [
            F.struct(
                F.lit(rule),
                F.lit(constraints.subject(column)),
                F.count_if(is_violation),
            )
            for rule, column, is_violation in row_checks
        ]
        yield df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    if constraints.foreign_keys:
        parent_keys = {
            column: read_table(table).select(key)
            for column, (table, key) in constraints.foreign_keys.items()
        }
        subject = F.concat(F.lit(constraints.subject()), "column_name")
        yield dangling_counts(df, parent_keys).select(
            F.lit("foreign_key"), subject, "dangling"
        )


def _repeats(
    rule: str, df: DataFrame, key: Sequence[str], constraints: TableConstraints
) -> DataFrame:
    counts = duplicate_keys(df, key)
    return counts.select(
        F.lit(rule), F.lit(constraints.subject(*key)), "duplicate_keys"
    )
