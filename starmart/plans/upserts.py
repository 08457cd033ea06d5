"""Upsert rows into a partitioned table without rewriting unaffected partitions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import align_to_schema, union_all, drop_audit_columns
from starmart.operators.dimensions import MergeCounts
from starmart.operators.key_sets import KeySet
from starmart.plans.model import YEAR
from starmart.session import observe_metrics
from starmart.sources.files import ScratchFolder
from starmart.sources.warehouse import COMPRESSION, Table, Warehouse


def upsert(
    warehouse: Warehouse,
    table: Table,
    key: str,
    source_df: DataFrame,
    built_from: Iterable[Table] = (),
) -> MergeCounts:
    """Write the rows of ``source_df`` whose ``key`` is new or whose values have changed.

    Year partitions with only inserts are appended to, those with updates are overwritten, and the
    rest are left untouched. If no row differs, nothing is written. Unchanged rows in an overwritten
    partition are copied directly from file to file.
    """
    with ScratchFolder(warehouse.spark, "upsert", COMPRESSION) as scratch:
        source_df = scratch.store(
            table.with_hidden(align_to_schema(source_df, table.schema))
        )
        is_update = F.col("_old_year").isNotNull()
        diff_df, observation = observe_metrics(
            _find_changed_keys(source_df, warehouse.read(table), table, key, scratch),
            inserted=F.count_if(~is_update),
            updated=F.count_if(is_update),
            moved=F.count_if(F.col("_old_year") != F.col(YEAR)),
            years=F.collect_set("_old_year"),
        )
        changed_keys = KeySet(scratch.store(diff_df.select(key)), key)
        metrics = observation.get
        flagged_df = changed_keys.mark(source_df, "_changed")
        changes_df = flagged_df.where(F.col("_changed") | F.isnull(key)).drop(
            "_changed"
        )

        def apply_changes(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return changed_keys.others(target_df).unionByName(new_df.drop(YEAR))

        if metrics["moved"]:
            # A partition overwrite cannot clear a year whose last row moved to another partition.
            warehouse.replace(
                table, apply_changes(warehouse.read(table), changes_df), built_from
            )
        elif metrics["inserted"] or metrics["updated"]:
            in_updated_year = F.col(YEAR).isin(list(metrics["years"]))
            with warehouse.revising(table, built_from):
                if metrics["updated"]:
                    merged_df = apply_changes(
                        warehouse.read(table, in_updated_year),
                        changes_df.where(in_updated_year),
                    )
                    warehouse.overwrite_partitions(table, merged_df)
                if metrics["inserted"]:
                    warehouse.append(table, changes_df.where(~in_updated_year))
    return MergeCounts(metrics["inserted"], metrics["updated"])


def _find_changed_keys(
    source_df: DataFrame,
    target_df: DataFrame,
    table: Table,
    key: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the key and year of each new or changed source row, with its ``_old_year`` if any.

    The first pass shuffles only row hashes, since different hashes prove a change. Equal hashes
    may be collisions, so those rows are then compared value by value.
    """
    columns = drop_audit_columns(source_df).columns

    def compare_to_target(
        new_df: DataFrame, keys: KeySet, compare_expr: Column
    ) -> DataFrame:
        old_df = table.with_hidden(keys.matching(target_df))
        old_values = old_df.select(
            key, compare_expr.alias("_old"), F.col(YEAR).alias("_old_year")
        )
        joined_df = new_df.select(key, YEAR, compare_expr.alias("_new")).join(
            old_values, key, "left"
        )
        return joined_df.select(
            key, YEAR, "_old_year", F.equal_null("_new", "_old").alias("_alike")
        )

    hash_comparison = scratch.store(
        compare_to_target(source_df, KeySet(source_df, key), F.hash(*columns))
    )
    same_hash_keys = KeySet(hash_comparison.where("_alike"), key)
    value_comparison = compare_to_target(
        same_hash_keys.matching(source_df), same_hash_keys, F.struct(*columns)
    )
    return union_all([hash_comparison, value_comparison]).where("NOT _alike")
