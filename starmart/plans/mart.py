"""Refresh silver and gold from bronze, with either a full rebuild or an incremental update.

Both produce the same tables. An incremental update resumes from a checkpoint that records how much
of bronze was processed and the resulting silver and gold table versions. The checkpoint is written
last. If it is missing, or the tables have been written since (for example after a crash or a
repair), the update falls back to a full rebuild.
"""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.changes import snapshot_diff
from starmart.operators.columns import LOADED_AT, with_label_columns, union_all
from starmart.operators.dimensions import MergeCounts
from starmart.operators.joins import join_many_to_one
from starmart.operators.key_sets import KeySet
from starmart.plans import gold, model, payments, staging
from starmart.plans.model import FACTS, SALES_FACT, STG_INVOICES, Dimension, Fact
from starmart.plans.silver import STAGING_SPECS, rebuild_silver
from starmart.plans.state import BronzeState
from starmart.plans.upserts import upsert
from starmart.session import (
    SMALL_SCAN_CONF,
    cap_size_settings,
    map_concurrently,
    run_concurrently,
)
from starmart.sources.files import ScratchFolder, VersionedFolder
from starmart.sources.warehouse import WORKING_LAYER, Warehouse

log = logging.getLogger(__name__)

_TRANSACTIONS = "customertransactions"
_DIMENSION_STAGING_TABLES = [
    table
    for table in model.SILVER_TABLES
    if table not in [fact.staging for fact in FACTS]
]


def rebuild_mart(warehouse: Warehouse, run_at: datetime) -> None:
    """Rebuild silver from bronze, merge the dimensions, and reload the date dimension and facts."""
    state = BronzeState(warehouse)
    rebuild_silver(warehouse, state, run_at)
    gold.load_gold(warehouse, run_at)
    payments.reload_if_present(warehouse, state, run_at)


def update_mart(warehouse: Warehouse, run_at: datetime) -> dict[Fact, MergeCounts]:
    """Process the bronze rows added since the last update and return the row counts written per fact.

    Staging and surrogate key lookups are repeated only for invoices affected by a new row, a changed
    settlement or a new dimension version. Nothing is written if bronze has no new rows.
    """
    checkpoint_dir = VersionedFolder(
        warehouse.spark, f"{warehouse.root}/{WORKING_LAYER}/progress"
    )
    latest_version = checkpoint_dir.current()
    checkpoint = (
        json.loads(latest_version.description)
        if latest_version
        else {"extents": {}, "editions": None}
    )
    bronze_stats, is_append_only = _get_bronze_stats(warehouse, checkpoint["extents"])
    changed_tables = {
        name
        for name in bronze_stats
        if bronze_stats[name] != checkpoint["extents"].get(name)
    }

    if checkpoint["editions"] != _get_table_versions(warehouse) or not is_append_only:
        log.info(
            "There is no earlier update to carry on from; rebuilding silver and gold"
        )
        rebuild_mart(warehouse, run_at)
        counts = {
            fact: MergeCounts(warehouse.read(fact.table).count(), 0) for fact in FACTS
        }
    elif not changed_tables:
        return dict.fromkeys(FACTS, MergeCounts(0, 0))
    else:
        with ScratchFolder(warehouse.spark, "update") as scratch, cap_size_settings(
            warehouse.spark, SMALL_SCAN_CONF
        ):
            counts = _MartUpdate(
                warehouse, run_at, checkpoint["extents"], changed_tables, scratch
            ).run()
    checkpoint_dir.publish(
        json.dumps(
            {"extents": bronze_stats, "editions": _get_table_versions(warehouse)}
        )
    )
    return counts


def _get_table_versions(warehouse: Warehouse) -> dict[str, str]:
    return warehouse.editions(filter(warehouse.exists, model.ALL_TABLES))


def _get_bronze_stats(warehouse: Warehouse, previous_stats: dict) -> tuple[dict, bool]:
    """Return each table's latest load time and row count, and whether all changes were appends.

    A change counts as an append if its rows were loaded after the time in ``previous_stats``.
    """
    stats_rows = union_all(
        with_label_columns(
            warehouse.read(table.bronze).agg(
                F.max(LOADED_AT).cast("string").alias("latest"),
                F.count("*").alias("rows"),
                F.count_if(~_is_after_last_load(previous_stats.get(name))).alias(
                    "earlier"
                ),
            ),
            name=name,
        )
        for name, table in model.SOURCE_TABLES.items()
        if warehouse.exists(table.bronze)
    ).collect()
    stats = {row.name: {"latest": row.latest, "rows": row.rows} for row in stats_rows}
    return stats, all(
        row.earlier == previous_stats.get(row.name, {}).get("rows")
        for row in stats_rows
    )


def _is_after_last_load(table_stats: dict | None) -> Column:
    if not table_stats or not table_stats["latest"]:
        return F.lit(True)
    return F.col(LOADED_AT) > time_literal(
        datetime.fromisoformat(table_stats["latest"])
    )


@dataclass(frozen=True)
class _MartUpdate:
    """A single incremental update.

    ``extents`` holds the bronze stats from the last checkpoint, and ``grown`` names the tables that
    have received new rows since.
    """

    warehouse: Warehouse
    run_at: datetime
    extents: dict
    grown: set[str]
    scratch: ScratchFolder

    def run(self) -> dict[Fact, MergeCounts]:
        """Update the dimensions and their staging tables, then the facts that reference them."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        state = BronzeState(self.warehouse)
        previous_cities = self._delivery_cities()
        stale_tables = [
            table
            for table in _DIMENSION_STAGING_TABLES
            if self.grown & set(STAGING_SPECS[table].inputs)
        ]
        rebuild_silver(warehouse, state, self.run_at, stale_tables)
        stale_dimensions = [
            dimension
            for dimension in model.DIMENSIONS
            if dimension.staging in stale_tables
        ]
        merge_counts, _ = run_concurrently(
            spark,
            lambda: gold.load_dimensions(
                warehouse, warehouse.read, self.run_at, stale_dimensions
            ),
            lambda: self._restage_facts(previous_cities),
        )
        changed_dimensions = [
            dim
            for dim in stale_dimensions
            if merge_counts[dim.table.name] != MergeCounts(0, 0)
        ]
        gold.extend_calendar(warehouse, warehouse.read(STG_INVOICES), "invoicedate")
        fact_counts = map_concurrently(
            spark, lambda fact: self._update_fact(fact, changed_dimensions), FACTS
        )
        if self.grown & set(payments.INPUT_TABLES):
            payments.reload_if_present(warehouse, state, self.run_at)
        return dict(zip(FACTS, fact_counts, strict=True))

    def _restage_facts(self, previous_cities: DataFrame) -> None:
        state = BronzeState(self.warehouse)
        new_lines = self._new_rows("invoicelines")
        city_changes = snapshot_diff(
            self._delivery_cities(), previous_cities, ["customerid"]
        )
        city_change_invoices = self._keys("customerid", city_changes).matching(
            state.read("invoices")
        )
        sales_changes = [self._new_rows("invoices"), new_lines, city_change_invoices]
        sales_fact_ids = self._keys("invoiceid", *sales_changes)
        invoice_fact_ids = self._keys("invoiceid", *sales_changes, *self._resettled())

        def read_matching(table_name: str, invoice_ids: KeySet) -> DataFrame | None:
            return (
                invoice_ids.matching(state.read(table_name))
                if state.has(table_name)
                else None
            )

        def stage_fact(fact: Fact) -> DataFrame:
            if fact == SALES_FACT:
                lines = union_all(
                    [
                        read_matching("invoicelines", sales_fact_ids),
                        new_lines.where("invoiceid IS NULL"),
                    ]
                )
                return staging.stage_sales(
                    lines,
                    read_matching("invoices", sales_fact_ids),
                    state.read("customers"),
                )
            invoices = read_matching("invoices", invoice_fact_ids)
            lines = read_matching("invoicelines", invoice_fact_ids)
            transactions = read_matching(_TRANSACTIONS, invoice_fact_ids)
            return staging.stage_invoices(
                invoices, lines, state.read("customers"), transactions
            )

        def upsert_staging(fact: Fact) -> None:
            staged_df = stage_fact(fact).withColumn(
                LOADED_AT, time_literal(self.run_at)
            )
            upsert(self.warehouse, fact.staging, fact.staged_key, staged_df)

        map_concurrently(self.warehouse.spark, upsert_staging, FACTS)

    def _resettled(self) -> list[DataFrame]:
        """Return the full history of changed transactions, as their invoice ID may have changed."""
        if _TRANSACTIONS not in self.grown:
            return []
        table = model.SNAPSHOT_TABLES[_TRANSACTIONS]
        changed_keys = self._keys(*table.key, self._new_rows(_TRANSACTIONS))
        return [changed_keys.matching(self.warehouse.read(table.bronze))]

    def _update_fact(
        self, fact: Fact, changed_dimensions: list[Dimension]
    ) -> MergeCounts:
        """Re-key and upsert the rows staged in this run or affected by a new dimension version."""
        run_time = time_literal(self.run_at)
        df = self.warehouse.read(fact.staging)
        needs_update = F.col(LOADED_AT) == run_time
        for role in (
            role for role in fact.roles if role.dimension in changed_dimensions
        ):
            new_versions = self.warehouse.read(role.dimension.table).where(
                F.col("date_from") == run_time
            )
            flag_column = f"_new_{role.key}"
            business_key = F.col(role.dimension.spec.business_key)
            flags_df = new_versions.select(
                business_key.alias(role.staged_id), F.lit(True).alias(flag_column)
            )
            df = join_many_to_one(df, self.scratch.store(flags_df), role.staged_id)
            needs_update |= F.col(flag_column)
        keyed_df = gold.with_surrogate_keys(
            self.warehouse, df.where(needs_update), fact.roles
        )
        df, observation = gold.prepare_fact_rows(fact, keyed_df)
        counts = upsert(self.warehouse, fact.table, fact.key, df, fact.dimension_tables)
        gold.log_unmapped_counts(fact, observation)
        return counts

    def _delivery_cities(self) -> DataFrame:
        return self.warehouse.read(model.STG_CUSTOMERS).select(
            "customerid", "deliverycityid"
        )

    def _new_rows(self, table_name: str) -> DataFrame:
        bronze_df = self.warehouse.read(model.SOURCE_TABLES[table_name].bronze)
        return bronze_df.where(
            _is_after_last_load(self.extents[table_name])
            & F.lit(table_name in self.grown)
        )

    def _keys(self, key: str, *dfs: DataFrame) -> KeySet:
        """Return the distinct keys of ``dfs``, materialised to avoid recomputing them."""
        keys_df = union_all(df.select(key) for df in dfs).distinct()
        return KeySet(self.scratch.store(keys_df), key)
