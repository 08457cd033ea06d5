"""Load the gold layer: the date dimension, six SCD Type 2 dimensions and two fact tables."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, time_literal
from starmart.operators.dimensions import (
    MergeCounts,
    build_date_dimension,
    open_rows,
    scd2_merge,
    with_current_surrogate_key,
)
from starmart.operators.joins import join_many_to_one
from starmart.operators.packed_ids import KeyMap
from starmart.plans.model import (
    DATE_DIMENSION,
    DIMENSIONS,
    FACTS,
    INVOICE_FACT,
    PRODUCT_ROLE,
    SALES_FACT,
    STG_INVOICES,
    STG_SALES,
    Dimension,
    Fact,
    DimensionRole,
)
from starmart.plans.silver import stage
from starmart.plans.staging import (
    select_invoice_headers,
    select_line_items,
    with_delivery_city,
)
from starmart.session import (
    SMALL_SCAN_CONF,
    cap_size_settings,
    map_concurrently,
    is_broadcast_size,
    observe_metrics,
    run_concurrently,
)
from starmart.sources import Source
from starmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Dimension roles determined by the invoice header, and so shared by all of its lines.
_HEADER_ROLES = tuple(role for role in SALES_FACT.roles if role != PRODUCT_ROLE)


def load_gold(warehouse: Warehouse, run_at: datetime) -> None:
    """Load all gold tables from silver.

    Facts reference current dimension rows, so they are reloaded after every merge.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_calendar(warehouse, warehouse.read(STG_INVOICES)),
        lambda: load_dimensions(warehouse, warehouse.read, run_at),
    )
    load_facts(warehouse)


def load_gold_from_source(
    warehouse: Warehouse, state: Source, run_at: datetime, facts: Iterable[Fact] = FACTS
) -> None:
    """Load gold directly from the live source tables, applying the staging transformations inline.

    Intended for marts that need no audit trail: neither bronze nor silver is written.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_calendar(warehouse, state.read("invoices")),
        lambda: load_dimensions(warehouse, partial(stage, state), run_at),
    )
    with cap_size_settings(warehouse.spark, SMALL_SCAN_CONF):
        map_concurrently(
            warehouse.spark, partial(load_fact_from_source, warehouse, state), facts
        )


def load_calendar(warehouse: Warehouse, invoices: DataFrame) -> None:
    """Overwrite the date dimension with the full years covered by the invoices."""
    warehouse.replace(DATE_DIMENSION, build_date_dimension(invoices, "invoicedate"))


def extend_calendar(warehouse: Warehouse, rows: DataFrame, day: str) -> None:
    """Extend the date dimension by full years to cover ``rows``, unless it already covers them."""
    warehouse.create(DATE_DIMENSION)
    existing_dates = warehouse.read(DATE_DIMENSION).select("date")
    required_dates = rows.select(F.col(day).alias("date"))
    if not required_dates.dropna().distinct().subtract(existing_dates).isEmpty():
        warehouse.replace(
            DATE_DIMENSION,
            build_date_dimension(existing_dates.union(required_dates), "date"),
        )


def load_dimensions(
    warehouse: Warehouse,
    read_staging: Callable[[Table], DataFrame],
    run_at: datetime,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> dict[str, MergeCounts]:
    """Merge one run's staged rows into each dimension, using ``run_at`` as the effective time."""

    def load_dimension(dimension: Dimension) -> tuple[str, MergeCounts]:
        staged_df = read_staging(dimension.staging)
        counts = merge_dimension(warehouse, dimension, staged_df, time_literal(run_at))
        return dimension.table.name, counts

    return dict(map_concurrently(warehouse.spark, load_dimension, dimensions))


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged_df: DataFrame,
    effective_at: Column,
) -> MergeCounts:
    """Apply an SCD Type 2 merge of ``staged_df``, with one or more effective times, to a dimension.

    Old versions are expired and new ones inserted in a single atomic overwrite, so a failure cannot
    leave a business key without a current version. The write is skipped if nothing changed.
    """
    table = dimension.table
    warehouse.create(table)
    merged_df, counts = scd2_merge(
        warehouse.read(table), staged_df, dimension.spec, effective_at
    )
    if counts.inserted or counts.updated:
        warehouse.replace(table, merged_df)
    log.info("%s: %d inserted, %d updated", table, counts.inserted, counts.updated)
    return counts


def load_facts(warehouse: Warehouse) -> None:
    """Reload both fact tables from silver.

    Each dimension whose keys cannot be broadcast requires a shuffle of the invoice lines. If the
    header-level keys would need more than one shuffle, they are looked up per invoice instead and
    then joined to the lines.
    """
    spark = warehouse.spark
    invoices = warehouse.read(STG_INVOICES)

    def load_sales() -> None:
        lines = warehouse.read(STG_SALES)
        if (
            sum(_requires_shuffle(warehouse, role.dimension) for role in _HEADER_ROLES)
            > 1
        ):
            load_sales_by_invoice(
                warehouse, lines, invoices.dropDuplicates(["invoiceid"])
            )
        else:
            load_fact(warehouse, SALES_FACT, lines)

    with cap_size_settings(spark, SMALL_SCAN_CONF):
        run_concurrently(
            spark, load_sales, lambda: load_fact(warehouse, INVOICE_FACT, invoices)
        )


def load_fact_from_source(
    warehouse: Warehouse, state: Source, fact: Fact
) -> dict[str, int]:
    """Stage and load a fact table in one step.

    Sales lines must be joined to their invoices anyway, so header keys are looked up per invoice.
    """
    if fact != SALES_FACT:
        return load_fact(warehouse, fact, stage(state, fact.staging))
    invoices = with_delivery_city(
        select_invoice_headers(state.read("invoices")), state.read("customers")
    )
    return load_sales_by_invoice(
        warehouse, select_line_items(state.read("invoicelines")), invoices
    )


def load_fact(warehouse: Warehouse, fact: Fact, staged_df: DataFrame) -> dict[str, int]:
    """Look up surrogate keys for ``staged_df`` and overwrite the fact table with the result.

    Rows whose business key has no current dimension row are kept with a null surrogate key. They
    are counted per key column during the write, and the counts are logged as warnings and returned.
    """
    return _write_fact(
        warehouse, fact, with_surrogate_keys(warehouse, staged_df, fact.roles)
    )


def load_sales_by_invoice(
    warehouse: Warehouse, lines: DataFrame, invoices: DataFrame
) -> dict[str, int]:
    """Load sales like ``load_fact``, but resolve the date and non-product keys once per invoice.

    Regardless of dimension size, the lines are shuffled at most twice instead of four times.
    """
    header_columns = ["invoicedate", *[role.staged_id for role in _HEADER_ROLES]]
    headers = with_surrogate_keys(
        warehouse, invoices.select("invoiceid", *header_columns), _HEADER_ROLES
    )
    line_items = with_surrogate_keys(
        warehouse, lines.drop(*header_columns), [PRODUCT_ROLE]
    )
    return _write_fact(
        warehouse, SALES_FACT, join_many_to_one(line_items, headers, "invoiceid")
    )


def with_surrogate_keys(
    warehouse: Warehouse, rows: DataFrame, roles: Iterable[DimensionRole]
) -> DataFrame:
    """Add each role's current surrogate key to the staged rows, or null if there is no match."""
    for role in roles:
        if key_map := _get_key_map(warehouse, role.dimension):
            rows = key_map.look_up(rows, role.staged_id, role.key)
        else:
            dimension_df = warehouse.read(role.dimension.table)
            rows = with_current_surrogate_key(
                rows, dimension_df, role.dimension.spec, role.staged_id, role.key
            )
    return rows


def _get_key_map(warehouse: Warehouse, dimension: Dimension) -> KeyMap | None:
    """Pack the current keys of a dimension too large to broadcast, unless broadcasting is disabled."""
    if _is_broadcastable(warehouse, dimension) or not is_broadcast_size(
        warehouse.spark, 0
    ):
        return None
    current_df = open_rows(warehouse.read(dimension.table))
    spec = dimension.spec
    return KeyMap.pack(current_df, spec.business_key, spec.surrogate_key)


def _requires_shuffle(warehouse: Warehouse, dimension: Dimension) -> bool:
    return (
        not _is_broadcastable(warehouse, dimension)
        and _get_key_map(warehouse, dimension) is None
    )


def _is_broadcastable(warehouse: Warehouse, dimension: Dimension) -> bool:
    return is_broadcast_size(warehouse.spark, warehouse.size_in_bytes(dimension.table))


def prepare_fact_rows(fact: Fact, keyed_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Add the primary and date keys, and attach an observation that counts unmapped IDs on write."""
    return observe_metrics(
        keyed_df.withColumns(
            {fact.key: F.col(fact.staged_key), "datekey": date_key(fact.day)}
        ),
        **{
            role.key: F.count_if(
                F.col(role.staged_id).isNotNull() & F.col(role.key).isNull()
            )
            for role in fact.roles
        },
    )


def log_unmapped_counts(fact: Fact, observation: Observation) -> dict[str, int]:
    """Log and return the unmapped ID counts from the ``prepare_fact_rows`` observation."""
    for key, count in observation.get.items():
        if count:
            log.warning(
                "%s.%s is null in %d rows whose id is unmapped", fact.table, key, count
            )
    return observation.get


def _write_fact(
    warehouse: Warehouse, fact: Fact, keyed_df: DataFrame
) -> dict[str, int]:
    # Each task writes one file per year partition it holds, which avoids shuffling the whole fact.
    fact_df, observation = prepare_fact_rows(fact, keyed_df)
    warehouse.replace(fact.table, fact_df, built_from=fact.dimension_tables)
    return log_unmapped_counts(fact, observation)
