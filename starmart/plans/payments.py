"""The optional payments fact: one row per customer transaction, whether or not it has an invoice.

Once the table exists in a warehouse, every refresh keeps it up to date.
"""

from datetime import datetime

from starmart.functions.dates import time_literal
from starmart.operators.dimensions import scd2_merge
from starmart.plans.gold import extend_calendar, load_fact
from starmart.plans.model import PAYMENT_FACT, STG_PAYMENTS, TRANSACTION_TYPE
from starmart.plans.silver import rebuild_silver
from starmart.plans.state import CurrentState
from starmart.session import create_literal_df, run_concurrently
from starmart.sources.warehouse import Warehouse

# Source tables required by the fact and its dimensions.
INPUT_TABLES = ("customertransactions", "customers", "lookups")


def load_payments(
    warehouse: Warehouse, state: CurrentState, run_at: datetime
) -> dict[str, int]:
    """Stage the current transactions, overwrite the fact, and return unmapped id counts by key.

    The customer and payment method dimensions must already be up to date.
    """
    rebuild_silver(warehouse, state, run_at, (STG_PAYMENTS, TRANSACTION_TYPE.staging))
    staged = warehouse.read(STG_PAYMENTS)
    run_concurrently(
        warehouse.spark,
        lambda: _replace_transaction_types(warehouse, run_at),
        lambda: extend_calendar(warehouse, staged, PAYMENT_FACT.day),
    )
    return load_fact(warehouse, PAYMENT_FACT, staged)


def reload_if_present(
    warehouse: Warehouse, state: CurrentState, run_at: datetime
) -> None:
    """Reload the payments fact if it exists in the warehouse."""
    if warehouse.exists(PAYMENT_FACT.table):
        load_payments(warehouse, state, run_at)


def _replace_transaction_types(warehouse: Warehouse, run_at: datetime) -> None:
    """Rebuild the transaction type dimension from scratch, since it does not track history."""
    table = TRANSACTION_TYPE.table
    staged = warehouse.read(TRANSACTION_TYPE.staging)
    empty_df = create_literal_df(warehouse.spark, [], table.schema)
    dimension_df, _ = scd2_merge(
        empty_df, staged, TRANSACTION_TYPE.spec, time_literal(run_at)
    )
    warehouse.replace(table, dimension_df)
