from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.plans.inspection import catalog_inventory
from starmart.session import get_shared_dir
from starmart.sources import MissingTableError
from starmart.sources.warehouse import Table, Warehouse
from tests.support import collect_sorted_rows

ITEMS = Table("gold", "items")


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(ITEMS)


def test_append_conforms_rows_to_existing_schema(frame, warehouse):
    initial_df = frame("id bigint, name string", (1, "a"))
    drifted_df = frame("added int, ID int", (9, 2))
    for df in (initial_df, drifted_df):
        warehouse.append(ITEMS, df)
    stored_df = Warehouse(warehouse.spark, warehouse.root).read(ITEMS)
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        initial_df.dtypes,
        [(1, "a"), (2, None)],
    )


def test_replace_from_same_table_preserves_reader_snapshot(frame, warehouse):
    warehouse.replace(ITEMS, frame("id int", [1]))
    snapshot_df = warehouse.read(ITEMS)
    warehouse.replace(ITEMS, snapshot_df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read(ITEMS)),
    ) == ([(1,)], [(2,)])
    assert [Path(path).name for path in warehouse.superseded()] == ["v000001"]


def test_read_ignores_uncommitted_version_files(frame, warehouse):
    warehouse.replace(ITEMS, frame("id int", [1]))
    frame("id int", [2]).write.parquet(f"{warehouse.root}/gold/items/v000002")
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(1,)]
    warehouse.replace(ITEMS, frame("id int", [3]))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(3,)]


def test_truncate_preserves_schema(frame, warehouse):
    warehouse.replace(ITEMS, frame("id int", [1]))
    warehouse.truncate(ITEMS)
    assert (
        warehouse.read(ITEMS).dtypes,
        collect_sorted_rows(warehouse.read(ITEMS)),
    ) == ([("id", "int")], [])


def test_catalog_reflects_replaced_tables_and_new_partitions(spark, frame, warehouse):
    log_table = Table("bronze", "log", partition_by=("_snapshot_id",))
    warehouse.replace(log_table, frame("_snapshot_id int, id int", (1, 1)))
    warehouse.replace(ITEMS, frame("id int", [1]))
    warehouse.register("followed_")
    assert spark.table("followed_gold.items").count() == 1
    warehouse.append(log_table, frame("_snapshot_id int, id int", (2, 1)))
    warehouse.replace(ITEMS, frame("id int", [1], [2], [3]))
    inventory_df = catalog_inventory(spark, "followed_")
    assert collect_sorted_rows(inventory_df) == [
        ("bronze", "log", 2, 2),
        ("gold", "items", 1, 3),
    ]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
