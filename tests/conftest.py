import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from starmart.plans.refresh import refresh
from starmart.session import build_session, create_literal_df
from starmart.sources.archive import ExtractArchive
from starmart.sources.warehouse import Warehouse
from tests.archives import generate_edge_case_tables, build_valid_tables, write_archive

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow two attempts per task so that tests can inject a failure into the first one.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_archive():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_archive():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def archives(sample_archive, awkward_archive, empty_archive):
    return [sample_archive, awkward_archive, empty_archive]


@pytest.fixture(scope="session")
def sound_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("sound"), **build_valid_tables())


@pytest.fixture(scope="session")
def sound_warehouse(spark, tmp_path_factory, sound_archive):
    valid_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sound_warehouse")))
    assert refresh(
        ExtractArchive(spark, sound_archive), valid_warehouse, datetime(2024, 3, 1)
    ).succeeded
    return valid_warehouse


@pytest.fixture
def copy(sound_warehouse, warehouse):
    """Return a per-test copy of ``sound_warehouse`` that is safe to modify or corrupt."""
    shutil.copytree(sound_warehouse.root, warehouse.root)
    return warehouse
