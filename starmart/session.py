"""Spark session setup and runtime utilities shared by all jobs."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh compiles several hundred distinct stages; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Fact tables take several times their file size in memory. Splits this small sort without spilling.
SMALL_SCAN_CONF = {"spark.sql.files.maxPartitionBytes": 32 << 20}

# Target compressed bytes per shuffle task. The data expands roughly tenfold during a sort.
SHUFFLE_TASK_BYTES = 16 << 20

# Above this limit, the overhead of tracking partitions outweighs the cost of spilling.
MAX_SHUFFLE_PARTITIONS = 20_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for warehouse jobs. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_conf[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_conf[key])


def cap_size_settings(
    spark: SparkSession, max_bytes: Mapping[str, int]
) -> AbstractContextManager[None]:
    """Cap session size settings at ``max_bytes`` for the duration of a ``with`` block."""
    overrides = {
        key: str(size)
        for key, size in max_bytes.items()
        if size < _get_conf_bytes(spark, key)
    }
    return overridden(spark, overrides)


@contextmanager
def shuffles_sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Scale the shuffle partition count to the input size for the duration of a ``with`` block.

    Larger inputs then produce more tasks rather than larger sorts, which would spill. The session's
    partition count is never reduced.
    """
    required_partitions = min(
        math.ceil(input_bytes / SHUFFLE_TASK_BYTES), MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Prevent AQE from coalescing the partitions back into large ones.
    coalesce_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_TASK_BYTES
    }
    with (
        overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}),
        cap_size_settings(spark, coalesce_conf if required_partitions > 1 else {}),
    ):
        yield


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    size = spark.conf.get(key).strip().lower()
    number, unit_prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit_prefix)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as in trial runs and tests."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/starmart/{prefix}-{uuid.uuid4().hex}"


def is_broadcast_size(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the session's auto-broadcast join threshold."""
    return size_in_bytes <= _get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach ``metrics`` to be computed by the next action on ``rows``, avoiding a second pass.

    The metrics are exact, even after task retries, provided there is no downstream shuffle.
    """
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute aggregate ``metrics`` over them in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``func(item)`` concurrently and return results in input order.

    This keeps the cluster from idling on a small table while a large one is queued.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, embedded in the plan so no Python task runs.

    Each row is either a sequence in column order or a dict whose missing keys become null.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
