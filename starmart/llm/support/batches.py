"""Helpers for running NumPy code on executors, over Arrow batch slices that fit the CPU cache."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.llm.support.arrays import slice_by_cost
from starmart.session import new_scratch_path
from starmart.sources.files import Folder

SLICE_BYTES = 1 << 18

# The JVM and its Python worker each hold a few batches off-heap. Spark's default is 64 MB.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, so that slices of very short texts also stay small.
_ROW_BYTES = 128


def iter_text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row ranges with about ``SLICE_BYTES`` of text, or one oversized row."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    return slice_by_cost(sizes + _ROW_BYTES, SLICE_BYTES)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF, one slice of rows at a time."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(*columns)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return apply_batch_udf(apply_to_slices, return_type, *texts)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, one whole batch at a time.

    The UDF is marked non-deterministic only to stop the optimizer from re-evaluating it for every
    filter on its result.
    """

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply_to_batch, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after preparing the session to run this library's functions."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-chunk batches sorted by integer ``keys`` into small batches that never split a group.

    Yields each batch with the group index of its rows. The caller must bound the group size.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_values = np.column_stack([rows[key].to_numpy() for key in keys])
        starts = np.flatnonzero(
            np.concatenate([[True], (key_values[1:] != key_values[:-1]).any(axis=1)])
        )
        sizes = np.diff(starts)
        for chunk in slice_by_cost(sizes, 2 * SLICE_BYTES * len(rows) // rows.nbytes):
            group_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
            yield rows[starts[chunk.start] : starts[chunk.stop]], group_ids
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    root = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in root.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.url(name))
