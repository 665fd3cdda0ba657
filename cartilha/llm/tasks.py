"""Helpers for Python code in Spark tasks. Data is sent as Arrow batches and deserialized a few rows at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cartilha.session import set_default_conf

_ROW_BATCH_SIZE = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024**2


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless the session already sets a limit. This does not affect results.

    Spark's default allows 10,000 full texts per batch, and each batch is held off-heap several times: as Arrow
    vectors, as an IPC message and in Python. The config must stay set, as Spark only reads it at execution time.
    """
    set_default_conf(spark, BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields rows matching ``schema``."""
    limit_arrow_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(_iter_rows(batches)), _ROW_BATCH_SIZE):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], arrow_schema
            )
        _release_unused_memory()

    return df.mapInArrow(map_partition, schema)


def make_text_udf(
    func: Callable[[str], object], return_type: DataType
) -> Callable[[Column], Column]:
    """Wrap a function of one string as an Arrow UDF. The input column must not contain nulls."""
    arrow_type = to_arrow_type(return_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        _release_unused_memory()
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(map_batch, return_type)


def slice_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most ``max_bytes`` plus one value in ``column``, a non-null text column."""
    end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
    _, slice_starts = np.unique(end_offsets // max_bytes, return_index=True)
    for start, end in pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
        _release_unused_memory()


def as_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert an Arrow list array without nulls to a matrix, zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ],
                strict=True
            )
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow memory, since Python workers outlive their tasks and share the executor's memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
