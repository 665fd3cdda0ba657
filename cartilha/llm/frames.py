"""Column expressions and join helpers shared by the corpus operators."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 1024**2


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def wrap_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input row in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select(*columns, F.struct("*").alias("row"))


def unwrap_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``. A result replaces a column of the same name in place."""
    row_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_columns, *[result.alias(name) for name, result in results.items()]
    )


def hash_to_unit_interval(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite elements."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a size-based hint to ``df`` for use as the right side of a join with a much larger table.

    ``df`` should be materialized and contain only numbers and numeric arrays; it is scanned to estimate its size.
    Up to ``max_broadcast_bytes`` it is broadcast, so the left side is not shuffled. Above that, a shuffle hash join
    shuffles both sides but avoids sorting the left side, and Spark splits its skewed partitions.
    """
    array_sizes = [
        F.zeroifnull(F.array_size(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    values_per_row = reduce(add, array_sizes, F.lit(len(df.columns) + 1))
    estimated_bytes = 8 * df.agg(F.zeroifnull(F.sum(values_per_row))).first()[0]
    return df.hint(
        "broadcast" if estimated_bytes <= max_broadcast_bytes else "shuffle_hash"
    )
