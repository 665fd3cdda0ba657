"""Deterministic deduplication by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowOrdering:
    """Sort order for ranking rows: numeric ``highest`` columns descending, then ``lowest`` columns ascending.

    Nulls sort last. Columns missing from the data are skipped, and unlisted columns break any remaining
    ties in ascending order, so the result never depends on input row order.
    """

    highest: Sequence[str] = ()
    lowest: Sequence[str] = ()

    def criteria(self, columns: Sequence[str]) -> list[str]:
        """Return ``columns`` in order of sort priority."""
        priority_cols = [
            name for name in (*self.highest, *self.lowest) if name in columns
        ]
        return priority_cols + [name for name in columns if name not in priority_cols]

    def sort_key(self, columns: Sequence[str]) -> Column:
        """Build a struct of ``columns`` whose ascending order puts preferred rows first."""
        fields = []
        for name in self.criteria(columns):
            value = F.col(name)
            fields += [
                value.isNull().alias(f"{name}_is_null"),
                self._oriented(name, value).alias(name),
            ]
        return F.struct(*fields)

    def order(self, columns: Sequence[str]) -> list[Column]:
        """Return window sort expressions equivalent to :meth:`sort_key`, to avoid shuffling an extra struct per row."""
        return [
            self._oriented(name, F.col(name)).asc_nulls_last()
            for name in self.criteria(columns)
        ]

    def value(self, sort_key: Column, name: str) -> Column:
        """Extract a column's original value from a sort key."""
        return self._oriented(name, sort_key[name]).alias(name)

    def _oriented(self, name: str, value: Column) -> Column:
        return -value if name in self.highest else value


def deduplicate(
    df: DataFrame, key_cols: Sequence[str], ordering: RowOrdering = RowOrdering()
) -> DataFrame:
    """Keep the top-ranked row per key according to ``ordering``. Null keys are treated as equal.

    Implemented as an aggregation, so each task shuffles at most one row per key regardless of input size.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    best_df = df.groupBy(*key_cols).agg(
        F.min(ordering.sort_key(value_cols)).alias("_best")
    )
    return best_df.select(
        [
            name if name in key_cols else ordering.value(F.col("_best"), name)
            for name in df.columns
        ]
    )


def find_duplicates(
    df: DataFrame, key_cols: Sequence[str], ordering: RowOrdering = RowOrdering()
) -> DataFrame:
    """Return the rows that :func:`deduplicate` drops, including extra copies of the retained row.

    Rows are first ranked by key within each input partition. Only the top row from each partition is then
    ranked globally, which avoids shuffling all rows of a hot key to one task.
    """
    sort_order = ordering.order(
        [name for name in df.columns if name not in key_cols] or key_cols
    )
    is_top_ranked = (
        F.row_number().over(Window.partitionBy(*key_cols, "_heat").orderBy(sort_order))
        == 1
    )
    global_bucket = -1
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn(
            "_heat", F.when(is_top_ranked, global_bucket).otherwise(F.col("_heat"))
        )
        .withColumn("_is_best", is_top_ranked & (F.col("_heat") == global_bucket))
        .filter(~F.col("_is_best"))
        .select(df.columns)
    )


def count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row with ``excess_rows``, the total number of rows beyond one per key."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))
    return key_counts.agg(
        F.zeroifnull(F.sum(F.col("_copies") - 1)).alias("excess_rows")
    )


def smallest_distinct_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` smallest distinct non-null values of a column, numbered from 1 in ``list_position``."""
    smallest_df = (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .orderBy(column)
        .limit(limit)
    )
    array_df = smallest_df.agg(F.sort_array(F.collect_list(column)).alias("values"))
    return array_df.select(F.posexplode("values").alias("index", column)).select(
        column, (F.col("index") + 1).alias("list_position")
    )
