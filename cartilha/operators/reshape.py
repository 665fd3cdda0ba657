"""Operators to unpivot, union and diff DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(
    df: DataFrame, id_cols: Sequence[str], prefix: str, year_col: str, value_col: str
) -> DataFrame:
    """Unpivot the ``<prefix><year>`` columns to one row per year, casting values to double and keeping nulls."""
    years = [
        name.removeprefix(prefix) for name in df.columns if name.startswith(prefix)
    ]
    values = [
        F.col(prefix + year).cast("double").alias(year)
        for year in years
        if year.isdecimal()
    ]
    if not values:
        raise ValueError(f"No column is named {prefix}<year>.")
    unpivoted = df.select(*id_cols, *values).unpivot(
        list(id_cols), None, year_col, value_col
    )
    return unpivoted.withColumn(year_col, F.col(year_col).cast("int"))


def union_aligned(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def multiset_diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value combinations of ``columns`` whose row counts differ between two DataFrames.

    Null equals null and NaN equals NaN. ``change_kind`` is ``added``, ``removed`` or ``recounted``.
    """
    is_new = F.col("_is_new")
    old_count = F.col("old_copies")
    new_count = F.col("new_copies")
    combined = old.select(*columns, F.lit(False).alias("_is_new")).union(
        new.select(*columns, F.lit(True))
    )
    change_kind = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        combined.groupBy(*columns)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(old_count != new_count)
        .withColumn("change_kind", change_kind)
    )
