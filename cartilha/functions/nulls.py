"""Null-handling predicates and filters."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, [F.col(name).isNotNull() for name in col_names])


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on a column that is expensive to compute, leaving the rows unchanged.

    Spark would otherwise push the filter below the parsing step and parse each value multiple times. It does not
    push filters on a generator's output, and exploding a single-element array has negligible cost.
    """
    return df.withColumn(col_name, F.explode(F.array(col_name)))


def filter_parsed(df: DataFrame, col_name: str) -> DataFrame:
    """Keep the rows where an expensive column is non-null, without re-evaluating it."""
    return with_pushdown_barrier(df, col_name).filter(all_not_null(col_name))
