"""Fit two sets of parameters to a table of cells by alternating updates, as in raking and backfitting."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import MAX_BROADCAST_BYTES, join_aggregate, fits_broadcast
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import cached, materialize

_MIN_CELLS_PER_TASK = 10_000

# Each pass grows the query plan, so materialize the coarse parameters at this interval to truncate lineage.
_PASSES_PER_PLAN = 5


class Margin(NamedTuple):
    """A set of parameters, one per ``group`` of cells, stored in the column ``name``.

    Each update computes ``sum(numerator) / sum(denominator)`` per group. Both expressions may reference
    cell columns and the other margin's parameter.
    """

    name: str
    group: Sequence[str]
    numerator: Column
    denominator: Column


def fit_alternately(
    cells: DataFrame,
    fine: Margin,
    coarse: Margin,
    start: float,
    passes: int,
    fine_first: bool,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the cells with both parameter columns, initialized to ``start`` and updated ``passes`` times each.

    ``fine`` has many small groups and ``coarse`` a few large ones. The cells are repartitioned once by fine group,
    so fine updates are partition-local. Each pass exchanges only the coarse sums and parameters.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed.")
    fine_window = Window.partitionBy(*fine.group)

    def update_fine(with_coarse_df: DataFrame) -> DataFrame:
        ratio = F.sum(fine.numerator).over(fine_window) / F.sum(fine.denominator).over(
            fine_window
        )
        return with_coarse_df.withColumn(fine.name, ratio)

    def update_coarse(with_fine_df: DataFrame) -> DataFrame:
        ratio = F.sum(coarse.numerator) / F.sum(coarse.denominator)
        return with_fine_df.groupBy(*coarse.group).agg(ratio.alias(coarse.name))

    materialized_df = materialize(cells)
    num_partitions = min(
        1 + materialized_df.count() // _MIN_CELLS_PER_TASK,
        get_shuffle_partitions(cells.sparkSession),
    )
    with cached(
        materialized_df.repartition(num_partitions, *fine.group).sortWithinPartitions(
            *fine.group
        )
    ) as base_df:
        can_broadcast = fits_broadcast(
            base_df.select(*coarse.group).distinct(), max_broadcast_bytes
        )
        join = _make_join_function(coarse.group, can_broadcast)
        if fine_first:
            with_fine_df = update_fine(
                base_df.withColumn(coarse.name, F.lit(start))
            ).drop(coarse.name)
        else:
            with_fine_df = base_df.withColumn(fine.name, F.lit(start))
        for iteration in range(1, passes):
            coarse_params = update_coarse(with_fine_df)
            if (passes - 1 - iteration) % _PASSES_PER_PLAN == 0:
                coarse_params = materialize(coarse_params)
            with_fine_df = update_fine(join(base_df, coarse_params)).drop(coarse.name)
        final_params = update_coarse(with_fine_df)
        return materialize(
            join(with_fine_df, final_params)
            if fine_first
            else update_fine(join(base_df, final_params))
        )


def _make_join_function(
    join_keys: Sequence[str], can_broadcast: bool
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    if can_broadcast:
        return lambda cells, params: cells.join(F.broadcast(params), list(join_keys))
    return lambda cells, params: join_aggregate(cells, params, join_keys)
