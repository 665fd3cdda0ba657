"""Partition an all-pairs comparison into tiles so that each task gets a bounded number of rows from both sides."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tasks import map_rows
from cartilha.session import get_shuffle_partitions


def replicate_across_blocks(
    df: DataFrame,
    key: str,
    own_axis: tuple[str, Column],
    other_axis: tuple[str, Column],
) -> DataFrame:
    """Distribute one side of a comparison across a grid of tiles.

    Each axis is a (column name, block count) pair. A row is assigned to one block of ``own_axis`` by hashing
    ``key``, then replicated to every block of ``other_axis``.
    """
    (own_col, n_own_blocks), (other_col, n_other_blocks) = own_axis, other_axis
    return df.withColumn(
        own_col, F.pmod(F.xxhash64(key), n_own_blocks).cast("int")
    ).withColumn(
        other_col, F.explode(F.sequence(F.lit(0), n_other_blocks.cast("int") - 1))
    )


def compare_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    n_blocks: Column,
    value_cols: Sequence[str],
    compare: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, covering every pair of rows within a group exactly once.

    Each group is split into ``n_blocks`` blocks, and a tile consists of one or two blocks. ``compare`` receives a
    boolean mask that selects each of the tile's pairs once, followed by the values of each column in ``value_cols``.
    The first of those columns must uniquely identify a row. The pairs themselves are never shuffled.
    """
    tile_key = [*group_cols, "low_block", "high_block"]
    tiled = (
        replicate_across_blocks(
            df, value_cols[0], ("own_block", n_blocks), ("other_block", n_blocks)
        )
        .withColumn("low_block", F.least("own_block", "other_block"))
        .withColumn("high_block", F.greatest("own_block", "other_block"))
        .select(*tile_key, "own_block", *value_cols)
        .repartition(get_shuffle_partitions(df.sparkSession), *tile_key)
        .sortWithinPartitions(tile_key)
    )

    def compare_tiles(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*_, low_block, high_block), tile_rows in groupby(
            sorted_rows, itemgetter(slice(len(tile_key)))
        ):
            own_blocks, *values = zip(
                *[row[len(tile_key) :] for row in tile_rows], strict=True
            )
            order_keys = np.array(values[0] if low_block == high_block else own_blocks)
            yield from compare(order_keys[:, None] < order_keys, *values)

    return map_rows(tiled, compare_tiles, schema)


def min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each tile row's connected component, given edges as ``left`` and ``right`` indices."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
