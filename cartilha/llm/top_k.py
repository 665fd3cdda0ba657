"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm.

The algorithm is from Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
components of the vectors are dealt into m groups. Each group gives a list of partial scores, and a score is the
sum of its m entries.

1. The heads of all local lists are gathered and scored. The k-th best of them is a cutoff that the k-th best of
   all rows cannot fall below.
2. The cutoff goes to every block of rows. A row can reach it only if some entry reaches the uniform threshold,
   cutoff / m, so those entries are collected, and every other entry is known to lie below the threshold.
3. Rows whose upper bound still reaches the cutoff have their remaining entries looked up, and are ranked.

Neither side is assumed to be small: queries and rows meet in tiles of bounded size. A task holds all the lists of
its rows, so it looks up entries itself and sends at most k rows per query into a shuffle.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import is_finite_vector
from cartilha.llm.tasks import as_matrix
from cartilha.llm.tiles import replicate_across_blocks
from cartilha.sources.scratch import materialize

# With squared lengths below this, no score or bound overflows 64 bits.
MAX_SQUARED_LENGTH = 2**61

_ENTRY_BATCH_SIZE = 2**21
_SCORES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

# Given the entries by list, query and row, and the queries' rows, which pairs of query and row to score.
CandidateSelector = Callable[[np.ndarray, pa.Table], np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, in which each component x of ``embedding`` is ``floor(scale * x)``; stored.

    Left out are rows without an id, vectors that are null or have a null or non-finite component, and those so
    long that a score could overflow. Of rows that repeat an id, the one whose vector sorts first stays.
    """
    embedding = F.col("embedding")
    squared_length = F.aggregate(
        embedding, F.lit(0.0), lambda total, x: total + F.pow(F.abs(x) * scale + 1, 2)
    )
    return materialize(
        embeddings.select(
            F.col("vec_id").cast("bigint"), embedding.cast("array<double>")
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite_vector(embedding)
            & (squared_length < MAX_SQUARED_LENGTH)
        )
        .groupBy("vec_id")
        .agg(
            F.min(F.transform(embedding, lambda x: F.floor(x * scale))).alias("vector")
        )
    )


def top_k_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_rows: int = 32_768,
) -> DataFrame:
    """Each query's ``k`` best rows, or all if there are fewer: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs are results of :func:`quantize`. A query never finds the row with its own id, and ties go to the
    smaller id. Shorter vectors count as filled up with zeros, so an empty one scores 0. Other columns are ignored,
    and an empty side gives no rows. A task holds about ``block_rows`` of each side. Calling this runs jobs.
    """
    queries = queries.select("vec_id", "vector").toDF("query_id", "query")
    rows = rows.select("vec_id", "vector").toDF("row_id", "row")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    query_axis = "query_block", F.lit(max(math.ceil(queries.count() / block_rows), 1))
    row_axis = "row_block", F.lit(max(math.ceil(rows.count() / block_rows), cores))
    tile = ["query_block", "row_block"]

    def search(asking: DataFrame, selection: CandidateSelector) -> DataFrame:
        scored = (
            replicate_across_blocks(asking, "query_id", query_axis, row_axis)
            .groupBy(tile)
            .cogroup(
                replicate_across_blocks(rows, "row_id", row_axis, query_axis).groupBy(
                    tile
                )
            )
            .applyInArrow(
                lambda some_queries, some_rows: _search_tile(
                    some_queries, some_rows, selection, k, lists
                ),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )
        best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.row_number().over(best_first)).filter(
            F.col("rank") <= k
        )

    heads = search(queries, lambda entries, _: _select_top_per_list(entries, k))
    cutoffs = heads.groupBy("query_id").agg(F.min("score").alias("cutoff"))
    return search(queries.join(cutoffs, "query_id"), _select_by_upper_bound).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_top_per_list(entries: np.ndarray, k: int) -> np.ndarray:
    """Rows among the first k + 1 of any list; one of them may be the query itself."""
    depth = min(k + 1, entries.shape[2])
    chosen = np.zeros(entries.shape[1:], bool)
    for heads in np.argpartition(entries, -depth, axis=2)[:, :, -depth:]:
        np.put_along_axis(chosen, heads, True, axis=1)
    return chosen


def _select_by_upper_bound(entries: np.ndarray, queries: pa.Table) -> np.ndarray:
    """Rows that reach the cutoff if each entry below the threshold is taken to be as high as it can be."""
    cutoff = queries["cutoff"].to_numpy()[:, None]
    threshold = -(-cutoff // len(entries))
    return np.where(entries >= threshold, entries, threshold - 1).sum(axis=0) >= cutoff


def _search_tile(
    queries: pa.Table, rows: pa.Table, selection: CandidateSelector, k: int, lists: int
) -> pa.Table:
    """For each query, the exact scores of the k best rows among those that ``selection`` picks."""
    found = [_SCORES_SCHEMA.empty_table()]
    if not queries.num_rows or not rows.num_rows:
        return found[0]
    query_parts, row_parts = _split_components(queries["query"], rows["row"], lists)
    row_ids = rows["row_id"].to_numpy()
    step = max(1, _ENTRY_BATCH_SIZE // (lists * rows.num_rows))
    for first in range(0, queries.num_rows, step):
        asking = queries.slice(first, step)
        query_ids = asking["query_id"].to_numpy()
        entries = (
            query_parts[:, first : first + step] @ row_parts.transpose(0, 2, 1)
        ).astype(np.int64)
        query, row = np.nonzero(
            selection(entries, asking) & (query_ids[:, None] != row_ids)
        )
        scores = entries[:, query, row].sum(axis=0)
        is_among_best = np.arange(len(query)) - np.searchsorted(query, query) < k
        best = np.lexsort((row_ids[row], -scores, query))[is_among_best]
        found.append(
            pa.table(
                [query_ids[query[best]], row_ids[row[best]], scores[best]],
                _SCORES_SCHEMA,
            )
        )
    return pa.concat_tables(found).combine_chunks()


def _split_components(
    queries: pa.Array, rows: pa.Array, lists: int
) -> list[np.ndarray]:
    """Both sides by list, vector and component. They are doubles, which multiply fast, wherever that is exact."""
    longest = max(
        pc.max(pc.list_value_length(side)).as_py() for side in (queries, rows)
    )
    share = max(1, math.ceil(longest / lists))
    sides = [as_matrix(side, share * lists, np.int64) for side in (queries, rows)]
    exact_as_doubles = (
        share * math.prod(int(np.abs(side).max()) for side in sides) < 2**53
    )
    kind = np.float64 if exact_as_doubles else np.int64
    return [
        np.ascontiguousarray(side.reshape(-1, lists, share).transpose(1, 0, 2), kind)
        for side in sides
    ]
