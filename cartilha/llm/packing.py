"""Document packing into training sequences with shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Documents are split into
pieces no longer than one sequence, so the length histogram is bounded by the sequence capacity regardless of corpus
size. The packing plan is computed from the histogram alone and maps rank ranges of each length to ranges of
sequences. Pieces are then ranked within their length and joined to the plan. Their token ids are materialized once
and are only shuffled if the rank table is too large to broadcast.
"""

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import MAX_BROADCAST_BYTES, broadcast_if_small
from cartilha.llm.tokens import ID_TYPE
from cartilha.sources.scratch import materialize, create_local_df

_ID_BYTES = ID_TYPE.itemsize


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, one piece per sequence.

    Covers ``pieces`` pieces of length ``piece_length``, starting at ``first_rank``. For each piece, the ``taken``
    tokens after the first ``skipped`` are written at ``offset`` in its sequence.
    """

    piece_length: int
    first_rank: int
    pieces: int
    skipped: int
    taken: int
    first_sequence: int
    offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the shortest packing pattern, or to new sequences if they do not fit.

    A pattern is a range of sequences with the same layout. It is split in two if it has more sequences than there
    are pieces left. No new sequences are opened once they would push the padding above ``max_padding``. From then
    on, a piece that does not fit fills the shortest pattern and its remainder is requeued with a shorter length.
    """
    total_tokens = sum(length * n_pieces for length, n_pieces in histogram.items())
    max_sequences = max(
        -(-total_tokens // capacity), int(total_tokens / capacity / (1 - max_padding))
    )
    pending = [(-length, length, 0, n_pieces) for length, n_pieces in histogram.items()]
    heapify(pending)
    patterns, n_opened = [], 0
    while pending:
        neg_length, piece_length, first_rank, n_pieces = heappop(pending)
        length = -neg_length
        if n_opened < max_sequences and not (
            patterns and patterns[0][0] + length <= capacity
        ):
            n_new = min(-(-n_pieces // (capacity // length)), max_sequences - n_opened)
            heappush(patterns, (0, n_opened, n_new))
            n_opened += n_new
        offset, first_sequence, n_sequences = heappop(patterns)
        n_placed = min(n_pieces, n_sequences)
        n_tokens = min(length, capacity - offset)
        yield Placement(
            piece_length,
            first_rank,
            n_placed,
            piece_length - length,
            n_tokens,
            first_sequence,
            offset,
        )
        if n_placed < n_sequences:
            heappush(
                patterns, (offset, first_sequence + n_placed, n_sequences - n_placed)
            )
        if offset + n_tokens < capacity:
            heappush(patterns, (offset + n_tokens, first_sequence, n_placed))
        if n_placed < n_pieces:
            heappush(
                pending,
                (-length, piece_length, first_rank + n_placed, n_pieces - n_placed),
            )
        if n_tokens < length:
            heappush(pending, (n_tokens - length, piece_length, first_rank, n_placed))


def pack_documents(
    tokenized: DataFrame,
    capacity: int = 1024,
    max_padding: float = 0.005,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Pack the output of ``tokenize`` into sequences of at most ``capacity`` tokens, returning one row per piece.

    Every token belongs to exactly one piece. A piece has ``doc_id``, ``start`` (its token offset in the document),
    ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and its ``offset`` in that sequence. Sequences are
    numbered from 0 and have no gaps. Total padding is at most ``max_padding`` of their combined capacity, or less
    than one sequence.

    Documents are never truncated. Each row is a separate document, even if its id is null or duplicated, and pieces
    of equal length are placed in input order. Other columns are ignored. Empty input produces empty output. Calling
    this function triggers Spark jobs.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share below one."
        )
    pieces = materialize(
        _split_into_numbered_pieces(tokenized, capacity), compression="zstd"
    )
    partition_stats = materialize(
        pieces.groupBy("piece_length", "slice").agg(
            F.count("*").alias("pieces"), F.min("serial").alias("first_serial")
        )
    )
    histogram = dict(partition_stats.groupBy("piece_length").sum("pieces").collect())
    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        tokenized.sparkSession,
        plan_packing(histogram, capacity, max_padding),
        plan_schema,
    )

    start_rank = F.sum("pieces").over(
        Window.partitionBy("piece_length").orderBy("slice")
    ) - F.col("pieces")
    rank_offsets = partition_stats.select(
        "piece_length", "slice", (start_rank - F.col("first_serial")).alias("shift")
    )
    relative_rank = F.col("serial") + F.col("shift") - F.col("first_rank")
    return (
        pieces.join(
            broadcast_if_small(rank_offsets, max_broadcast_bytes),
            ["piece_length", "slice"],
        )
        .join(broadcast_if_small(plan, max_broadcast_bytes), "piece_length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            "doc_id",
            (F.col("start") + F.col("skipped")).alias("start"),
            F.col("taken").alias("length"),
            _slice_token_ids(F.col("skipped"), F.col("taken")),
            "doc_tokens",
            (F.col("first_sequence") + relative_rank).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``token_ids``, ``n_tokens`` and piece ``offsets``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which can be batched as is.
    ``n_tokens`` excludes padding.
    """
    parts = F.col("parts")
    n_tokens = F.col("n_tokens")
    concatenated = F.aggregate(
        parts.token_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padded = F.rpad(
        concatenated,
        padded_length * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        n_tokens,
        parts.offset.alias("offsets"),
    )


def _slice_token_ids(start: Column, n_tokens: Column) -> Column:
    first_byte = (start * _ID_BYTES + 1).cast("int")
    n_bytes = (n_tokens * _ID_BYTES).cast("int")
    return F.substring("token_ids", first_byte, n_bytes).alias("token_ids")


def _split_into_numbered_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces, with consecutive ``serial`` values per length within each partition (``slice``)."""
    doc_tokens = F.col("doc_tokens")
    start = F.col("start")
    length = F.least(doc_tokens - start, F.lit(capacity))
    return (
        tokenized.select(
            "doc_id",
            "token_ids",
            (F.length("token_ids") / _ID_BYTES).cast("bigint").alias("doc_tokens"),
        )
        .withColumn(
            "start",
            F.explode(
                F.when(
                    doc_tokens > 0,
                    F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)),
                )
            ),
        )
        .select(
            "doc_id",
            doc_tokens,
            start,
            length.alias("piece_length"),
            _slice_token_ids(start, length),
        )
        .withColumn("serial", F.monotonically_increasing_id())
        .sortWithinPartitions("piece_length", "serial")
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
