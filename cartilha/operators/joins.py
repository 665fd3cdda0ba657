"""Skew-tolerant joins and key filters."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.dedup import RowOrdering, deduplicate
from cartilha.sources.scratch import materialize, release_materialized

MAX_BROADCAST_BYTES = 32 * 1024**2
NUM_SALT_BUCKETS = 16

_KEY_HASH = "_key_hash"

# Memory per hash in a broadcast join's hash table, including index overhead.
_BROADCAST_BYTES_PER_HASH = 64

# The Bloom filter is stored as a table of pages of 64-bit words. Each key sets a few bits in a single word.
# These sizes give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_PAGE = 512


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join unaggregated batch or streaming rows to a stored lookup table, such as a directory.

    The lookup table is scanned for size and broadcast if it fits, avoiding a shuffle. Otherwise the join is
    salted, replicating the lookup table ``NUM_SALT_BUCKETS`` times. Salting also works in stateful streaming
    queries, where Spark does not split skewed partitions automatically.
    """
    if fits_broadcast(lookup_df, max_broadcast_bytes):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salted_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .join(salted_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def join_stored_table(
    df: DataFrame,
    stored_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a batch DataFrame to a stored table that may be nearly as large.

    The table is scanned for size and broadcast if it fits, avoiding a shuffle. Otherwise both sides are
    shuffled without replication, and adaptive query execution (AQE) splits skewed partitions.
    """
    return df.join(
        (
            F.broadcast(stored_df)
            if fits_broadcast(stored_df, max_broadcast_bytes)
            else stored_df
        ),
        list(on),
        how,
    )


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a flat DataFrame's estimated in-memory size is at most ``max_bytes``. Triggers a scan."""
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = reduce(add, byte_lengths, F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-group aggregate whose size is unknown until it is computed.

    The rebalance hint adds a stage boundary after the aggregate, so AQE sees its actual size and broadcasts
    it if it is small. Otherwise both join inputs are shuffles, which lets AQE split skewed partitions.
    """
    return df.join(agg_df.hint("rebalance"), list(on), how)


class KeyFilter(NamedTuple):
    """An approximate key membership filter, small enough to broadcast so that rows are tested without a shuffle.

    False positives are possible, but false negatives are not. Rows with the same key always get the same result.
    """

    summary: DataFrame
    matches: Column

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(F.broadcast(self.summary), self.matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`possible`: rows whose key is definitely not in the set."""
        return df.join(F.broadcast(self.summary), self.matches, "left_anti")


def build_key_filter(
    keys_df: DataFrame,
    key_cols: Sequence[str],
    probe_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> KeyFilter:
    """Build a filter from a stored or cached DataFrame's keys, including null, cast to ``probe_df``'s key types."""
    key_hash = _key_hash(probe_df, key_cols)
    return _build_filter_from_hashes(
        keys_df.select(key_hash.alias(_KEY_HASH)), key_hash, max_broadcast_bytes
    )


def build_duplicate_key_filter(
    df: DataFrame,
    key_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> KeyFilter:
    """Build a filter for keys that occur more than once, including null. Only key hashes are shuffled."""
    key_hash = _key_hash(df, key_cols)
    hashes = materialize(
        df.groupBy(key_hash.alias(_KEY_HASH)).count().filter("count > 1").drop("count")
    )
    key_filter = _build_filter_from_hashes(hashes, key_hash, max_broadcast_bytes)
    if key_filter.summary is not hashes:
        release_materialized(hashes)
    return key_filter


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter to rows whose key, including null, may occur in ``keys_df``, which should be stored or cached.

    ``df`` is not shuffled. All matches are kept, but false positives need an exact check; see :class:`KeyFilter`.
    """
    return build_key_filter(keys_df, key_cols, df, max_broadcast_bytes).possible(df)


def prefilter_duplicate_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter to rows whose key may be duplicated, to reduce downstream work; see :func:`prefilter_by_keys`."""
    return build_duplicate_key_filter(df, key_cols, max_broadcast_bytes).possible(df)


def _key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in key_cols]
    )


def _build_filter_from_hashes(
    hashes: DataFrame, key_hash: Column, max_bytes: int
) -> KeyFilter:
    """Use the 64-bit hashes directly if they fit in ``max_bytes``; otherwise build a Bloom filter from them.

    The Bloom filter is capped at ``max_bytes`` (minimum one page), so excess keys raise its false positive rate.
    """
    num_hashes = hashes.count()
    if num_hashes * _BROADCAST_BYTES_PER_HASH <= max_bytes:
        return KeyFilter(hashes, key_hash == F.col(_KEY_HASH))
    num_pages = max(
        1, min(num_hashes // _KEYS_PER_WORD, max_bytes // 8) // _WORDS_PER_PAGE
    )

    def locate_bits(hash_col: Column) -> tuple[Column, Column, Column]:
        """Derive the page index, word offset and bitmask, each from different bits of the hash."""
        positions = [
            F.shiftrightunsigned(hash_col, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ]
        word_index = hash_col.bitwiseAND(2**32 - 1) % (num_pages * _WORDS_PER_PAGE)
        return (
            F.floor(word_index / _WORDS_PER_PAGE),
            (word_index % _WORDS_PER_PAGE).cast("int"),
            reduce(_bitwise_or, bits),
        )

    zero_words = hashes.sparkSession.range(num_pages * _WORDS_PER_PAGE).select(
        *locate_bits(F.col("id"))[:2], F.lit(0)
    )
    masks = (
        hashes.select(*locate_bits(F.col(_KEY_HASH)))
        .toDF("_page", "word", "bits")
        .union(zero_words)
    )
    words = masks.groupBy("_page", "word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    bloom_df = materialize(
        words.groupBy("_page").agg(sorted_words["bits"].alias("_words"))
    )
    page, word_offset, mask = locate_bits(key_hash)
    return KeyFilter(
        bloom_df,
        (page == F.col("_page"))
        & (F.get("_words", word_offset).bitwiseAND(mask) == mask),
    )


def _bitwise_or(bits: Column, others: Column) -> Column:
    return bits.bitwiseOR(others)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, so null keys match each other."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_condition = reduce(
        and_,
        [F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def enrich_from_directory(
    df: DataFrame,
    directory: DataFrame,
    on: str,
    key_cols: Sequence[str],
    ordering: RowOrdering = RowOrdering(),
) -> DataFrame:
    """Deduplicate ``df`` by ``key_cols`` and left join the directory using the join key ``on``.

    The directory is the source of truth: its columns replace same-named columns in ``df``, even for unmatched
    rows, which are kept with nulls. Duplicate directory keys would fan out the join and raise ``ValueError``.
    """
    require_unique(directory, on)
    directory_cols = [name for name in directory.columns if name != on]
    if conflicting_cols := sorted(set(directory_cols) & set(key_cols)):
        raise ValueError(
            f"The directory would replace the key columns {conflicting_cols}."
        )
    return deduplicate(df.drop(*directory_cols), key_cols, ordering).join(
        directory, on, "left"
    )


def require_unique(directory: DataFrame, key_col: str) -> None:
    """Raise ``ValueError`` if a non-null value of ``key_col`` occurs more than once."""
    duplicate = (
        directory.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise ValueError(
            f"The directory lists {key_col} {duplicate[key_col]!r} {duplicate['count']} times."
        )


def find_orphan_codes(df: DataFrame, directory: DataFrame, on: str) -> DataFrame:
    """Return the values of ``on`` with no directory match, including null, each with its ``row_count``.

    Rows are aggregated before the join, so each code is joined only once.
    """
    return (
        df.groupBy(on)
        .agg(F.count("*").alias("row_count"))
        .join(directory.select(on), on, "left_anti")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    range_cols: tuple[str, str],
    width: int,
    tile_rows: int = 128,
) -> DataFrame:
    """Join rows with equal ``on`` keys whose left and right ``range_cols`` differ by at most ``width``.

    Values are bucketed into bands of ``width``, and rows are compared only within the same or adjacent bands.
    Skewed bands are salted: their left rows are split into tiles of about ``tile_rows`` and joined in parallel.
    """
    left_value, right_value = map(F.col, range_cols)

    def floor_to_band(value: Column) -> Column:
        return value - F.pmod(value, width)

    band_keys = [*on, "_band"]
    left = left.withColumn("_band", floor_to_band(left_value))
    right = right.withColumn(
        "_band",
        F.explode(
            F.array([floor_to_band(right_value) + n * width for n in (-1, 0, 1)])
        ),
    )
    skewed_bands = (
        left.groupBy(*band_keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted_left = join_aggregate(left, skewed_bands, band_keys, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    salted_right = join_aggregate(right, skewed_bands, band_keys, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        salted_left.drop("_tiles")
        .join(salted_right.drop("_tiles"), [*band_keys, "_tile"])
        .filter(F.abs(left_value - right_value) <= width)
        .drop("_band", "_tile")
    )
