"""Groups of near-duplicate documents, by circulant MinHash and exact Jaccard verification.

Any two documents that share a band are candidates, and no link among candidates is lost. But a bucket may hold a
third of the corpus, so they are settled in steps of which all but the last are linear:

1. Documents with equal sets are linked by a fingerprint, and only one of them enters the buckets.
2. The buckets that have the same first document form its neighbourhood, and each member is verified against that
   document. This joins up groups of close copies.
3. In neighbourhoods that still span several components, a document drops out if too few of its shingles occur in
   any other component. This rules out documents that merely quote the same passage.
4. The rest are compared on their full sets, tile by tile, and each tile reports only edges that connect them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_128_digest

from cartilha.llm.components import connected_components
from cartilha.llm.frames import (
    MAX_BROADCAST_BYTES,
    wrap_row,
    doc_id,
    broadcast_if_small,
    unwrap_row,
    text_or_empty,
)
from cartilha.llm.minhash import CirculantMinHash
from cartilha.llm.tasks import map_rows, make_text_udf
from cartilha.llm.tiles import compare_within_groups, min_connected_ids
from cartilha.operators.joins import join_aggregate
from cartilha.sources.scratch import materialize, release_materialized

_LINKS_SCHEMA = "doc_id bigint, other bigint"

# A block of a tile holds fewer documents if they average more shingles than this.
_SHINGLES_PER_BLOCK_ROW = 1024
_SHINGLE_BATCH_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_rows: int = 192,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the intersection of their shingle sets is at least ``min_percent`` of the union.
    ``component_id`` is the smallest id that links lead to, and that document is the one ``kept``.

    Texts count whole, however long. A null or wordless text, and a row without an id, is linked with nothing and
    kept. Rows that repeat an id each get a result row, and are one node that has the links of all their texts.
    Other columns are ignored, and no rows give no rows. Calling this runs jobs.
    """
    texts = docs.select(doc_id(), text_or_empty())
    signed = materialize(_compute_signatures(texts, minhash))
    linkable = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")

    members = materialize(_find_candidate_groups(linkable))
    member_ids = broadcast_if_small(
        members.select("doc_id").distinct(), max_broadcast_bytes
    )
    candidates = materialize(texts.join(member_ids, "doc_id", "left_semi"))
    components = connected_components(
        _find_identical_sets(linkable).union(
            _link_to_representatives(members, candidates, minhash, min_percent)
        )
    )

    undecided = materialize(
        _filter_cross_component_groups(_with_component(members, components))
    )
    if not undecided.isEmpty():
        hopeful = materialize(
            _prune_by_shingle_overlap(undecided, candidates, minhash, min_percent)
        )
        links = materialize(
            _find_cross_component_links(
                hopeful, candidates, minhash, min_percent, block_rows
            )
        )
        if not links.isEmpty():
            components = _merge_components(components, connected_components(links))
        release_materialized(hopeful, links)
    release_materialized(members, candidates, undecided)

    grouped = _with_component(signed.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all their columns.

    Of kept rows that repeat an id one stays: the one with the longest text, and of those the one that is first as
    JSON. Rows without an id all stay.
    """
    groups = find_near_duplicates(docs, **options).filter("doc_id IS NOT NULL")
    verdicts = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    limit = options.get("max_broadcast_bytes", MAX_BROADCAST_BYTES)
    judged = wrap_row(docs, doc_id(), text_or_empty()).join(
        broadcast_if_small(verdicts, limit), "doc_id", "left"
    )
    kept = judged.filter("kept IS NULL").select("row")
    if not verdicts.filter("kept").isEmpty():
        best = F.min_by("row", F.struct(-F.length("text"), F.to_json("row"))).alias(
            "row"
        )
        kept = kept.union(
            judged.filter("kept").groupBy("doc_id").agg(best).select("row")
        )
    return unwrap_row(kept)


def _compute_signatures(texts: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for identifier, text in rows:
            shingles = minhash.shingles(text)
            yield identifier, len(shingles), xxh3_128_digest(shingles), minhash.buckets(
                shingles
            )

    return map_rows(
        texts,
        sign,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _find_key_collisions(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key several documents have, with the ``first`` of those."""
    ends = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return join_aggregate(rows, ends.filter("first < last").drop("last"), [key])


def _find_identical_sets(signed: DataFrame) -> DataFrame:
    return _find_key_collisions(
        signed.select("doc_id", "fingerprint"), "fingerprint"
    ).select("doc_id", "first")


def _find_candidate_groups(signed: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the ``first`` document of each bucket in which it has company."""
    originals = signed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    in_buckets = originals.select("doc_id", F.explode("buckets").alias("bucket"))
    return (
        _find_key_collisions(in_buckets, "bucket").select("doc_id", "first").distinct()
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component", "doc_id")).drop(
        "component"
    )


def _merge_components(components: DataFrame, of_components: DataFrame) -> DataFrame:
    """The components of nodes once some components have themselves been connected."""
    moved = components.join(
        of_components.toDF("component", "larger"), "component", "left"
    )
    return moved.select(
        "node", F.coalesce("larger", "component").alias("component")
    ).union(of_components)


def _meets_jaccard_threshold(
    common: np.ndarray | int, both_sizes: np.ndarray | int, min_percent: int
) -> np.ndarray | bool:
    return 100 * common >= min_percent * (both_sizes - common)


def _link_to_representatives(
    members: DataFrame, texts: DataFrame, minhash: CirculantMinHash, min_percent: int
) -> DataFrame:
    """The links of members to their first document. Texts travel rather than sets, as they are smaller."""

    def verify(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for member, first, *both in pairs:
            one, other = map(minhash.shingles, both)
            common = len(np.intersect1d(one, other, assume_unique=True))
            if common and _meets_jaccard_threshold(
                common, len(one) + len(other), min_percent
            ):
                yield member, first

    pairs = (
        members.filter("doc_id != first")
        .join(texts.toDF("first", "first_text"), "first")
        .join(texts, "doc_id")
    )
    return map_rows(
        pairs.select("doc_id", "first", "text", "first_text"), verify, _LINKS_SCHEMA
    )


def _filter_cross_component_groups(members: DataFrame) -> DataFrame:
    spread = members.groupBy("first").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    )
    return join_aggregate(members, spread.filter("is_mixed"), ["first"], "left_semi")


def _prune_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, minhash: CirculantMinHash, min_percent: int
) -> DataFrame:
    """The members, with ``n_shingles``, of whose shingles other components have enough for a link to be possible."""
    shingles = make_text_udf(minhash.shingles, ArrayType(LongType()))
    sets = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    ).withColumn("set", shingles("text"))
    holders = sets.select(
        "doc_id",
        "component_id",
        F.size("set").alias("n_shingles"),
        F.explode_outer("set").alias("shingle"),
    )
    spread = holders.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_common")
    )
    counts = (
        join_aggregate(holders, spread.filter("is_common"), ["shingle"], "left_semi")
        .groupBy("doc_id")
        .agg(
            F.min("n_shingles").cast("bigint").alias("n_shingles"),
            F.count("*").alias("n_common"),
        )
    )
    return members.join(
        counts.filter(100 * F.col("n_common") >= min_percent * F.col("n_shingles")),
        "doc_id",
    )


def _find_cross_component_links(
    members: DataFrame,
    texts: DataFrame,
    minhash: CirculantMinHash,
    min_percent: int,
    block_rows: int,
) -> DataFrame:
    """Pairs of components that are enough to connect all those with similar members in one neighbourhood."""

    def compare(
        is_pair: np.ndarray, _: tuple, component_ids: tuple, own_texts: tuple
    ) -> set[tuple]:
        components = np.array(component_ids)
        sets = list(map(minhash.shingles, own_texts))
        sizes = np.array(list(map(len, sets)))
        common = _count_common_shingles(sets)
        is_similar = (common > 0) & _meets_jaccard_threshold(
            common, sizes[:, None] + sizes, min_percent
        )
        roots = min_connected_ids(
            components,
            *np.nonzero(is_pair & is_similar & (components[:, None] != components))
        )
        return {
            link
            for link in zip(component_ids, roots.tolist(), strict=True)
            if link[0] != link[1]
        }

    weight = F.greatest(F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_BLOCK_ROW)
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    crowds = (
        members.groupBy("first")
        .agg(F.ceil(weight / block_rows).alias("blocks"), is_mixed)
        .filter("is_mixed")
    )
    rest = join_aggregate(members, crowds, ["first"]).join(texts, "doc_id")
    return compare_within_groups(
        rest,
        ["first"],
        F.col("blocks"),
        ["doc_id", "component_id", "text"],
        compare,
        _LINKS_SCHEMA,
    )


def _count_common_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The size of the intersection of any two different sets, as a product of their incidence matrix with itself."""
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, numbers, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = holders[numbers] > 1
    shared = np.count_nonzero(holders > 1)
    owners = owners[is_shared]
    columns = np.cumsum(holders > 1)[numbers[is_shared]] - 1
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, shared - first)), np.float32
        )
        here = (columns >= first) & (columns < first + _SHINGLE_BATCH_SIZE)
        incidence[owners[here], columns[here] - first] = 1
        common += (incidence @ incidence.T).astype(np.int64)
    return common
