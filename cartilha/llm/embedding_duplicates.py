"""Group near-duplicate embeddings using random-hyperplane LSH and exact cosine similarity verification.

A vector's hash code in each table is the sign pattern of a few random projections (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Vectors that collide in any table are compared.

Identical vectors are hashed once. Vectors are partitioned into bounded-size tiles that each cover many buckets, so
a vector is shuffled a few times rather than once per table. Candidate pairs are never shuffled: each tile emits a
link count and one edge per vector, which is enough to preserve connectivity. A pair that collides in several tables
is counted only in the first.

Every join has an explicit strategy hint. Spark estimates size from the files, which says little about the decoded
size of ids and vectors, and would otherwise broadcast tables that do not fit in driver memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.components import connected_components
from cartilha.llm.frames import is_finite_vector, broadcast_if_small
from cartilha.llm.hashing import distinct
from cartilha.llm.tasks import as_matrix
from cartilha.llm.tiles import min_connected_ids
from cartilha.operators.joins import join_aggregate
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize, release_materialized

_VECTOR_BATCH_SIZE = 1024
_CODE_BATCH_SIZE = 2**16

# Buckets with more vectors than this are compared by matrix multiplication, the rest pair by pair.
_LARGE_BUCKET_THRESHOLD = 16

_TILE_KEY = ["scope", "first_table", "end_table", "shard", "low_block", "high_block"]
_TILE_RESULT_SCHEMA = "original bigint, gained bigint, root bigint"


@dataclass(frozen=True)
class HyperplaneHash:
    """Random-hyperplane LSH that produces ``tables`` hash codes of ``bits`` sign bits each (at most 31).

    Vectors at angle a collide in no table with probability ``(1 - (1 - a / pi) ** bits) ** tables``. With the
    defaults, this false negative rate is 4e-4 at a cosine similarity of 0.93 and 6e-6 at 0.95.
    """

    tables: int = 96
    bits: int = 20
    seed: int = 0
    _planes: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return hash codes indexed by vector and table. Integer quantization keeps them identical across machines."""
        dim = vectors.shape[1]
        if dim not in self._planes:
            normals = np.random.RandomState(self.seed).standard_normal(
                (dim, self.tables * self.bits)
            )
            self._planes[dim] = np.rint(normals * 2**10)
        sign_bits = np.rint(_rescale_vectors(vectors) * 2**20) @ self._planes[dim] > 0
        return sign_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int32)
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    scope_col: str | None = "label",
    hashing: HyperplaneHash = HyperplaneHash(),
    block_rows: int = 512,
    tile_bytes: int = 96 * 1024**2,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Vectors are linked if they have the same dimension and ``scope_col`` value, share a hash code, and have a
    double-precision cosine similarity of at least ``min_cosine``. ``n_links`` counts a vector's direct links.
    ``component_id`` is the smallest id in its connected component, and the vector with that id is marked ``kept``.

    A row has no links and is kept if its id or ``scope_col`` is null, or if its ``embedding`` is null, empty, all
    zeros or has a null or non-finite element. Rows with a duplicate id each get the result of the valid row that
    sorts first. Other columns are ignored, and empty input yields empty output. Triggers Spark jobs.

    Each task holds about ``tile_bytes`` of vectors and hash codes, and multiplies ``block_rows`` vectors at a time.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector_type, numpy_dtype = (
        ("array<float>", np.float32) if is_float32 else ("array<double>", np.float64)
    )
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    vector = F.col("embedding").cast(vector_type)
    scope = F.col(scope_col).cast("string") if scope_col else F.lit("")
    is_valid = (
        scope.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    vectors = _deduplicate_by_id(
        valid_embeddings.select(vec_id, scope.alias("value"), vector.alias("vector"))
    )
    vectors = vectors.select(
        "vec_id",
        "vector",
        _fingerprint(F.col("value"), F.size("vector")).alias("scope"),
    )

    fingerprints = materialize(
        vectors.select(
            "vec_id",
            "scope",
            F.size("vector").alias("width"),
            _fingerprint("scope", "vector").alias("mark"),
        )
    )
    fingerprint_groups = materialize(
        fingerprints.groupBy("scope", "width", "mark").agg(
            F.min("vec_id").alias("original"), F.count("*").alias("copies")
        )
    )
    duplicate_groups = fingerprint_groups.filter("copies > 1").select(
        "mark", "original", "copies"
    )
    exact_duplicates = materialize(
        fingerprints.join(duplicate_groups.hint("merge"), "mark").select(
            "vec_id", "original", "copies"
        )
    )
    row_bytes = F.col("width") * np.dtype(numpy_dtype).itemsize + 4 * hashing.tables
    scopes = materialize(
        fingerprint_groups.groupBy(
            "scope", F.ceil(tile_bytes / 2 / row_bytes).alias("block_size")
        )
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / F.col("block_size")))
        .drop("count")
    )
    unique_vectors = (
        vectors.join(broadcast_if_small(exact_duplicates), "vec_id", "left")
        .filter("original IS NULL OR original = vec_id")
        .select(
            F.col("vec_id").alias("original"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
            "scope",
            "vector",
        )
        .join(broadcast_if_small(scopes), "scope")
    )
    # Pairing blocks replicates a vector once per other block; sharding by hash code replicates it once per table.
    needs_sharding = F.col("blocks") > hashing.tables
    unsharded_columns = {
        "first_table": F.lit(0),
        "end_table": F.lit(hashing.tables),
        "shard": F.lit(0),
    }
    grouped = unique_vectors.filter(~needs_sharding).withColumns(unsharded_columns)
    if not scopes.filter(needs_sharding).isEmpty():
        grouped = grouped.unionByName(
            _shard_by_hash_code(unique_vectors.filter(needs_sharding), hashing)
        )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _Tile(tile, hashing, min_cosine, block_rows).gains()

    tiles = _replicate_to_tiles(grouped).repartition(
        get_shuffle_partitions(embeddings.sparkSession), *_TILE_KEY
    )
    tile_results = materialize(
        tiles.groupBy(_TILE_KEY).applyInArrow(find_tile_links, _TILE_RESULT_SCHEMA)
    )
    release_materialized(fingerprints, fingerprint_groups, scopes)
    components = connected_components(tile_results.select("original", "root"))
    n_links = F.zeroifnull("gained") + F.zeroifnull(F.col("copies") - 1)
    component_id = F.coalesce("component", "original")
    link_counts = tile_results.groupBy("original").agg(F.sum("gained").alias("gained"))
    vector_results = link_counts.join(
        components.withColumnRenamed("node", "original").hint("merge"),
        "original",
        "left",
    )
    rows = embeddings.select(vec_id).join(
        exact_duplicates.hint("merge"), "vec_id", "left"
    )
    rows = rows.withColumn("original", F.coalesce("original", "vec_id"))
    return join_aggregate(
        rows, vector_results.hint("merge"), ["original"], "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit fingerprint of the column values."""
    return F.array([F.xxhash64(F.lit(salt), *columns) for salt in range(2)])


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the first row in sort order for each id. Only vectors with duplicate ids are shuffled."""
    duplicate_ids = materialize(
        vectors.groupBy("vec_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        release_materialized(duplicate_ids)
        return vectors
    hinted_ids = broadcast_if_small(duplicate_ids)
    first_rows = (
        vectors.join(hinted_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min(F.struct(vectors.columns)).alias("row"))
    )
    return vectors.join(hinted_ids, "vec_id", "left_anti").union(
        first_rows.select("row.*")
    )


def _shard_by_hash_code(vectors: DataFrame, hashing: HyperplaneHash) -> DataFrame:
    """Replicate each vector once per table, adding its bucket's ``shard`` and that shard's number of ``blocks``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims).to_pylist():
                same_dim_batch = batch.filter(pc.equal(dims, dim))
                for offset in range(0, same_dim_batch.num_rows, _VECTOR_BATCH_SIZE):
                    rows = same_dim_batch.slice(offset, _VECTOR_BATCH_SIZE)
                    codes = hashing.codes(as_matrix(rows["vector"], dim, np.float64))
                    yield rows.append_column(
                        "codes", pa.array(list(codes), pa.list_(pa.int32()))
                    )

    hashed = materialize(
        vectors.mapInArrow(
            hash_batches, f"{vectors.schema.toNullable().toDDL()}, codes array<int>"
        )
    )
    sharded = (
        hashed.select(
            *vectors.columns, F.posexplode("codes").alias("first_table", "code")
        )
        .withColumns(
            {
                "end_table": F.col("first_table") + 1,
                "shard": F.pmod(F.xxhash64("code"), F.col("blocks")),
            }
        )
        .drop("code", "blocks")
    )
    shard_key = ["scope", "first_table", "shard"]
    block_counts = materialize(
        sharded.groupBy(shard_key).agg(
            F.ceil(F.count("*") / F.min("block_size")).alias("blocks")
        )
    )
    return sharded.join(broadcast_if_small(block_counts), shard_key)


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to one tile per other block. ``is_home`` marks the tile that compares same-block pairs."""
    n_blocks = F.col("blocks")
    block = F.col("block")
    step = F.col("step")
    other_block = (block + step) % n_blocks
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("original"), n_blocks))
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.greatest(n_blocks - 1, F.lit(1))))
        )
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
                "is_home": step == 1,
            }
        )
        .select(*_TILE_KEY, "block", "is_home", "original", "copies", "vector")
    )


class _Tile:
    """Finds links among one tile's vectors, counting only pairs that first collide in its range of hash tables."""

    def __init__(
        self,
        rows: pa.Table,
        hashing: HyperplaneHash,
        min_cosine: float,
        block_rows: int,
    ):
        self._min_cosine = min_cosine
        self._block_rows = block_rows
        self._tables = range(
            rows["first_table"][0].as_py(), rows["end_table"][0].as_py()
        )
        self._ids, self._copies, self._block, self._is_home = (
            rows[name].to_numpy() for name in ("original", "copies", "block", "is_home")
        )
        self._vectors = (
            pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
        )
        self._codes = np.empty((hashing.tables, len(rows)), np.int32)
        for batch in _slices(0, len(rows), _VECTOR_BATCH_SIZE):
            self._codes[:, batch] = hashing.codes(
                self._vectors[batch].astype(np.float64)
            ).T

    def gains(self) -> pa.Table:
        """Return the id, link count and smallest connected id of each vector that has links."""
        ids, clusters = self._ids, self._crowds()
        indices = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        roots = indices
        for left, right in chain(
            self._links_within(clusters), self._links_across(clusters)
        ):
            np.add.at(link_counts, left, self._copies[right])
            np.add.at(link_counts, right, self._copies[left])
            roots = _union_components(roots, left, right)
        min_ids = min_connected_ids(ids, indices, roots)
        return pa.table(
            {"original": ids, "gained": link_counts, "root": min_ids}
        ).filter(link_counts > 0)

    def _buckets(self) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
        """Yield the table range, sorted bucket keys and corresponding row indices for each batch of tables."""
        for batch in _slices(
            0, len(self._tables), -(-_CODE_BATCH_SIZE // len(self._ids))
        ):
            tables = self._tables[batch]
            buckets = (np.array(tables)[:, None] << 32 | self._codes[tables]).ravel()
            order = np.argsort(buckets)
            yield tables, buckets[order], order % len(self._ids)

    def _crowds(self) -> np.ndarray:
        """Return a cluster label per row, merging rows in large buckets so they are compared once for all tables."""
        clusters = np.arange(len(self._ids))
        for _, buckets, rows in self._buckets():
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            sizes = np.diff(starts, append=len(buckets))
            is_large = sizes > _LARGE_BUCKET_THRESHOLD
            first_rows = np.repeat(rows[starts[is_large]], sizes[is_large])
            clusters = _union_components(
                clusters, first_rows, rows[np.repeat(is_large, sizes)]
            )
        return clusters

    def _links_within(
        self, clusters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        members = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
        members = members[np.argsort(clusters[members])]
        cluster_ends = np.searchsorted(clusters[members], clusters[members], "right")
        for left_slice in _slices(0, len(members), self._block_rows):
            for right_slice in _slices(
                left_slice.start, cluster_ends[left_slice][-1], self._block_rows
            ):
                left = members[left_slice]
                right = members[right_slice]
                left_vecs = self._exact(left)
                right_vecs = self._exact(right)
                is_linked = (
                    left_vecs
                    @ right_vecs.T
                    / np.sqrt(
                        np.outer(
                            _row_dot_products(left_vecs), _row_dot_products(right_vecs)
                        )
                    )
                    >= self._min_cosine
                )
                is_linked &= (
                    clusters[left, None] == clusters[right]
                ) & self._meet_here(left[:, None], right)
                left_idx, right_idx = np.nonzero(
                    np.triu(is_linked, 1)
                    if left_slice.start == right_slice.start
                    else is_linked
                )
                yield self._first_sharing(
                    self._tables, left[left_idx], right[right_idx]
                )

    def _links_across(
        self, clusters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tables, buckets, rows in self._buckets():
            positions, pairs = np.arange(len(rows)), []
            for offset in range(1, _LARGE_BUCKET_THRESHOLD):
                positions = positions[positions < len(rows) - offset]
                positions = positions[buckets[positions] == buckets[positions + offset]]
                left = rows[positions]
                right = rows[positions + offset]
                is_candidate = (clusters[left] != clusters[right]) & self._meet_here(
                    left, right
                )
                pairs.append(
                    (np.minimum(left, right) * len(clusters) + np.maximum(left, right))[
                        is_candidate
                    ]
                )
            left, right = np.divmod(distinct(np.concatenate(pairs)), len(clusters))
            is_linked = np.zeros(len(left), bool)
            for batch in _slices(0, len(left), _VECTOR_BATCH_SIZE):
                left_vecs = self._exact(left[batch])
                right_vecs = self._exact(right[batch])
                is_linked[batch] = (
                    _row_dot_products(left_vecs, right_vecs)
                    / np.sqrt(
                        _row_dot_products(left_vecs) * _row_dot_products(right_vecs)
                    )
                    >= self._min_cosine
                )
            yield self._first_sharing(tables, left[is_linked], right[is_linked])

    def _meet_here(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._block[left] != self._block[right]) | self._is_home[left]

    def _first_sharing(
        self, tables: range, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose first hash collision is in one of ``tables``."""
        keep_mask = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        for table, codes in enumerate(self._codes[: tables.stop]):
            if not len(pending):
                break
            is_collision = codes[left[pending]] == codes[right[pending]]
            keep_mask[pending[is_collision]] = table in tables
            pending = pending[~is_collision]
        return left[keep_mask], right[keep_mask]

    def _exact(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors as float64. Only float64 inputs are rescaled, as float32 products cannot overflow it."""
        vectors = self._vectors[rows]
        return (
            _rescale_vectors(vectors)
            if vectors.dtype == np.float64
            else vectors.astype(np.float64)
        )


def _slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each row's component root after adding the edges between ``left`` and ``right``."""
    needs_merge = roots[left] != roots[right]
    if not needs_merge.any():
        return roots
    return min_connected_ids(
        np.arange(len(roots)), roots[left[needs_merge]], roots[right[needs_merge]]
    )[roots]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to roughly unit magnitude by a power of two, which leaves the mantissas unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _row_dot_products(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    """Return the row-wise dot products of ``left`` with ``right``, or with itself if ``right`` is omitted."""
    return np.einsum("ij,ij->i", left, left if right is None else right)
