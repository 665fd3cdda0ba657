import random

import pytest
from pyspark.sql import functions as F

from cartilha.operators.joins import (
    MAX_BROADCAST_BYTES,
    band_join,
    enrich_from_directory,
    fits_broadcast,
    join_null_safe,
    join_lookup,
    prefilter_by_keys,
    prefilter_duplicate_keys,
    find_orphan_codes,
    build_duplicate_key_filter,
)
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows, executed_plan, largest_task_share

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)


@pytest.fixture
def directory(spark):
    return create_local_df(
        spark, [("A", "North"), ("B", None)], "town string, region string"
    )


@parametrize_join_strategies
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, directory, limit, no_automatic_broadcast
):
    towns = create_local_df(
        spark, [("A",), ("A",), ("B",), ("C",), (None,)], "town string"
    )
    joined = join_lookup(towns, directory, ["town"], max_broadcast_bytes=limit)
    assert_same_rows(
        joined, [("A", "North"), ("A", "North"), ("B", None), ("C", None), (None, None)]
    )
    assert ("BroadcastHashJoin" in executed_plan(joined)) == bool(limit)


def test_shuffled_lookup_join_distributes_hot_key_across_tasks(
    spark, directory, no_automatic_broadcast
):
    skewed_df = spark.range(0, 32_000, 1, 16).withColumn(
        "town", F.when(F.col("id") >= 0, "A")
    )
    assert (
        largest_task_share(
            join_lookup(skewed_df, directory, ["town"], max_broadcast_bytes=0)
        )
        <= 0.5
    )


def test_fits_broadcast_accounts_for_string_length(spark):
    assert fits_broadcast(create_local_df(spark, [("x",), (None,)], "name string"), 100)
    assert not fits_broadcast(
        create_local_df(spark, [("x" * 100,)], "name string"), 100
    )


@parametrize_join_strategies
def test_prefilter_matches_null_keys_and_mixed_integer_types(
    spark, limit, no_automatic_broadcast
):
    df = create_local_df(
        spark,
        [("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", 1)],
        "id string, ano bigint",
    )
    keys_df = create_local_df(
        spark, [("a", 1), ("a", 1), (None, 1), ("c", 1)], "id string, ano int"
    )
    assert_same_rows(
        prefilter_by_keys(df, keys_df, ["id", "ano"], limit),
        [("a", 1), ("a", 1), (None, 1)],
    )


@parametrize_join_strategies
def test_prefilter_keeps_all_rows_with_duplicate_keys(
    spark, limit, no_automatic_broadcast
):
    duplicates = [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4)]
    df = create_local_df(spark, [*duplicates, ("b", 5)], "id string, value int")
    assert_same_rows(prefilter_duplicate_keys(df, ["id"], limit), duplicates)


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, no_automatic_broadcast
):
    df = spark.range(60_000)
    keys_df = spark.range(0, 60_000, 3)
    filtered = prefilter_by_keys(df, keys_df, ["id"], max_broadcast_bytes=64 * 1024)
    assert "Exchange hashpartitioning" not in executed_plan(filtered)
    candidate_ids = set(filtered.toArrow()["id"].to_pylist())
    assert candidate_ids >= set(range(0, 60_000, 3)) and len(candidate_ids) < 20_800


def test_saturated_key_filter_splits_rows_without_loss(spark):
    df = spark.range(20_000).union(spark.range(10_000))
    key_filter = build_duplicate_key_filter(df, ["id"], max_broadcast_bytes=0)
    assert key_filter.others(df).agg(F.min("id")).first()[0] >= 10_000
    assert_same_rows(key_filter.possible(df).union(key_filter.others(df)), df)


def test_null_safe_join_matches_null_but_not_empty_string(spark):
    left = create_local_df(spark, [(None,), ("",)], "key string")
    right = create_local_df(spark, [(None, 1)], "key string, value int")
    assert_same_rows(
        join_null_safe(left, right, ["key"], "left"), [(None, 1), ("", None)]
    )


def test_enrichment_overwrites_stale_columns_even_for_unmatched_keys(spark, directory):
    records = [("A", "stale", 2), ("A", "stale", 1), ("C", "stale", 3)]
    df = create_local_df(spark, records, "town string, region string, figure int")
    assert_same_rows(
        enrich_from_directory(df, directory, "town", ["town"]),
        [("A", 1, "North"), ("C", 3, None)],
    )


def test_enrichment_rejects_duplicate_directory_keys(directory):
    with pytest.raises(ValueError, match="lists town .* 2 times"):
        enrich_from_directory(directory, directory.union(directory), "town", ["town"])


def test_enrichment_rejects_overwriting_key_column(directory):
    with pytest.raises(ValueError, match="region"):
        enrich_from_directory(directory, directory, "town", ["town", "region"])


def test_null_and_unknown_codes_are_orphans(spark, directory):
    df = create_local_df(spark, [("A",), ("a",), ("a",), (None,)], "town string")
    assert_same_rows(find_orphan_codes(df, directory, "town"), [("a", 2), (None, 1)])


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_band_join_returns_each_pair_within_range_once(spark, tile_rows):
    rng = random.Random(1)
    left, right = (
        [(rng.choice("aaab"), rng.randint(-25, 25)) for _ in range(60)]
        for _ in range(2)
    )
    dfs = create_local_df(spark, left, "key string, x bigint"), create_local_df(
        spark, right, "key string, y bigint"
    )
    expected = [
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if key == right_key and abs(x - y) <= 7
    ]
    assert_same_rows(band_join(*dfs, ["key"], ("x", "y"), 7, tile_rows), expected)
