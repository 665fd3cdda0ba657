from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.operators.dedup import (
    RowOrdering,
    find_duplicates,
    count_duplicates,
    smallest_distinct_values,
    deduplicate,
)
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows, rows

SCHEMA = "key string, weight double, place string, note int"
HIGHEST_WEIGHT = RowOrdering(highest=["weight"], lowest=["place"])

records = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]),
        st.sampled_from([-1.0, 0.5, 2.0, None]),
        st.sampled_from(["", "Z", "a", "é", "～", "\U0001f600", None]),
        st.sampled_from([1, 2, None]),
    ),
    max_size=40,
)


def brute_force_dedup(input_rows):
    def sort_key(row):
        _, weight, place, note = row
        return (
            weight is None,
            -(weight or 0),
            place is None,
            place or "",
            note is None,
            note or 0,
        )

    return list(
        {row[0]: row for row in sorted(input_rows, key=sort_key, reverse=True)}.values()
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(records, st.integers(1, 5))
def test_deduplicate_and_find_duplicates_match_brute_force_for_any_partitioning(
    spark, input_rows, num_partitions
):
    df = create_local_df(spark, input_rows, SCHEMA).repartition(num_partitions)
    expected = brute_force_dedup(input_rows)
    assert_same_rows(deduplicate(df, ["key"], HIGHEST_WEIGHT), expected)
    assert_same_rows(
        find_duplicates(df, ["key"], HIGHEST_WEIGHT),
        list((Counter(input_rows) - Counter(expected)).elements()),
    )


def test_deduplicate_takes_all_columns_from_same_row(spark):
    df = create_local_df(spark, [("a", 2.0, None, None), ("a", 1.0, "x", 1)], SCHEMA)
    assert rows(deduplicate(df, ["key"], HIGHEST_WEIGHT)) == [("a", 2.0, None, None)]


def test_handles_rows_with_only_key_columns(spark):
    df = create_local_df(spark, [("a",), ("a",), ("a",), (None,)], "key string")
    assert_same_rows(deduplicate(df, ["key"]), [("a",), (None,)])
    assert_same_rows(find_duplicates(df, ["key"]), [("a",), ("a",)])


def test_count_duplicates_includes_null_keys_and_is_zero_for_empty_input(spark):
    df = create_local_df(
        spark, [("a",), ("a",), ("b",), (None,), (None,), (None,)], "key string"
    )
    assert rows(count_duplicates(df, ["key"])) == [(3,)]
    assert rows(count_duplicates(df.limit(0), ["key"])) == [(0,)]


def test_smallest_distinct_values_sorts_codes_lexicographically(spark):
    codes_df = create_local_df(
        spark, [("9",), ("10",), ("10",), (None,), (" 99",), ("90",)], "code string"
    )
    assert_same_rows(
        smallest_distinct_values(codes_df, "code", 3), [(" 99", 1), ("10", 2), ("9", 3)]
    )
