import math

import pytest

from cartilha.operators.reshape import multiset_diff, union_aligned, unpivot_years
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows


def test_unpivot_handles_mixed_numeric_types_and_preserves_nulls(spark):
    wide_df = create_local_df(
        spark,
        [("A", None, 80, "x")],
        "town string, goal_2024 double, goal_2025 bigint, goal_by string",
    )
    long_df = unpivot_years(wide_df, ["town"], "goal_", "year", "goal")
    assert long_df.dtypes == [("town", "string"), ("year", "int"), ("goal", "double")]
    assert_same_rows(long_df, [("A", 2024, None), ("A", 2025, 80.0)])


def test_unpivot_raises_without_year_columns(spark):
    with pytest.raises(ValueError, match="goal_<year>"):
        unpivot_years(spark.range(1), ["id"], "goal_", "year", "goal")


def test_union_aligns_columns_by_name_and_fills_missing_with_null(spark):
    left_df = create_local_df(spark, [(1, "x")], "a int, b string")
    right_df = create_local_df(spark, [(3, 2)], "c int, a bigint")
    assert_same_rows(union_aligned([left_df, right_df]), [(1, "x", None), (2, None, 3)])


def test_diff_counts_duplicates_and_distinguishes_nan_from_null(spark):
    old_df = create_local_df(
        spark, [(1.0,), (1.0,), (2.0,), (math.nan,)], "value double"
    )
    new_df = create_local_df(spark, [(1.0,), (None,), (math.nan,)], "value double")
    expected = [(1.0, 2, 1, "recounted"), (2.0, 1, 0, "removed"), (None, 0, 1, "added")]
    assert_same_rows(multiset_diff(old_df, new_df, ["value"]), expected)
    assert multiset_diff(old_df, old_df, ["value"]).isEmpty()
