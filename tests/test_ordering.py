"""Test the range-partitioned operators against plain Python, with groups and ties that span several partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.operators.ordering import (
    exact_percentiles,
    with_neighbour_totals,
    with_running_totals,
    rank_distinct_values,
    with_rank_counts,
)
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows, largest_task_share


@pytest.fixture(scope="module")
def groups():
    """Return sorted (value, id) pairs per group. One hot group holds most rows, about half of which share a value."""
    rng, ids = random.Random(2), iter(range(10_000))
    sizes = {"hot": 2400, None: 400, "small": 7, "single": 1}
    return {
        group: sorted(
            (rng.choice([50.0, float(rng.randint(0, 99))]), next(ids))
            for _ in range(size)
        )
        for group, size in sizes.items()
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    records = [
        (group, *member) for group, members in groups.items() for member in members
    ]
    return create_local_df(
        spark, records, "team string, value double, id bigint"
    ).repartition(6, "id")


def expected_rank_counts(value, members):
    values = np.array(members)[:, 0]
    return int(sum(values < value)), int(sum(values == value)), int(sum(values > value))


@pytest.fixture(scope="module")
def standings(groups):
    return {
        (group, value): expected_rank_counts(value, members)
        for group, members in groups.items()
        for value in dict(members)
    }


def test_running_totals(frame, groups):
    expected = []
    for group, members in groups.items():
        totals = np.cumsum([value for value, _ in members]).tolist()
        expected += [
            (group, *member, total, totals[-1])
            for member, total in zip(members, totals, strict=True)
        ]
    assert_same_rows(
        with_running_totals(
            frame, ["team"], ["value", "id"], {"points": F.col("value")}
        ),
        expected,
    )


def test_rank_counts_per_row(frame, groups, standings):
    expected = [
        (group, value, id_, *standings[group, value])
        for group in groups
        for value, id_ in groups[group]
    ]
    assert_same_rows(with_rank_counts(frame, ["team"], "value"), expected)


def test_rank_counts_per_distinct_value(frame, standings):
    assert_same_rows(
        rank_distinct_values(frame, ["team"], "value"),
        [(*key, *counts) for key, counts in standings.items()],
    )


def test_percentiles_interpolate_linearly(frame, groups):
    percentiles = [0, 10, 33, 50, 90, 100]
    expected = [
        (
            group,
            len(members),
            *np.percentile([value for value, _ in members], percentiles).tolist(),
        )
        for group, members in groups.items()
    ]
    assert_same_rows(exact_percentiles(frame, ["team"], "value", percentiles), expected)


def test_neighbour_totals_span_block_boundaries(frame, groups):
    expected = [
        (
            group,
            value,
            id_,
            sum(
                neighbour_id
                for _, neighbour_id in members[max(0, index - 3) : index + 4]
            )
            - id_,
        )
        for group, members in groups.items()
        for index, (value, id_) in enumerate(members)
    ]
    actual = with_neighbour_totals(
        frame, ["team"], ["value", "id"], 3, {"ids": F.col("id")}, block_rows=4
    )
    assert_same_rows(actual, expected)


def test_single_group_of_tied_values_is_distributed_across_tasks(spark):
    skewed_df = spark.range(0, 40_000, 1, 8).withColumns(
        {"team": F.lit("only"), "value": F.lit(1.0)}
    )
    assert largest_task_share(with_rank_counts(skewed_df, ["team"], "value")) <= 0.3


def test_percentiles_of_empty_input_are_empty(frame):
    assert exact_percentiles(frame.filter("id < 0"), ["team"], "value", [50]).isEmpty()
