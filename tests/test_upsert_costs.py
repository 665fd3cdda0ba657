"""Computing the changes from a small batch of events must not shuffle the rows of unaffected students."""

import pytest
from pyspark.sql import functions as F

from cartilha.gold.build import refresh_indicator, write_indicator
from cartilha.silver.indicators import municipality_directory
from cartilha.silver.student_table import (
    upsert_events,
    get_upsert_outcomes,
    write_students,
)
from cartilha.silver.students import union_results
from tests.support import event, register, result, rows, source

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")

NUM_STUDENTS = 5000


@pytest.fixture
def students(spark, lake):
    history = source(spark, "alunos", [result("s", 700, year=2026)]).crossJoin(
        spark.range(NUM_STUDENTS)
    )
    history = history.withColumn("id_aluno", F.col("id").cast("string")).drop("id")
    write_students(union_results(history), lake.silver["alunos"])
    return lake.silver["alunos"]


@pytest.fixture
def events(spark):
    return source(
        spark,
        "alunos_streaming",
        [event("1", 800.0, town="B"), event("2", 600.0), event("new", 750.0)],
    )


def max_shuffle_rows(df):
    """Execute the DataFrame and return the maximum number of rows written by any single shuffle."""

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from iter_shuffle_row_counts(child)

    df.collect()
    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_upsert_outcomes_shuffle_only_affected_students(students, events):
    upsert_events(students, events)
    outcomes = get_upsert_outcomes(students, events)
    assert max_shuffle_rows(outcomes) < 100
    assert rows(outcomes, "id_aluno", "merge_action") == [
        ("1", "updated"),
        ("2", "unchanged"),
        ("new", "inserted"),
    ]


def test_refresh_counts_unaffected_students_without_shuffling_them(
    spark, lake, students, events, monkeypatch
):
    directory = municipality_directory(register(spark, A="AA"))
    indicator = lake.gold["rates"]
    audit = lake.ops["audit"]
    write_indicator(students.read(), directory, indicator)
    shuffle_row_counts = []
    original_publish = audit.publish

    def publish_spy(df):
        shuffle_row_counts.append(max_shuffle_rows(df))
        return original_publish(df)

    monkeypatch.setattr(audit, "publish", publish_spy)
    changes = refresh_indicator(events, students, indicator, directory, audit)
    assert max(shuffle_row_counts) < 100
    assert rows(changes, "id_municipio", "students_after", "literate_after") == [
        ("A", NUM_STUDENTS, 1),
        ("B", 1, 1),
    ]
