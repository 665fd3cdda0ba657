"""Test that the live tables pass a bounded number of state keys to Python, regardless of batch size."""

from pyspark.sql import functions as F

from cartilha.silver.targets import clean_targets
from cartilha.streaming import live
from cartilha.streaming.runner import StreamConfig
from tests.support import event, register, rows, source

NUM_STUDENTS = 10_000


def append_events_and_stream(spark, folder, num_students, score, town):
    """Append an event for each of the first ``num_students`` students to ``folder`` and return a stream reading it."""
    events = source(
        spark, "alunos_streaming", [event("s", score, town=town)]
    ).crossJoin(spark.range(num_students))
    events = events.withColumn("id_aluno", F.col("id").cast("string")).drop("id")
    events.write.parquet(str(folder), "append")
    return spark.readStream.schema(events.schema).parquet(str(folder))


def count_state_rows(query):
    query.awaitTermination()
    return max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_students_sharing_a_state_key_are_updated_independently(spark, lake, tmp_path):
    table = lake.gold["live"]
    towns = register(spark, A="AA", B="BB")
    config = StreamConfig(lake.checkpoint("live"))
    for batch in [(NUM_STUDENTS, 700.0, "A"), (500, 800.0, "B")]:
        query = live.start_live_indicator(
            append_events_and_stream(spark, tmp_path, *batch), towns, table, config
        )
        assert count_state_rows(query) < NUM_STUDENTS / 2
    assert rows(table.read()) == [
        ("AA", 2026, NUM_STUDENTS - 500, 0, 0.0, 700.0),
        ("BB", 2026, 500, 500, 100.0, 800.0),
    ]


def test_alerts_count_all_students_sharing_a_state_key(spark, lake, tmp_path):
    raw_targets = source(
        spark, "meta_municipio", [("A", 2023, "municipal", None, *[50.0] * 7)]
    )
    events = append_events_and_stream(spark, tmp_path, NUM_STUDENTS, 700.0, "A")
    targets = clean_targets({"municipio": raw_targets})
    networks = lake.gold["networks"]
    alerts = lake.gold["alerts"]
    config = StreamConfig(lake.checkpoint("alerts"))
    assert (
        count_state_rows(
            live.start_target_alerts(events, targets, networks, alerts, config)
        )
        < NUM_STUDENTS / 2
    )
    assert rows(alerts.read(), "students", "shortfall") == [(NUM_STUDENTS, 50.0)]


def test_alerts_filter_null_municipalities_without_reparsing_json(
    spark, lake, tmp_path, capsys
):
    raw_targets = source(
        spark, "meta_municipio", [("A", 2023, "municipal", None, *[50.0] * 7)]
    )
    networks = lake.gold["networks"]
    alerts = lake.gold["alerts"]
    config = StreamConfig(lake.checkpoint("alerts"))
    for batch in [(30, 700.0, "A"), (5, 800.0, None)]:
        events = append_events_and_stream(spark, tmp_path, *batch)
        targets = clean_targets({"municipio": raw_targets})
        query = live.start_target_alerts(events, targets, networks, alerts, config)
        query.awaitTermination()
    assert rows(networks.read(), "id_municipio", "students") == [("A", 25)]
    assert rows(alerts.read(), "students", "shortfall") == [(25, 50.0)]
    query.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
