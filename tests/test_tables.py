from itertools import count

import pytest
from pyspark.sql import functions as F

from cartilha.session import run_concurrently
from cartilha.sources import catalog
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Namespace
from tests.support import assert_same_rows, reopen_lake, rows, stop


@pytest.fixture
def figures(spark):
    return lambda *records: create_local_df(spark, records, "value int, ano int")


@pytest.fixture
def table(lake, figures):
    table = lake.silver["figures"]
    table.overwrite(figures((1, 2024), (2, 2025)), ["ano"])
    return table


def test_table_can_be_overwritten_from_itself_and_keeps_version_history(spark, table):
    assert table.overwrite(table.read().withColumn("doubled", 2 * F.col("value"))) == 2
    assert rows(spark.sql(f"SELECT doubled FROM {table.name}")) == [(2,), (4,)]
    assert rows(table.read_version(-2)) == [(1, 2024), (2, 2025)]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("value") < 2, 9).otherwise(F.raise_error("planned"))
    )
    for write in (
        table.overwrite,
        lambda df: table.replace_partitions(df, ["2024", "2025"]),
    ):
        with pytest.raises(Exception, match="planned"):
            write(failing_df)
    assert rows(table.read()) == [(1, 2024), (2, 2025)]


def test_version_not_committed_to_catalog_is_ignored(table, figures, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="planned"):
        patch.setattr(catalog, "point_view", stop)
        table.overwrite(figures((7, 2030)))
    table.replace_partitions(figures((3, 2025)), ["2025"])
    assert rows(table.read()) == [(1, 2024), (3, 2025)]
    assert len(table.versions()) == 1


@pytest.mark.parametrize("change", ["new columns", "two partitions"])
def test_write_is_atomic_when_any_catalog_statement_fails(
    spark, table, figures, monkeypatch, change
):
    table.overwrite(table.read(), ["ano"])
    old_rows = rows(table.read())
    new_df = figures((8, 2024), (9, 2025))
    original_sql = spark.sql
    for failure_index in count():
        statement_counter = count()
        with monkeypatch.context() as patch:
            patch.setattr(
                spark,
                "sql",
                lambda query: (
                    stop()
                    if next(statement_counter) == failure_index
                    else original_sql(query)
                ),
            )
            try:
                if change == "new columns":
                    table.overwrite(new_df.withColumn("extra", F.lit(0)))
                else:
                    table.replace_partitions(new_df, ["2024", "2025"])
                break
            except RuntimeError as error:
                assert "planned" in str(error)
        assert rows(spark.table(table.name)) == rows(table.read()) == old_rows
    assert failure_index >= 4 and rows(spark.table(table.name), "value", "ano") == rows(
        new_df
    )


def test_new_session_recovers_table_without_catalog_entry(lake, table, figures):
    table.replace_partitions(figures((4, None), (5, 2030)), ["2024", None])
    assert_same_rows(reopen_lake(lake).silver["figures"].read(), [(2, 2025), (4, None)])


def test_concurrent_first_reads_succeed(spark, lake, table):
    reopened_silver = reopen_lake(lake).silver
    assert (
        run_concurrently(spark, [lambda: reopened_silver["figures"].read().count()] * 8)
        == [2] * 8
    )


def test_catalog_retains_only_last_two_writes(spark, table, figures):
    for value in range(4):
        table.replace_partitions(figures((value, 2025)), ["2025"])
    assert (
        spark.sql(f"SHOW TABLES IN {table.namespace.name_of_files}")
        .filter("NOT isTemporary")
        .count()
        == 2
    )
    assert rows(table.read()) == [(1, 2024), (3, 2025)]
    assert rows(table.read_version(0)) == [(1, 2024), (2, 2025)]


def test_empty_table_preserves_schema(lake, figures):
    assert lake.silver["empty"].overwrite(figures(), ["ano"]) == 0
    assert reopen_lake(lake).silver["empty"].read().dtypes == [
        ("value", "int"),
        ("ano", "int"),
    ]


def test_supports_orc_format_and_special_characters_in_path(spark, tmp_path, figures):
    lake = Lake(
        spark, str(tmp_path / "d'água e sal"), prefix="awkward_", file_format="orc"
    )
    lake.gold["figures"].overwrite(figures((1, 2024)), ["ano"])
    lake.gold["figures"].replace_partitions(
        figures((2, 2024), (3, 2025)), ["2024", "2025"]
    )
    assert (
        rows(lake.gold["figures"].read())
        == rows(reopen_lake(lake).gold["figures"].read())
        == [(2, 2024), (3, 2025)]
    )
    assert list(tmp_path.rglob("*.orc"))


def test_preexisting_managed_table_is_readable_but_cannot_be_overwritten(
    spark, lake, figures
):
    lake.bronze.create()
    managed_table = lake.bronze["theirs"]
    figures((1, 2024)).write.saveAsTable(managed_table.name)
    with pytest.raises(RuntimeError, match="managed"):
        managed_table.overwrite(figures((2, 2025)))
    spark.catalog.refreshTable(managed_table.name)
    assert rows(managed_table.read()) == [(1, 2024)]


def test_table_name_collision_between_lakes_raises(spark, table, figures, tmp_path):
    conflicting_table = Namespace(spark, table.namespace.name, str(tmp_path))["figures"]
    for operation in (
        conflicting_table.read,
        lambda: conflicting_table.overwrite(figures()),
    ):
        with pytest.raises(RuntimeError, match="another lake"):
            operation()


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(LookupError, match="nothing has not been written"):
        lake.gold["nothing"].read()


@pytest.mark.parametrize("name", ["a b", "a;b", "../a", ""])
def test_names_must_be_plain_identifiers(spark, name):
    with pytest.raises(ValueError, match="valid name"):
        Namespace(spark, name)
