"""Tests for reading batch sources and landing files. The malformed files are synthetic."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from cartilha.sources.csv import read_csv, write_csv
from cartilha.sources.landing import (
    EVENT_FIELDS,
    Landing,
    validate_events,
    parse_events,
)
from cartilha.sources.manifest import Source, load_manifest
from cartilha.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    release_materialized,
    new_scratch_path,
    create_local_df,
)
from tests.support import EVENT, assert_same_rows, make_event_json, rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " 007 ",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#x",
        "null",
        "São \U0001f600",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300]
    records = [(text, number) for text in texts for number in numbers] * 2
    schema = "text string, number double"
    write_csv(create_local_df(spark, records, schema), str(tmp_path / "download"))
    assert rows(read_csv(spark, str(tmp_path / "download"), schema)) == rows(records)


@pytest.mark.parametrize(
    "text", ["ano,code\n1,2\n", "code,year\n1,2\n", "code,ano\n1,many\n"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "download.csv").write_text(text)
    with pytest.raises(Exception, match="download.csv"):
        read_csv(spark, str(tmp_path), "code string, ano bigint").collect()


def test_large_csv_is_split_across_partitions_unless_multiline(spark, tmp_path):
    (tmp_path / "plain [1].csv").write_text("code,ano\n" + '"a,""b""",2026\n' * 700_000)
    (tmp_path / "spanning.csv").write_text('code,ano\n"two\nlines",2025\n')
    df = read_csv(spark, str(tmp_path), "code string, ano int").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_stats = (
        df.groupBy("code", "ano", "task")
        .count()
        .groupBy("code", "ano")
        .agg({"count": "sum", "task": "count"})
    )
    actual = rows(partition_stats, "code", "ano", "sum(count)", "count(task)")
    assert [row[:3] for row in actual] == [
        ('a,"b"', 2026, 700_000),
        ("two\nlines", 2025, 1),
    ]
    assert actual[0][3] > 1


def test_manifest_configures_formats_paths_and_options(spark, tmp_path):
    create_local_df(spark, [("007",)], "code string").write.orc(
        str(tmp_path / "first.orc")
    )
    (tmp_path / "export.txt").write_text("code;ano\n007;2026\n")
    (tmp_path / "third.json").write_text('{"code": "007"}\n')
    csv_config = {
        "format": "csv",
        "path": "export.txt",
        "schema": "code string, ano int",
        "options": {"sep": ";"},
    }
    entries = [
        {"table": "first", "format": "orc"},
        {"table": "second", **csv_config},
        {"table": "third", "format": "json"},
    ]
    (tmp_path / "manifest.json").write_text(
        json.dumps([{"dataset": "d", "source": "s", **e} for e in entries])
    )
    manifest = load_manifest(spark, str(tmp_path / "manifest.json"))
    assert [rows(source.read(spark, str(tmp_path)), "code") for source in manifest] == [
        [("007",)]
    ] * 3


def test_custom_data_source_is_configured_through_options(spark):
    class Reader(DataSourceReader):
        def __init__(self, code):
            self.code = code

        def read(self, partition):
            yield (self.code,)

    class Publisher(DataSource):
        def reader(self, schema):
            return Reader(self.options["code"])

    spark.dataSource.register(Publisher)
    source = Source(
        "d", "s", "t", format="Publisher", schema="code string", options={"code": "007"}
    )
    assert rows(source.read(spark, "unused")) == [("007",)]


def test_csv_source_requires_schema(spark):
    with pytest.raises(ValueError, match="needs a schema"):
        Source("d", "s", "t", format="csv").read(spark, "anywhere")


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_materialized_deletes_folder(spark):
    materialized_df = materialize(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    assert folder.exists()
    release_materialized(materialized_df)
    assert not folder.exists()


def test_scratch_path_requires_shared_folder_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "rows")


def land_and_read_files(spark, folder, file_contents):
    for name, text in file_contents.items():
        (folder / name).write_text(text, encoding="utf-8")
    return Landing(str(folder)).read(spark)


def test_invalid_field_does_not_affect_parsing_of_other_fields(spark, tmp_path):
    cases = {
        "a name+with 100%.json": (json.dumps(EVENT, indent=2), {}),
        "undeclared": (make_event_json(dispositivo={"ano": 1999}, Rede="privada"), {}),
        "quoted_number": (make_event_json(proficiencia="800"), {"proficiencia": None}),
        "whole_score": (make_event_json(proficiencia=700), {"proficiencia": 700.0}),
        "fractional_year": (make_event_json(ano=2026.0), {"ano": None}),
        "huge_year": (make_event_json(ano=2**31), {"ano": None}),
        "numeric_code": (
            make_event_json(id_municipio=600010007.0),
            {"id_municipio": "600010007.0"},
        ),
        "listed_network": (make_event_json(rede=[1]), {"rede": "[1]"}),
        "nested_namesake": (
            make_event_json(id_municipio={"id_municipio": 7}),
            {"id_municipio": '{"id_municipio":7}'},
        ),
        "braced_text": (make_event_json(rede="{not json"), {"rede": "{not json"}),
        "cut_off": (make_event_json()[:-1], dict.fromkeys(EVENT)),
        "two_objects": (make_event_json() * 2, dict.fromkeys(EVENT)),
    }
    files = land_and_read_files(
        spark,
        tmp_path,
        {"blank": " \n", **{name: text for name, (text, _) in cases.items()}},
    )
    expected = [
        (name, *(EVENT | overrides).values()) for name, (_, overrides) in cases.items()
    ]
    assert_same_rows(parse_events(files).select("arquivo", *EVENT_FIELDS), expected)


def test_validation_assigns_first_matching_status(spark, tmp_path):
    cases = [
        ("\t\n", "empty", None),
        ("plain text", "malformed", None),
        (f"[{make_event_json()}]", "malformed", None),
        (make_event_json(id_aluno=None, peso_aluno="1"), "wrong_type", "peso_aluno"),
        (make_event_json(id_municipio=7, ano="2026"), "wrong_type", "id_municipio"),
        ("{}", "missing_required", "id_aluno"),
        (make_event_json(ano=None, timestamp_evento="soon"), "missing_required", "ano"),
        (
            make_event_json(timestamp_evento="2026-10-01"),
            "bad_time",
            "timestamp_evento",
        ),
        (make_event_json(id_aluno="", proficiencia=None, versao=2), "accepted", None),
    ]
    files = land_and_read_files(
        spark,
        tmp_path,
        {f"{index}.json": text for index, (text, *_) in enumerate(cases)},
    )
    assert_same_rows(
        validate_events(files).select("conteudo", "status", "field_name"), cases
    )
