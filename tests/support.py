"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from importlib.resources import files
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.jobs import discover_jobs
from cartilha.silver.students import clean_students
from cartilha.sources.csv import DECLARED_SCHEMAS
from cartilha.sources.lake import Lake
from cartilha.sources.landing import RECEIVED_EVENT_SCHEMA
from cartilha.sources.scratch import create_local_df
from cartilha.sql import expand_includes

# Jobs that have a reference SQL file with the same name.
JOBS_WITH_SQL = {
    name: job
    for name, job in discover_jobs().items()
    if (files("cartilha") / f"{name.replace('.', '/sql/')}.sql").is_file()
}

# A valid synthetic event payload.
EVENT = {
    "id_aluno": "s1",
    "id_municipio": "A",
    "ano": 2026,
    "rede": "municipal",
    "proficiencia": 750.5,
    "peso_aluno": 1.25,
    "timestamp_evento": "2026-10-01T12:00:00Z",
}


def make_event_json(**overrides):
    """Serialize the default event to JSON, applying any field overrides."""
    return json.dumps(EVENT | overrides)


def result(
    student_id, score, weight=1.0, town="A", year=2025, network="municipal", school=1
):
    """Build a row for the ``alunos`` table."""
    return (
        student_id,
        year,
        town,
        school,
        network,
        None if score is None else str(score),
        weight,
    )


def event(
    student_id,
    score,
    weight=1.0,
    town="A",
    year=2026,
    event_time="2026-10-01T12:00:00Z",
    received=None,
):
    """Build a row for the ``alunos_streaming`` table."""
    return (
        student_id,
        town,
        year,
        "municipal",
        score,
        weight,
        event_time,
        received or datetime(2026, 10, 1, 13, tzinfo=UTC),
    )


def source(spark, table_name, records):
    """Create a DataFrame with the schema of the given source table."""
    return create_local_df(
        spark,
        records,
        {**DECLARED_SCHEMAS, "alunos_streaming": RECEIVED_EVENT_SCHEMA}[table_name],
    )


def make_students_df(spark, scores_by_group):
    """Build a silver students DataFrame from scores keyed by (municipality, year), with one school per key."""
    records = [
        result(f"{town} {year} {index}", score, town=town, year=year, school=school)
        for school, ((town, year), scores) in enumerate(scores_by_group.items())
        for index, score in enumerate(scores)
    ]
    return clean_students(source(spark, "alunos", records))


def register(spark, **states):
    """Build a ``diretorio_municipio`` DataFrame that maps each named municipality to the given state."""
    records = [
        (town, f"Town {town}", "1", state, f"State {state}", "North")
        for town, state in states.items()
    ]
    return source(spark, "diretorio_municipio", records)


def run_duckdb(folder, sql):
    """Expand SQL includes, run the query in DuckDB over a folder's Parquet tables, and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
        return connection.sql(expand_includes(sql)).to_arrow_table()


def rows(table, *columns):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples, with timestamps as naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, list):
        table = zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    return sorted((tuple(map(_normalize_value, row)) for row in table), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    """Measure skew as the fraction of rows in the largest partition of the DataFrame's final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def list_matching_files(table, condition="true"):
    """List the data files in the table's latest version that contain rows matching the condition."""
    return rows(
        table.read_stored().filter(condition).select("_metadata.file_path").distinct()
    )


def reopen_lake(lake):
    """Reopen the lake with no tables registered in the catalog, simulating a new session."""
    return Lake(lake.spark, lake.root, prefix=f"later_{uuid.uuid4().hex}_")


def precompute_concurrently(request, compute):
    """Call ``compute`` concurrently with the parameters of each selected test in the module.

    Small jobs leave most cores idle when run sequentially. Return a lookup function that gives the result for a
    set of parameters, or re-raises its exception.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            frozenset(params.items()): pool.submit(compute, **params)
            for params in param_sets
        }
    return lambda **params: futures[frozenset(params.items())].result()


def delete_last_commit(checkpoint_dir):
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def stop(*_):
    """Raise an error to simulate a failing job step."""
    raise RuntimeError("planned stop")


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "<NaN>" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]
