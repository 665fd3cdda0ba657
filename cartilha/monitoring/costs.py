"""Estimate storage and write costs for lake tables, and recommend maintenance to reduce them."""

from collections.abc import Iterator
from datetime import datetime
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.bronze.compaction import TARGET_FILE_BYTES
from cartilha.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from cartilha.operators.reshape import union_aligned
from cartilha.plans.run_log import RUN_LOG
from cartilha.sources.files import parse_name_timestamp
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import IS_LOG, Table

_TABLE_KEY = ["layer", "table_name"]
_SUM_COLUMNS = (
    "row_count",
    "file_count",
    "small_files",
    "appended_files",
    "bytes",
    "superseded_bytes",
    "write_seconds",
)
_FOLDER_SCHEMA = (
    "layer string, table_name string, folder string, is_current boolean, began timestamp, "
    "files bigint, bytes bigint, last_written timestamp"
)


def estimate_storage_costs(
    lake: Lake,
    price_per_gb_month: float = 0.023,
    price_per_cluster_hour: float = 2.0,
    stale_hours: float = 48,
) -> DataFrame:
    """Estimate usage and cost per table, plus a subtotal row per layer with a null ``table_name``.

    ``bytes`` and ``file_count`` cover the current files. Of those, ``small_files`` counts files in folders that
    average under a quarter of the target file size, and ``appended_files`` counts files from a stream, merge or log.
    ``superseded_bytes`` is the size of earlier versions.

    A layer's ``write_seconds`` is the duration of its latest successful stage in the run log, falling back to the
    wall-clock time covered by its writes. Tables are written concurrently, so it is prorated by their write durations.
    """
    folder_stats = _summarize_folders(lake)
    row_counts = [_count_rows(layer, table) for layer, table in _tables(lake)]
    totals = (
        union_aligned(
            [
                _summarize_storage(folder_stats),
                _estimate_write_seconds(lake, folder_stats),
                *row_counts,
            ]
        )
        .groupingSets([_TABLE_KEY, ["layer"]], *_TABLE_KEY)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS],
            F.max("last_written").alias("last_written"),
        )
    )
    age_hours = (
        F.unix_micros(F.current_timestamp()) - F.unix_micros("last_written")
    ) / MICROS_PER_HOUR
    return totals.withColumns(
        {
            "age_hours": age_hours,
            "bytes_per_row": F.try_divide("bytes", "row_count"),
            "monthly_storage_cost": (F.col("bytes") + F.col("superseded_bytes"))
            / 1024**3
            * price_per_gb_month,
            "run_cost": F.col("write_seconds") / 3600 * price_per_cluster_hour,
            "advice": F.when(
                F.col("table_name").isNotNull(),
                _recommend_maintenance(age_hours > stale_hours),
            ),
        }
    ).orderBy(*_TABLE_KEY)


def list_superseded_folders(lake: Lake) -> DataFrame:
    """List folders that no table references any more. They can be deleted while no job is writing.

    Cleanup is manual: jobs never delete the output of earlier runs.
    """
    return (
        _summarize_folders(lake)
        .filter("NOT is_current AND files > 0")
        .select(*_TABLE_KEY, "folder", "bytes", "last_written")
    )


def allocate_write_seconds(writes: DataFrame, stages: DataFrame) -> DataFrame:
    """Prorate each layer's run time across its table ``writes`` by duration, from ``began`` to ``ended``.

    ``stages`` provides ``seconds`` per layer. Layers missing from it use the union of their write intervals.
    """
    start, end = (
        F.unix_micros(name) / MICROS_PER_SECOND for name in ("began", "ended")
    )
    layer_window = Window.partitionBy("layer")
    prev_max_end = F.max(end).over(
        layer_window.orderBy("began").rowsBetween(Window.unboundedPreceding, -1)
    )
    layer_seconds = F.coalesce("seconds", F.sum("newly_covered").over(layer_window))
    duration_share = F.try_divide(end - start, F.sum(end - start).over(layer_window))
    return (
        writes.withColumn(
            "newly_covered",
            F.greatest(end - F.greatest(start, prev_max_end), F.lit(0.0)),
        )
        .join(stages, "layer", "left")
        .select(*_TABLE_KEY, (layer_seconds * duration_share).alias("write_seconds"))
    )


def _recommend_maintenance(is_stale: Column) -> Column:
    is_fragmented = (F.col("small_files") >= 32) & (
        2 * F.col("small_files") > F.col("file_count")
    )
    return (
        F.when(
            F.col("superseded_bytes") > 2 * F.col("bytes"), "expire earlier versions"
        )
        .when(is_fragmented & (F.col("appended_files") > 0), "compact")
        .when(is_fragmented, "write fewer files")
        .when(is_stale, "refresh")
        .otherwise("none")
    )


def _summarize_storage(folder_stats: DataFrame) -> DataFrame:
    file_count = F.col("files")
    size_bytes = F.col("bytes")
    is_current = F.col("is_current")
    return folder_stats.select(
        *_TABLE_KEY,
        F.when(is_current, file_count).alias("file_count"),
        F.when(
            is_current & (size_bytes < file_count * TARGET_FILE_BYTES / 4), file_count
        ).alias("small_files"),
        F.when(is_current & F.col("began").isNull(), file_count).alias(
            "appended_files"
        ),
        F.when(is_current, size_bytes).alias("bytes"),
        F.when(~is_current, size_bytes).alias("superseded_bytes"),
        F.when(is_current, F.col("last_written")).alias("last_written"),
    )


def _estimate_write_seconds(lake: Lake, folder_stats: DataFrame) -> DataFrame:
    writes = folder_stats.filter("is_current AND began < last_written").groupBy(
        *_TABLE_KEY, "began"
    )
    stages = create_local_df(lake.spark, [], "layer string, seconds double")
    if lake.ops[RUN_LOG].exists():
        successful_runs = (
            lake.ops[RUN_LOG]
            .read()
            .filter("status = 'succeeded'")
            .groupBy(F.col("stage").alias("layer"))
        )
        stages = successful_runs.agg(F.max_by("seconds", "started_at").alias("seconds"))
    return allocate_write_seconds(
        writes.agg(F.max("last_written").alias("ended")), stages
    )


def _summarize_folders(lake: Lake) -> DataFrame:
    """Return file statistics per data folder. Files are listed one folder at a time and never opened."""
    records = [
        (
            layer,
            table.short_name,
            folder,
            is_current,
            started_at,
            *table.namespace.files.usage(folder),
        )
        for layer, table in _tables(lake)
        for folder, is_current, started_at in _iter_table_folders(table)
    ]
    return create_local_df(lake.spark, records, _FOLDER_SCHEMA)


def _iter_table_folders(table: Table) -> Iterator[tuple[str, bool, datetime | None]]:
    """Yield each leaf folder, whether it is current, and its write start time (None for appended data)."""
    current_folders = set(table.current_folders())
    is_log = IS_LOG in table.properties()
    patterns = ("versions/*", "versions/*/*=*", "versions/*/*=*/*=*", "added/*=*")
    folders = [
        folder
        for pattern in patterns
        for folder in table.namespace.files.matching(table.location, pattern)
    ]
    for folder in sorted(set(folders) - set(map(dirname, folders))):
        folder_type, name, *_ = folder.removeprefix(f"{table.location}/").split("/")
        yield folder, folder in current_folders, (
            None if is_log or folder_type == "added" else parse_name_timestamp(name)
        )


def _tables(lake: Lake) -> list[tuple[str, Table]]:
    tables = [
        (layer, table)
        for layer, namespace in lake.layers.items()
        for table in namespace.tables()
    ]
    if not tables:
        raise LookupError(f"The lake at {lake.root} has no tables yet.")
    return tables


def _count_rows(layer: str, table: Table) -> DataFrame:
    count_df = table.read().agg(F.count("*").alias("row_count"))
    return count_df.withColumns(
        {"layer": F.lit(layer), "table_name": F.lit(table.short_name)}
    )
