"""Compaction of the small files produced by frequent appends."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import join_null_safe
from cartilha.sources.files import HadoopFileSystem
from cartilha.sources.scratch import new_scratch_path, create_local_df
from cartilha.sources.tables import Table, has_value

TARGET_FILE_BYTES = 128 * 1024**2

# Maps each partition value, cast to string, to a numeric statistic.
type PerDivision = dict[str | None, float]

_PARTITION_KEY = "_division"
_SAMPLE_ROWS = 100_000
_RUNS_PER_FILE = 512


def compact(
    table: Table,
    partition_col: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the table into files of about ``target_file_bytes``, merging in any pending changes.

    The output is partitioned by ``partition_col``, which defaults to the existing partition column, or else the
    year column if present. If the table is already partitioned that way, only partitions with added rows or
    multiple small files are rewritten.

    The new files are committed only after their row counts are validated against the table, so an interruption
    at any point leaves it intact. Any stream that appends to the table must be stopped during compaction, and
    can resume from its checkpoint afterwards.
    """
    df, definition = table.read(), table.definition()
    partition_col = partition_col or next(
        (name for name in (*definition.partition_by, "ano") if name in df.columns), None
    )
    partition_by = [partition_col] if partition_col else []
    if definition.partition_by not in ([], partition_by):
        raise ValueError(
            f"The jobs that write {table.name} rely on its partitions {definition.partition_by}."
        )
    partition_key = (
        (F.col(partition_col) if partition_col else F.lit(None))
        .cast("string")
        .alias(_PARTITION_KEY)
    )
    needs_compaction = F.lit(True)
    if definition.partition_by == partition_by:
        partitions = _partitions_to_compact(table, partition_key, target_file_bytes)
        if not partitions:
            return
        needs_compaction = has_value(_PARTITION_KEY, partitions)
    df = df.select("*", partition_key).filter(needs_compaction)
    row_counts = _count_rows_per_partition(df)

    def validate_row_counts(compacted_df: DataFrame) -> None:
        for actual_df in (compacted_df, table.read()):
            if (
                _count_rows_per_partition(
                    actual_df.select(partition_key).filter(needs_compaction)
                )
                != row_counts
            ):
                raise RuntimeError(
                    f"The rewritten files do not hold the rows of {table.name}; it was left as it is."
                )

    if table.namespace.files.size(table.location) <= target_file_bytes:
        rows_per_file = row_counts
    else:
        bytes_per_row = _estimate_bytes_per_row(
            df.drop(*partition_by), row_counts, definition.file_format
        )
        rows_per_file = {
            value: target_file_bytes / size for value, size in bytes_per_row.items()
        }
    repartitioned_df = _one_task_per_file(df, row_counts, rows_per_file).drop(
        _PARTITION_KEY
    )
    if definition.partition_by:
        table.replace_partitions(
            repartitioned_df, partitions, verify=validate_row_counts, absorbs_added=True
        )
    else:
        table.overwrite(
            repartitioned_df, partition_by, definition.properties, validate_row_counts
        )


def describe_event_years(events: DataFrame) -> DataFrame:
    """Summarize a stored event table by year: total and distinct row counts, arrival time range and file count."""
    file_counts_df = events.groupBy("ano").agg(
        F.count_distinct("_metadata.file_path").alias("file_count")
    )
    row_stats_df = (
        events.groupBy(*events.columns)
        .count()
        .groupBy("ano")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min("recebido_em").alias("first_received"),
            F.max("recebido_em").alias("last_received"),
        )
    )
    return join_null_safe(row_stats_df, file_counts_df, ["ano"], "inner")


def _partitions_to_compact(
    table: Table, partition_key: Column, target_file_bytes: int
) -> set[str | None]:
    """Return the partitions that have added rows or multiple files under a quarter of the target size."""
    small_files_df = table.read_stored().filter(
        F.col("_metadata.file_size") < target_file_bytes / 4
    )
    partitions_df = (
        small_files_df.groupBy(partition_key)
        .agg(F.count_distinct("_metadata.file_path").alias("files"))
        .filter("files > 1")
    )
    if (added_df := table.read_added()) is not None:
        partitions_df = partitions_df.select(_PARTITION_KEY).union(
            added_df.select(partition_key)
        )
    return {
        value for (value,) in partitions_df.select(_PARTITION_KEY).distinct().collect()
    }


def _count_rows_per_partition(rows: DataFrame) -> PerDivision:
    return dict(rows.groupBy(_PARTITION_KEY).count().collect())


def _estimate_bytes_per_row(
    rows: DataFrame, row_counts: PerDivision, file_format: str
) -> PerDivision:
    """Estimate row size by writing a sample file per partition, since existing small files are mostly overhead."""
    spark = rows.sparkSession
    sample_path = new_scratch_path(rows.sparkSession, "trial_files")
    fractions = {value: _SAMPLE_ROWS / count for value, count in row_counts.items()}
    sample_df = (
        _with_partition_stats(rows, _share=fractions)
        .filter(F.rand(0) < F.col("_share"))
        .select(rows.columns)
    )
    sample_df.repartition(_PARTITION_KEY).write.save(
        sample_path, file_format, partitionBy=_PARTITION_KEY
    )
    grouped_sample = spark.read.load(sample_path, file_format, rows.schema).groupBy(
        _PARTITION_KEY
    )
    bytes_per_row = dict(
        grouped_sample.agg(F.max("_metadata.file_size") / F.count("*")).collect()
    )
    HadoopFileSystem(spark, sample_path).remove(sample_path)
    return bytes_per_row


def _one_task_per_file(
    rows: DataFrame, row_counts: PerDivision, rows_per_file: PerDivision
) -> DataFrame:
    """Repartition to one task per output file, assigning each table partition its own range of task IDs.

    Rows are distributed in contiguous chunks, so each map task feeds a few hundred writers rather than all of them.
    """
    task_counts = {
        value: math.ceil(count / rows_per_file[value])
        for value, count in row_counts.items()
    }
    task_offsets = dict(
        zip(task_counts, accumulate(task_counts.values(), initial=0), strict=False)
    )
    chunk_id = F.expr(f"_position div ceil(_rows_per_file / {_RUNS_PER_FILE})")
    task_id = F.col("_first_task") + F.pmod(F.hash(chunk_id), "_tasks")
    indexed_df = rows.withColumn("_position", F.monotonically_increasing_id())
    return (
        _with_partition_stats(
            indexed_df,
            _first_task=task_offsets,
            _tasks=task_counts,
            _rows_per_file=rows_per_file,
        )
        .repartitionById(
            max(1, sum(task_counts.values())), F.zeroifnull(task_id.cast("int"))
        )
        .select(rows.columns)
    )


def _with_partition_stats(rows: DataFrame, **stats: PerDivision) -> DataFrame:
    """Add per-partition statistics as columns by broadcast joining a lookup with one row per table partition."""
    partition_values = next(iter(stats.values()))
    schema = ", ".join(
        [f"{_PARTITION_KEY} string", *(f"{name} double" for name in stats)]
    )
    records = [
        (value, *(float(stat[value]) for stat in stats.values()))
        for value in partition_values
    ]
    return join_null_safe(
        rows,
        F.broadcast(create_local_df(rows.sparkSession, records, schema)),
        [_PARTITION_KEY],
        "left",
    )
