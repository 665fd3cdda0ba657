"""Readers for a directory of source tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartilha.sources.files import HadoopFileSystem, escape_glob

# Maximum input size per micro-batch, so that a large backlog is processed and committed incrementally.
_BATCH_BYTES = 64 * 1024**3


def has_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    return bool(
        HadoopFileSystem(spark, str(source_dir)).matching(
            str(source_dir), f"{name}.parquet"
        )
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stream_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table's files as a streaming DataFrame."""
    # The file stream source accepts a directory or a glob, but not a plain file path; the braces make it a glob.
    pattern = f"{escape_glob(str(source_dir))}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark)
        .schema(read_table(spark, source_dir, name).schema)
        .parquet(pattern)
    )


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, in micro-batches of bounded size."""
    rate_limit = (
        ("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else ("maxBytesPerTrigger", _BATCH_BYTES)
    )
    # By default Spark skips files more than a week older than the newest one, even if they were never processed.
    return spark.readStream.option(*rate_limit).option("maxFileAge", "36500d")
