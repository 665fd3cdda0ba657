"""Read a stream's progress from its checkpoint. Only Spark writes to the checkpoint."""

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.sources.files import HadoopFileSystem, escape_glob
from cartilha.sources.landing import extract_file_name
from cartilha.sources.tables import Table


class Checkpoint:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def last_begun(self) -> int:
        """Return the ID of the last started batch, or -1 if there is none."""
        return self._last("offsets")

    def last_finished(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._last("commits")

    def require_paired(self, table: Table) -> None:
        """Raise if a non-empty table has no checkpoint, or vice versa. Either would lose or duplicate events."""
        if not table.exists():
            if self.last_finished() >= 0:
                raise RuntimeError(
                    f"The checkpoint {self._folder} is in use, but its table {table.name} is missing."
                )
        elif self.last_begun() < 0 and not table.read().isEmpty():
            raise RuntimeError(
                f"The table {table.name} has rows, but its checkpoint {self._folder} is missing."
            )

    def files_taken(self, first_batch: int, last_batch: int) -> DataFrame:
        """Return the name (``arquivo``) and timestamp (``recebido_em``) of each file in a range of file stream batches.

        This includes zero-byte files, which produce no rows in the batches themselves.
        """
        previous_offset = self._source_position(first_batch - 1)
        log_files = []
        for offset in range(self._source_position(last_batch), previous_offset, -1):
            log_files += self._files.matching(
                self._folder, f"sources/0/{{{offset},{offset}.compact}}"
            )
            if log_files[-1].endswith(".compact"):
                break
        entries = self._spark.read.json(
            list(map(escape_glob, log_files)),
            "path string, timestamp bigint, batchId bigint",
        )
        return entries.filter(F.col("batchId") > previous_offset).select(
            extract_file_name(F.col("path")).alias("arquivo"),
            F.timestamp_millis("timestamp").alias("recebido_em"),
        )

    def _last(self, log_name: str) -> int:
        names = map(basename, self._files.matching(self._folder, f"{log_name}/[0-9]*"))
        return max(map(int, filter(str.isdecimal, names)), default=-1)

    def _source_position(self, batch_id: int) -> int:
        if batch_id < 0:
            return -1
        offset = self._files.read_text(f"{self._folder}/offsets/{batch_id}").rpartition(
            '"logOffset":'
        )[2]
        return int(offset.partition("}")[0])
