"""Archive ingested files to keep the landing folder small, since every ingest batch lists the whole folder."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import join_stored_table
from cartilha.sources.landing import STORED_IN, Landing, extract_file_name
from cartilha.sources.scratch import materialize, create_local_df
from cartilha.sources.tables import Table
from cartilha.streaming.checkpoint import Checkpoint

_LANDED_FILE_COLUMNS = ["arquivo", "recebido_em", "conteudo"]


def archive_landed(
    landing: Landing, checkpoint: str, archive: Table, before: datetime, run_id: str
) -> DataFrame:
    """Copy old, ingested files into ``archive`` and return the ``name`` of each file that is safe to delete.

    A file is eligible if it landed earlier than ``before`` and is committed in the ingest's ``checkpoint``, whether
    or not it contained an event. A bundle is eligible once all its files are. A name is returned only after its rows
    have been read back from the archive and verified. Deleting the files is left to their owner; until then,
    a rerun returns them again without archiving duplicates.
    """
    ingest_checkpoint = Checkpoint(archive.spark, checkpoint)
    ingested = ingest_checkpoint.files_taken(0, ingest_checkpoint.last_finished())
    landed = _with_empty_files(
        landing, landing.read(archive.spark, with_source=True), ingested
    )
    eligible_files = materialize(
        landed.groupBy(STORED_IN)
        .agg(F.max("recebido_em").alias("latest"))
        .filter(F.col("latest") < before)
        .join(
            ingested.select(F.col("arquivo").alias(STORED_IN)), STORED_IN, "left_semi"
        )
    )
    eligible_rows = join_stored_table(landed, eligible_files, [STORED_IN], "left_semi")
    unarchived = (
        eligible_rows.join(archive.read(), "arquivo", "left_anti")
        if archive.exists()
        else eligible_rows
    )
    archive.append(
        unarchived.select(
            *_LANDED_FILE_COLUMNS, F.lit(run_id).alias("archived_by")
        ).hint("rebalance")
    )

    def compute_checksums(files: DataFrame, *columns: str) -> DataFrame:
        return files.select(
            "arquivo",
            "recebido_em",
            F.sha2("conteudo", 256).alias("conteudo"),
            *columns
        )

    unverified = compute_checksums(eligible_rows, STORED_IN).join(
        compute_checksums(archive.read()), _LANDED_FILE_COLUMNS, "left_anti"
    )
    return materialize(
        eligible_files.join(unverified, STORED_IN, "left_anti").select(
            F.col(STORED_IN).alias("name")
        )
    )


def _with_empty_files(
    landing: Landing, files: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but does not read."""
    if landing.bundled:
        return files
    listed = create_local_df(files.sparkSession, zip(files.inputFiles()), "path string")
    unread = listed.select(extract_file_name(F.col("path")).alias("arquivo")).join(
        files, "arquivo", "left_anti"
    )
    empty = ingested.join(unread, "arquivo", "left_semi")
    return files.unionByName(
        empty.withColumns({"conteudo": F.lit(""), STORED_IN: F.col("arquivo")})
    )
