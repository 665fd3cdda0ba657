"""Quality gate that validates a snapshot of the published indicators before it reaches the live table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import EXPECTED_KEYS
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import cast_to_finite_doubles
from cartilha.operators.joins import join_null_safe
from cartilha.operators.reshape import union_aligned
from cartilha.silver.indicators import get_metric_columns
from cartilha.sources.scratch import materialize, release_materialized
from cartilha.sources.tables import Table

# Rows for the same municipality and year are released or quarantined as a unit. Key matching is null-safe.
UNIT_KEY = ["id_municipio", "ano"]
CHECKS = ("duplicates", "missing_values", "orphans", "lost_keys")

_KEY = EXPECTED_KEYS["municipio"]


def distinct_rows(snapshot: DataFrame) -> DataFrame:
    return cast_to_finite_doubles(snapshot, *get_metric_columns(snapshot)).distinct()


def gated_refresh(
    live: Table,
    snapshot: DataFrame,
    directory: DataFrame,
    quarantine: Table,
    audit: Table,
) -> None:
    """Publish the snapshot's units that pass every check; failing units keep their current rows in ``live``.

    Violation counts per unit are written to ``audit``, and rejected rows to ``quarantine`` with their unit's
    ``failed_checks``. The live table is updated last, in a single write, and violations never fail the run.
    """
    incoming = materialize(distinct_rows(snapshot))
    current = live.read()
    check_results = audit.publish(check_units(incoming, current, directory))
    failures = F.array_compact(
        F.array([F.when(F.col(check) > 0, check) for check in CHECKS])
    ).alias("failed_checks")
    failed_units = check_results.filter("NOT released").select(*UNIT_KEY, failures)
    quarantine.overwrite(join_null_safe(incoming, failed_units, UNIT_KEY, "inner"))
    released = join_null_safe(incoming, failed_units, UNIT_KEY, "left_anti")
    live.overwrite(
        union_aligned(
            [released, join_null_safe(current, failed_units, UNIT_KEY, "left_semi")]
        )
    )
    release_materialized(incoming)


def check_units(
    incoming: DataFrame, current: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count violations per check for each unit in either input, and mark units with none as ``released``.

    The checks count incoming rows beyond the first per key, incoming rows with a null key column or rate, incoming
    rows whose municipality is not in the directory, and current keys that are missing from the incoming data.
    """
    incoming_count = F.col("offered")
    is_listed = F.col("is_listed")
    flagged = incoming.select(
        *_KEY, (~all_not_null(*_KEY, "taxa_alfabetizacao")).alias("lacks_value")
    )
    return (
        union_aligned([flagged, current.select(*_KEY)])
        .groupBy(*_KEY)
        .agg(
            F.count("lacks_value").alias("offered"),
            F.count_if("lacks_value").alias("missing_values"),
        )
        .groupBy(UNIT_KEY)
        .agg(
            F.sum(incoming_count).alias("offered"),
            F.sum(F.greatest(incoming_count - 1, F.lit(0))).alias("duplicates"),
            F.sum("missing_values").alias("missing_values"),
            F.count_if(incoming_count == 0).alias("lost_keys"),
        )
        .join(
            directory.select("id_municipio")
            .distinct()
            .withColumn("is_listed", F.lit(True)),
            "id_municipio",
            "left",
        )
        .withColumn("orphans", F.when(is_listed, 0).otherwise(incoming_count))
        .select(*UNIT_KEY, *CHECKS, (F.greatest(*CHECKS) == 0).alias("released"))
    )


def summarize_units(check_results: DataFrame, live: DataFrame) -> DataFrame:
    """Add each checked unit's row count and mean rate from the live table."""
    stats = live.groupBy(UNIT_KEY).agg(
        F.count("*").alias("live_rows"), F.avg("taxa_alfabetizacao").alias("mean_rate")
    )
    return join_null_safe(check_results, stats, UNIT_KEY, "left").fillna(0, "live_rows")
