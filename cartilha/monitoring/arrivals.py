"""Detect volume anomalies, schema drift and score drift in incoming events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartilha.domain import SCORE_SCALE
from cartilha.functions.json import parse_json_members
from cartilha.functions.numbers import clamp
from cartilha.functions.times import MICROS_PER_HOUR, period_number
from cartilha.gold.tallies import select_known_locations
from cartilha.operators.joins import join_lookup
from cartilha.session import ensure_min_parallelism
from cartilha.silver.students import filter_valid_results
from cartilha.sources.landing import EVENT_SCHEMA

_HOURS_PER_WEEK = 7 * 24


def volume_alerts(
    events: DataFrame, weeks: int = 3, factor: float = 4, min_expected: float = 5
) -> DataFrame:
    """Count events for every UTC hour from the first arrival to the last, flagging unusual volume in ``alert``.

    Assessments follow the school week, so the baseline is the mean of the same hour in up to ``weeks`` previous
    weeks. An hour is a ``drop`` or a ``surge`` if it deviates by more than a factor of ``factor``. Hours with a
    baseline below ``min_expected`` have too little volume to judge and are never flagged.
    """
    hour = F.col("hour")
    received = F.col("received")
    expected = F.col("expected")
    hourly_counts = events.groupBy(
        period_number("recebido_em", MICROS_PER_HOUR).alias("hour")
    ).count()
    # Generate the first week, then each hour's weekly repeats, to avoid one large array for the whole range.
    all_hours = (
        hourly_counts.agg(F.min(hour).alias("hour"), F.max(hour).alias("last"))
        .withColumn(
            "hour",
            F.explode(F.sequence(hour, F.least(hour + _HOURS_PER_WEEK - 1, "last"))),
        )
        .select(
            F.explode(F.sequence(hour, "last", F.lit(_HOURS_PER_WEEK))).alias("hour")
        )
    )
    baseline_window = (
        Window.partitionBy(F.pmod(hour, _HOURS_PER_WEEK))
        .orderBy(hour)
        .rowsBetween(-weeks, -1)
    )
    has_min_volume = expected >= min_expected
    alert = (
        F.when(has_min_volume & (received < expected / factor), "drop")
        .when(has_min_volume & (received > expected * factor), "surge")
        .otherwise("none")
    )
    return (
        all_hours.join(hourly_counts, "hour", "left")
        .withColumn("received", F.zeroifnull("count"))
        .withColumn("expected", F.avg(received).over(baseline_window))
        .withColumn("hour_start", F.timestamp_micros(hour * MICROS_PER_HOUR))
        .select("hour_start", received, expected, alert.alias("alert"))
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report file count, first and last seen times, and schema status per top-level field and JSON type.

    A declared field missing from a file has the type ``absent``. Files that are not JSON objects are ignored.
    """
    declared_types = {
        f.name: "string" if isinstance(f.dataType, StringType) else "number"
        for f in EVENT_SCHEMA
    }
    # The last occurrence of a name takes precedence, so prepending these defaults each declared field to absent.
    defaults = F.array(
        [
            F.struct(F.lit(name).alias("name"), F.lit("absent").alias("json_type"))
            for name in declared_types
        ]
    )
    members = F.col("members")
    name = F.col("field_name")
    json_type = F.col("json_type")
    expected_type = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )[name]
    status = (
        F.when(expected_type.isNull(), "undeclared")
        .when(json_type.isin("null", "absent"), "missing")
        .when(json_type == expected_type, "expected")
        .otherwise("other_type")
    )
    # Nearly all files share a few schemas, so aggregating by schema first leaves few rows to explode.
    schema_counts = (
        ensure_min_parallelism(files)
        .select("recebido_em", parse_json_members(F.col("conteudo")).alias("members"))
        .groupBy(members)
        .agg(
            F.count("*").alias("files"),
            F.min("recebido_em").alias("first"),
            F.max("recebido_em").alias("last"),
        )
    )
    return (
        schema_counts.withColumn("members", F.reverse(F.concat(defaults, members)))
        .withColumn("names", members["name"])
        .withColumn("field_name", F.explode(F.array_distinct("names")))
        .withColumn(
            "json_type",
            F.element_at(members, F.array_position("names", name).cast("int"))[
                "json_type"
            ],
        )
        .groupBy(name, json_type)
        .agg(
            F.sum("files").alias("file_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def detect_score_drift(
    results: DataFrame,
    directory: DataFrame,
    band_width: int = 50,
    threshold: float = 0.25,
) -> DataFrame:
    """Compare streaming and historical score distributions for each state and year that has both sources.

    ``results`` come from ``union_results``. ``stability_index`` is the population stability index (PSI) over score
    bands. To allow for noise in small samples, a state is flagged as ``drifted`` only if its PSI exceeds
    ``threshold`` plus three times the PSI expected from sampling alone.
    """
    band = F.floor(clamp(F.col("proficiencia"), *SCORE_SCALE) / band_width).alias(
        "band"
    )
    # Additive smoothing keeps the logarithm finite when a band count is zero.
    batch_count = F.col("batch") + 0.5
    stream_count = F.col("stream") + 0.5
    log_ratio = F.log(stream_count / batch_count)
    psi = F.sum(stream_count * log_ratio) / F.sum(stream_count) - F.sum(
        batch_count * log_ratio
    ) / F.sum(batch_count)
    expected_psi = (F.col("bands") - 1) * (
        1 / F.col("batch_results") + 1 / F.col("stream_results")
    )
    return (
        join_lookup(
            filter_valid_results(results),
            select_known_locations(directory, "sigla_uf"),
            ["id_municipio"],
            "inner",
        )
        .groupBy("sigla_uf", "ano", band)
        .agg(
            *[
                F.count_if(F.col("origin") == origin).alias(origin)
                for origin in ("batch", "stream")
            ]
        )
        .groupBy("sigla_uf", "ano")
        .agg(
            F.sum("batch").alias("batch_results"),
            F.sum("stream").alias("stream_results"),
            psi.alias("stability_index"),
            F.count("*").alias("bands"),
        )
        .filter("batch_results > 0 AND stream_results > 0")
        .withColumn("drifted", F.col("stability_index") > threshold + 3 * expected_psi)
        .drop("bands")
    )
