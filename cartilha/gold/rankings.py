"""Municipality rankings by literacy rate, number of students below the cutoff, and size.

The number of municipalities per state or year is unbounded, so this module avoids windows partitioned by either.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.functions.years import previous_year_value
from cartilha.gold.tallies import join_locations, aggregate_by_municipality_year, rate
from cartilha.operators.ordering import (
    with_neighbour_totals,
    with_running_totals,
    with_rank_counts,
)

STATE_YEAR = ["sigla_uf", "ano"]


def rank_municipalities(
    students: DataFrame, directory: DataFrame, min_students: int = 10
) -> DataFrame:
    """Rank municipalities nationally and within their state, with the year-over-year gain in state rank.

    Municipalities with fewer than ``min_students`` are not ranked. Ties share a rank and leave a gap.
    """
    eligible = _aggregate_municipalities(
        students, directory, ["students", rate()]
    ).filter(F.col("students") >= min_students)
    # Explode each row into a state scope and a national (null) scope, so one sort computes both ranks.
    exploded = eligible.withColumn(
        "league", F.explode(F.array("sigla_uf", F.lit(None)))
    )
    rank = F.col("higher") + 1
    is_national = F.col("league").isNull()
    return (
        with_rank_counts(exploded, ["league", "ano"], "rate")
        .repartition("id_municipio")
        .groupBy(*eligible.columns)
        .agg(
            F.max(F.when(is_national, rank)).alias("national_rank"),
            F.max(F.when(~is_national, rank)).alias("state_rank"),
        )
        .withColumn(
            "places_gained",
            previous_year_value("state_rank", "id_municipio") - F.col("state_rank"),
        )
    )


def select_priority_municipalities(
    students: DataFrame, directory: DataFrame, share: float = 50
) -> DataFrame:
    """Select the fewest municipalities covering ``share`` percent of below-cutoff students per state and year."""
    below_cutoff = F.col("below_cutoff")
    municipalities = _aggregate_municipalities(
        students,
        directory,
        [(F.col("students") - F.col("literate")).alias("below_cutoff")],
    )
    running_totals = with_running_totals(
        municipalities.filter(below_cutoff > 0),
        STATE_YEAR,
        [below_cutoff.desc(), "id_municipio"],
        {"places": F.lit(1), "below": below_cutoff},
    )
    is_needed_for_share = 100 * (F.col("below_so_far") - below_cutoff) < share * F.col(
        "below_total"
    )
    return running_totals.filter(is_needed_for_share).select(
        *municipalities.columns,
        F.col("places_so_far").alias("priority"),
        percent("below_so_far", "below_total").alias("cumulative_share"),
    )


def compare_with_peers(
    students: DataFrame, directory: DataFrame, reach: int = 5
) -> DataFrame:
    """Compare each municipality's rate with the pooled rate of its peers.

    Peers are the ``reach`` next smaller and ``reach`` next larger municipalities in the same state and year.
    """
    with_peers = with_neighbour_totals(
        _aggregate_municipalities(students, directory, ["students", "literate"]),
        STATE_YEAR,
        ["students", "id_municipio"],
        reach,
        {
            "peers": F.lit(1),
            "peer_students": F.col("students"),
            "peer_literate": F.col("literate"),
        },
    )
    peer_rate = percent("peer_literate", "peer_students").alias("peer_rate")
    return with_peers.select(
        "id_municipio",
        "ano",
        "sigla_uf",
        "students",
        rate(),
        "peers",
        peer_rate,
        (rate() - peer_rate).alias("gap"),
    )


def _aggregate_municipalities(
    students: DataFrame, directory: DataFrame, measures: Sequence
) -> DataFrame:
    totals = join_locations(
        aggregate_by_municipality_year(students), directory, "sigla_uf"
    )
    return totals.select("id_municipio", "ano", "sigla_uf", *measures)
