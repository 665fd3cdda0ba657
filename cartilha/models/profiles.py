"""Groups of municipalities that are alike in literacy, spread of scores and size, by k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import percent
from cartilha.models.history import assemble_features
from cartilha.silver.students import LITERATE
from cartilha.sources.scratch import materialize

_POINTS_PER_TASK = 250_000


def cluster_municipalities(
    students: DataFrame, profiles: int = 5, min_students: int = 30, seed: int = 0
) -> DataFrame:
    """Each municipality with enough students over all years, and its ``profile_id``; 0 has the lowest rate."""
    municipalities = materialize(
        students.filter(all_not_null("id_municipio"))
        .groupBy("id_municipio")
        .agg(
            F.count("*").alias("students"),
            percent(F.count_if(LITERATE), F.count("*")).alias("rate"),
            F.stddev_pop("proficiencia").alias("score_sd"),
        )
        .filter(F.col("students") >= min_students)
    )
    traits = {
        "rate": F.col("rate"),
        "score_sd": F.col("score_sd"),
        "size": F.log("students"),
    }
    moments = [
        F.struct(F.avg(trait).alias("mean"), F.stddev_pop(trait).alias("sd"))
        for trait in traits.values()
    ]
    count, *scales = municipalities.agg(F.count("*"), *moments).first()
    if not count or all(map(_is_constant, scales)):
        return municipalities.withColumn("profile_id", F.lit(0))

    standardised = dict(
        zip(traits, map(_standardise, traits.values(), scales), strict=True)
    )
    # The seeding samples by position, so the points get a layout that does not depend on the cluster.
    points = (
        municipalities.repartition(math.ceil(count / _POINTS_PER_TASK), "id_municipio")
        .sortWithinPartitions("id_municipio")
        .select(assemble_features(standardised))
    )
    model = KMeans(k=profiles, seed=seed, maxIter=50, tol=0.02).fit(points)
    centres = model.clusterCenters()
    by_rate = sorted(range(len(centres)), key=lambda cluster: tuple(centres[cluster]))
    profile_id = (F.array_position(F.lit(by_rate), F.col("prediction")) - 1).cast("int")
    return model.transform(
        municipalities.select("*", assemble_features(standardised))
    ).select(*municipalities.columns, profile_id.alias("profile_id"))


def _is_constant(scale: Row) -> bool:
    return scale.sd <= 1e-9 * max(1.0, abs(scale.mean))


def _standardise(trait: Column, scale: Row) -> Column:
    return F.lit(0.0) if _is_constant(scale) else (trait - scale.mean) / scale.sd
