"""Source mixing to target weights by Poisson resampling, using only DataFrame functions.

Each source gets a repetition rate that upsamples or downsamples it to its target share of the mix. The number of
copies of each document is drawn from a Poisson distribution with that mean. The draw is derived from a hash of the
document, so documents never need to be co-located by source and task retries produce the same copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.frames import (
    wrap_row,
    doc_id,
    broadcast_if_small,
    unwrap_row,
    hash_to_unit_interval,
    text_or_empty,
)
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_weight`` in the mix and the ``rate`` that achieves it.

    A document's size is its text length in bytes plus one for the document boundary, so null and empty texts have
    size one. The mix is ``epochs`` times the size of the corpus. Target weights are ``weights`` normalized over the
    sources present; unlisted sources, including null, get zero. Without ``weights``, they are proportional to
    ``size ** (1 / temperature)``, which reduces the imbalance between large and small sources.
    """
    if (
        epochs < 0
        or temperature <= 0
        or not all(weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive."
        )
    if weights is None:
        raw_weight = F.pow("size", 1 / temperature)
    else:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)).cast("array<string>"),
            F.lit(list(map(float, weights.values()))),
        )
        raw_weight = F.coalesce(weight_map[F.col("source")], F.lit(0.0))
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    sources = materialize(sizes.withColumn("wanted", raw_weight))
    total_weight, corpus_size = sources.agg(
        F.zeroifnull(F.sum("wanted")), F.zeroifnull(F.sum("size"))
    ).first()
    target_weight = F.col("wanted") / (total_weight or 1.0)
    rate = target_weight * float(epochs * corpus_size) / F.col("size")
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Resample the documents and return one row per copy, randomly ordered across all partitions.

    ``rates`` is the output of :func:`compute_repetition_rates`, computed from ``docs`` by default. Each row has the
    input columns, followed by its source's ``target_weight`` and ``rate``, a zero-based ``copy`` index and the
    ``shuffle_key`` that the result is sorted by. These four overwrite existing columns with the same names.

    A null source is treated as a separate source, and a null id or text seeds the draw like any other value. Rows
    with the same id and text all count towards their source's size and share the same random draw. Texts are never
    truncated. Empty input produces empty output.
    """
    resampled = _resample_and_shuffle(docs, rates, seed)
    return unwrap_row(
        resampled, **{name: F.col(name) for name in resampled.columns if name != "row"}
    )


def mix_documents(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of :func:`mix_sources` in the same order, with only the input columns."""
    return unwrap_row(_resample_and_shuffle(docs, rates, seed))


def _resample_and_shuffle(
    docs: DataFrame, rates: DataFrame | None, seed: int
) -> DataFrame:
    source_key = F.xxhash64("source").alias("source_key")
    rates = (compute_repetition_rates(docs) if rates is None else rates).select(
        source_key, "target_weight", "rate"
    )
    doc_hash = F.xxhash64(F.lit(seed), doc_id(), text_or_empty()).alias("document")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    return (
        wrap_row(docs, source_key, doc_hash)
        .join(broadcast_if_small(rates), "source_key")
        .withColumn(
            "copies", poisson_quantile(F.col("rate"), hash_to_unit_interval("document"))
        )
        .withColumn(
            "copy",
            F.explode(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
            ),
        )
        .select(
            "row",
            "target_weight",
            "rate",
            "copy",
            hash_to_unit_interval("document", "copy").alias("shuffle_key"),
        )
        # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
        .repartitionById(
            n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space to avoid underflow for large means. The search stops at ten standard deviations
    plus thirty above the mean, beyond which the tail mass is negligible at double precision.
    """

    def make_state(log_pmf: Column, cdf: Column, quantile: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"), cdf.alias("below"), quantile.alias("passed")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc.below + F.exp(acc.log_mass)
        return make_state(
            acc.log_mass + F.log(mean / (k + 1)),
            cdf,
            acc.passed + (cdf <= probability).cast("int"),
        )

    counts = F.sequence(F.lit(0), F.ceil(mean + 10 * F.sqrt(mean) + 30))
    inverse_cdf = F.aggregate(
        counts,
        make_state(-mean, F.lit(0.0), F.lit(0)),
        update_state,
        lambda acc: acc.passed,
    )
    return F.when(mean > 0, inverse_cdf).otherwise(0)
