"""Toxicity classifier: FTRL-proximal logistic regression over hashed unigrams, bigrams and skip-grams.

The labelled texts are partitioned into shards of bounded size. Each task drops features with no significant
association with the label and fits a sparse model on the rest. Spark averages the weights, which also shrinks
features that were predictive in only one shard. Scoring is a single pass over the corpus without a shuffle.
"""

import logging
import math
import re
from collections.abc import Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartilha.llm.frames import doc_id, hash_to_unit_interval, text_or_empty
from cartilha.llm.ftrl import Ftrl, sigmoid
from cartilha.llm.hashing import distinct, hash_ngrams, hash_words
from cartilha.llm.tasks import limit_arrow_batch_bytes, make_text_udf
from cartilha.sources.scratch import materialize, release_materialized

log = logging.getLogger(__name__)

_WORD_PATTERN = re.compile(r"[^\W_]+")

# Maps the word offsets of each n-gram kind to its feature value when present. Word pairs are down-weighted so
# that the model prefers a unigram to the many pairs that contain it.
_NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.5, (0, 3): 0.5}

# The low bits of a feature hash encode its n-gram kind.
_KIND_BITS = 2

# A feature is selected if its count in toxic examples is more than this many standard errors from the expected count.
# Texts have so many features that the model would otherwise memorize mislabelled examples.
_MIN_STANDARD_ERRORS = 3.5


def extract_features(text: str) -> np.ndarray:
    """Return the distinct feature hashes of the full text in ascending order."""
    words = hash_words(map(str.encode, _WORD_PATTERN.findall(text.lower())))
    ngrams = [
        hash_ngrams(words, offsets).view(np.int64) << _KIND_BITS | kind
        for kind, offsets in enumerate(_NGRAM_WEIGHTS)
    ]
    return distinct(np.concatenate(ngrams))


class ToxicityModel(NamedTuple):
    """Sparse logistic regression model: feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return sigmoid(
            self.bias
            + self.weights[
                _find_feature_indices(extract_features(text), self.features)
            ].sum()
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 50_000,
    shard_bytes: int = 12 * 1024**2,
    max_weights: int = 200_000,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` ids are sampled by hash. A task holds about ``shard_bytes`` of text, and the model
    keeps the top ``max_weights`` weights by magnitude, which bounds the broadcast size.

    Other label values and null ids are ignored, and an id with conflicting labels counts as toxic. Documents are
    deduplicated by id, keeping the text that sorts last. Null text is treated as empty. If there are no training
    examples, a warning is logged and the model scores every text 0.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    sampled_labels = F.broadcast(_sample_labels(labels, max_examples))
    labelled = docs.select(doc_id(), text_or_empty()).join(sampled_labels, "doc_id")
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    n_examples, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    if not n_examples:
        log.warning("No labelled text to learn toxicity from; every text will score 0.")
        release_materialized(examples)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)

    n_shards = max(1, math.ceil(total_bytes / shard_bytes))
    shard_weights = materialize(
        examples.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, learner), "feature bigint, weight double"
        )
    )
    n_models, bias = (
        shard_weights.filter("feature IS NULL")
        .agg(F.count("*"), F.avg("weight"))
        .first()
    )
    averaged = (
        shard_weights.dropna()
        .groupBy("feature")
        .agg((F.sum("weight") / n_models).alias("weight"))
    )
    top_weights = (
        averaged.orderBy(F.abs("weight").desc(), "feature")
        .limit(max_weights)
        .toArrow()
        .sort_by("feature")
    )
    release_materialized(examples, shard_weights)
    return ToxicityModel(
        top_weights["feature"].to_numpy(), top_weights["weight"].to_numpy(), bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to each row, replacing any existing column of that name.

    The score depends only on the full ``text``, so duplicate rows get the same score. Null or empty text is
    scored from the bias alone. Empty input yields empty output.
    """
    return docs.withColumn("score", _make_score_udf(docs, model)(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(_make_score_udf(docs, model)(text_or_empty()) < threshold)


def _make_score_udf(docs: DataFrame, model: ToxicityModel):
    limit_arrow_batch_bytes(docs.sparkSession)
    # Broadcast a plain tuple, since a broadcast would pickle the model's class by reference rather than by value.
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return make_text_udf(
        lambda text: ToxicityModel(*model_bc.value).score(text), DoubleType()
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = hash_to_unit_interval(F.lit("sample"), "doc_id")
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples + 100
    )
    return downsampled.orderBy(sample_key, "doc_id").limit(max_examples)


def _fit_shard(shard: pa.Table, learner: Ftrl) -> pa.Table:
    """Fit one shard and return each feature's nonzero margin contribution, with the bias under a null feature."""
    sorted_shard = shard.sort_by("doc_id")
    vocabulary, examples = _select_features_and_encode(
        sorted_shard["text"], sorted_shard["toxic"].to_pylist()
    )
    kinds = vocabulary & (2**_KIND_BITS - 1)
    feature_values = np.array(list(_NGRAM_WEIGHTS.values()))[kinds]
    # Apply dropout to unigrams only: dropping a toxic word pair would shift its weight onto its harmless words.
    weights, bias = learner.fit(examples, feature_values, may_hide=kinds == 0)
    weights *= feature_values
    active = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": pa.array([*vocabulary[active], None], pa.int64()),
            "weight": [*weights[active], bias],
        }
    )


def _select_features_and_encode(
    texts: pa.ChunkedArray, labels: Sequence[int]
) -> tuple[np.ndarray, list[tuple]]:
    """Return the selected features and each example encoded as (feature indices, label).

    A feature is selected if it occurs in at least two toxic examples and is significantly associated with either label.
    """
    toxic_features = (
        extract_features(text.as_py()) for text in compress(texts, labels)
    )
    sorted_features = np.sort(np.concatenate([np.empty(0, np.int64), *toxic_features]))
    candidates = distinct(
        sorted_features[1:][sorted_features[1:] == sorted_features[:-1]]
    )
    encoded = [
        _find_feature_indices(extract_features(text.as_py()), candidates).astype(
            np.int32
        )
        for text in texts
    ]
    class_counts = np.zeros((2, len(candidates)))
    for indices, label in zip(encoded, labels, strict=True):
        class_counts[label, indices] += 1
    doc_freq = class_counts.sum(axis=0)
    toxic_rate = np.mean(labels)
    standard_error = np.sqrt(doc_freq * toxic_rate * (1 - toxic_rate))
    selected = np.flatnonzero(
        np.abs(class_counts[1] - doc_freq * toxic_rate)
        > _MIN_STANDARD_ERRORS * standard_error
    )
    return candidates[selected], list(
        zip(
            [_find_feature_indices(indices, selected) for indices in encoded],
            labels,
            strict=True,
        )
    )


def _find_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in ``vocabulary``, skipping unknown features. Both arrays must be sorted."""
    indices = np.searchsorted(vocabulary, features)
    indices = indices[: np.searchsorted(indices, len(vocabulary))]
    return indices[vocabulary[indices] == features[: len(indices)]]
