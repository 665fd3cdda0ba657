import random

import numpy as np
import pytest

from cartilha.llm.ftrl import Ftrl
from cartilha.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import documents, with_colliding_columns
from tests.support import rows

# Synthetic toxic patterns: a unigram, a bigram and a skip-gram. The last two use individually benign words.
INSULTS = ["grumblefork", "plain1 plain2", "plain3 {} plain4"]


def generate_benign_text(rng, n_words):
    return " ".join(f"plain{rng.randrange(150)}" for _ in range(n_words))


def generate_labelled_docs(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        insult = (
            INSULTS[doc_id // 4 % 3].format(generate_benign_text(rng, 1))
            if doc_id % 4 == 0
            else ""
        )
        yield doc_id, f"{generate_benign_text(rng, 20)} {insult} {generate_benign_text(rng, 20)}", int(
            bool(insult)
        )


def make_labels_df(spark, records):
    return create_local_df(spark, records, "doc_id bigint, toxic int")


def fit(spark, examples, **options):
    docs = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
    return fit_toxicity(
        docs,
        make_labels_df(spark, [(doc_id, label) for doc_id, _, label in examples]),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, list(generate_labelled_docs(1, 3000)), shard_bytes=400_000)


def test_single_ftrl_update_matches_formula():
    optimizer = Ftrl(
        alpha=2,
        beta=1,
        l1=0.1,
        l2=0.25,
        epochs=1,
        positive_weight=1,
        non_negative=False,
    )
    weights, bias = optimizer.fit([(np.array([0, 1]), 0)], np.array([1.0, 0.1, 1.0]))
    # The gradients are 0.5 and 0.05. The second is below the L1 threshold, so its weight stays zero.
    assert weights.tolist() == pytest.approx(
        [-(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0]
    )
    assert bias == pytest.approx(-0.5)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = list(generate_labelled_docs(2, 800))
    scores = dict(
        rows(
            score_toxicity(documents(spark, [row[:2] for row in held_out]), model),
            "doc_id",
            "score",
        )
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in held_out])
        >= 0.98
    )
    assert len(model.features) < 300


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    long_text = "filler " * 200_000
    records = [
        (1, None),
        (2, ""),
        (None, "GRUMBLEFORK!"),
        (3, long_text),
        (4, long_text + "grumblefork"),
        (5, "hi"),
        (5, "hi"),
    ]
    docs = with_colliding_columns(documents(spark, records))
    scores = dict(rows(score_toxicity(docs, model), "doc_id", "score"))
    assert (
        0 < scores[1] == scores[2] == scores[3] < 0.5 <= scores[None] == scores[4] <= 1
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 5, 5)
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    examples = [*generate_labelled_docs(3, 400), (400, None, 0)]
    invalid_examples = [
        (0, examples[0][1], 0),
        (500, "a", None),
        (501, "a", 7),
        (None, "", 1),
    ]
    noisy_examples = [*reversed(examples), *examples[:50], *invalid_examples]
    clean_model = fit(spark, examples, max_examples=300)
    noisy_model = fit(spark, noisy_examples, max_examples=300)
    assert len(clean_model.features) and all(
        np.array_equal(*pair) for pair in zip(clean_model, noisy_model, strict=True)
    )


def test_model_without_training_text_predicts_non_toxic(spark, caplog):
    assert fit(spark, []).score("grumblefork") == 0
    assert "No labelled text" in caplog.text
    assert fit(spark, [(1, None, 0)]).score("grumblefork") < 0.5
