import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cartilha.llm.mixing import (
    mix_sources,
    mix_documents,
    poisson_quantile,
    compute_repetition_rates,
)
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import assert_runs_in_the_jvm, documents, with_colliding_columns
from tests.support import assert_same_rows, largest_task_share, rows


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 9000 + ["books"] * 900 + ["code"] * 100
    return documents(
        spark, [(doc_id, "some text", source) for doc_id, source in enumerate(sources)]
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(10**4)
        )
        return sum(cdf <= probability for cdf in accumulate(pmf))

    cases = [
        (mean, p)
        for mean in (1e-6, 0.3, 1.0, 7.5, 2000.0)
        for p in (1e-9, 0.2, 0.5, 0.9, 0.9999999)
    ]
    df = create_local_df(spark, [*cases, (0.0, 0.99)], "mean double, p double")
    actual_df = df.withColumn("count", poisson_quantile(F.col("mean"), F.col("p")))
    assert rows(actual_df) == rows(
        [*[(*case, reference_quantile(*case)) for case in cases], (0.0, 0.99, 0)]
    )


def test_repetition_rates_use_explicit_weights_or_temperature(docs):
    rates_df = compute_repetition_rates(
        docs, {"web": 1, "books": 3, "absent": 4}, epochs=2
    )
    assert_same_rows(
        rates_df,
        [
            ("web", 90_000, 0.25, 5 / 9),
            ("books", 9000, 0.75, 50 / 3),
            ("code", 1000, 0.0, 0.0),
        ],
    )
    weights = dict(rows(compute_repetition_rates(docs), "source", "target_weight"))
    assert weights["books"] == pytest.approx(3 * weights["code"]) and sum(
        weights.values()
    ) == pytest.approx(1)


def test_mix_matches_target_weights_and_is_shuffled_without_skew(docs):
    mixed_df = mix_sources(
        docs,
        compute_repetition_rates(
            docs, {"web": 0.5, "books": 0.3, "code": 0.2}, epochs=2
        ),
    )
    assert_runs_in_the_jvm(mixed_df)
    copies = mixed_df.collect()
    for sample in (copies, copies[:2000]):
        shares = {
            source: count / len(sample)
            for source, count in Counter(row.source for row in sample).items()
        }
        assert shares == pytest.approx(
            {"web": 0.5, "books": 0.3, "code": 0.2}, abs=0.03
        )
    assert (
        len({(row.doc_id, row.copy) for row in copies})
        == len(copies)
        == pytest.approx(20_000, rel=0.03)
    )
    assert [row.shuffle_key for row in copies] == sorted(
        row.shuffle_key for row in copies
    )
    sampled_web_ids = {row.doc_id for row in copies if row.source == "web"}
    assert len(sampled_web_ids) / 9000 == pytest.approx(1 - math.exp(-10 / 9), abs=0.02)
    assert largest_task_share(mixed_df) < 0.15


def test_mix_depends_on_seed_but_not_partitioning(docs):
    mixed_rows = mix_documents(docs).collect()
    assert (
        mixed_rows
        == mix_documents(docs.repartition(5, "source")).collect()
        != mix_documents(docs, seed=1).collect()
    )


def test_mixing_handles_edge_cases(spark):
    long_text = "word " * 400_000
    records = [
        (1, None, None),
        (2, "", "a"),
        (None, "x", "a"),
        (3, "y", "a"),
        (3, "y", "a"),
        (4, long_text, "b"),
    ]
    df = with_colliding_columns(documents(spark, records))
    rates_df = compute_repetition_rates(df, temperature=1, epochs=12)
    mixed_df = mix_documents(df, rates_df)
    annotated_df = mix_sources(df, rates_df)
    assert mixed_df.columns == df.columns and set(rows(mixed_df)) == set(rows(df))
    assert set(Counter(rows(annotated_df.filter("doc_id = 3"), "copy")).values()) == {2}
    assert annotated_df.columns == [*df.columns, "target_weight", "shuffle_key"]
    assert (
        mix_sources(documents(spark, [])).isEmpty()
        and mix_sources(df, compute_repetition_rates(df, {})).isEmpty()
    )
