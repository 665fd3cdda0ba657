import pytest

from cartilha.sources.folder import read_table
from cartilha.sources.scratch import materialize, create_local_df
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import rows

FOOTER = "sent from the same old footer"

# Every fifth document ends with a synthetic toxic term.
REGULAR_DOCS = [
    (
        n,
        f"{generate_text(n, 30)}\n{FOOTER}" + " grumblefork" * (n % 5 == 4),
        f"source{n % 3}",
    )
    for n in range(150)
]
LONG_TEXT = generate_text(1000, 20_000)
DUPLICATE_DOCS = [
    (200, LONG_TEXT),
    (201, LONG_TEXT),
    (202, replace_words(LONG_TEXT, {5, 500, 5000})),
]
EDGE_CASE_DOCS = [
    (300, None, None),
    (301, "", "source0"),
    (None, "nameless"),
    (302, "twin"),
    (302, "twin"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    with_colliding_columns(
        documents(spark, REGULAR_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS)
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id % 5 == 4)) for doc_id in range(120)]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    docs = read_table(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, folder))
    return stage_outputs


def ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_each_filter_drops_only_expected_documents(results):
    clean_ids = {doc_id for doc_id in range(150) if doc_id % 5 != 4} | {
        200,
        300,
        301,
        302,
        None,
    }
    assert set(ids(results["toxicity"])) == clean_ids | {201, 202}
    assert set(ids(results["line_dedup"])) == clean_ids | {202}
    assert ids(results["line_dedup"].filter(f"text LIKE '%{FOOTER}%'")) == [0]
    assert sorted(ids(results["near_dedup"]), key=str) == sorted(clean_ids, key=str)


def test_mixing_resamples_deduplicated_rows_and_every_copy_is_packed(results):
    mixed_rows = rows(results["mixing"])
    assert len(set(mixed_rows)) < len(mixed_rows) and set(mixed_rows) <= set(
        rows(results["near_dedup"])
    )
    assert ids(results["packing"].filter("start = 0")) == ids(results["mixing"])


def test_all_stages_except_last_preserve_schema(spark, folder, results):
    for name, _ in STAGES[:-1]:
        assert results[name].dtypes == read_table(spark, folder, "documents").dtypes


def test_full_run_matches_stage_by_stage_execution(spark, folder, results):
    full_run_df, staged_df = (
        df.groupBy("doc_id").sum("length")
        for df in (run(spark, folder), results["packing"])
    )
    assert rows(full_run_df) == rows(staged_df)


def test_all_stages_handle_empty_input(spark, folder):
    docs = documents(spark, [])
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty()
