import pytest

from cartilha.llm.license_templates import PASSAGES, Template
from cartilha.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import rows

# Synthetic license text with 40 distinct words.
LICENSE_TERMS = generate_text(1, 40)


def collect_spans(spark, texts, **options):
    results = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.label, span.start, span.end, round(span.score, 3)) for span in row.spans]
        for row in results
    ]


def test_short_phrases_match_only_exact_consecutive_words(spark):
    texts = [
        "MIT license mit_LICENSE; the Apache\nLicense",
        "mit mit license, general public general public license",
        "mit x license, general license, submit license, mit licenses, émit license, MİT license, mit\u00a0license",
    ]
    assert collect_spans(spark, texts) == [
        [("mit", 0, 2, 1), ("mit", 2, 4, 1), ("apache", 5, 7, 1)],
        [("mit", 1, 3, 1), ("gpl", 5, 8, 1)],
        [],
    ]


def test_fuzzy_matches_are_merged_across_diagonals_and_scored_by_edit_count(spark):
    words = LICENSE_TERMS.split()
    texts = [
        f"one two {LICENSE_TERMS} {LICENSE_TERMS}",
        replace_words(LICENSE_TERMS, {10, 25}),
        " ".join([*words[:15], "two", "more", *words[15:]]),
        " ".join([*words[:10], *words[11:25], "extra", *words[25:]]),
        " ".join(words[:20]),
        " ".join(words[20:] + words[:20]),
        replace_words(LICENSE_TERMS, range(3, 37, 3)),
    ]
    assert collect_spans(
        spark, texts, templates=[Template("terms", "own", LICENSE_TERMS)]
    ) == [
        [("own", 2, 42, 1), ("own", 42, 82, 1)],
        [("own", 0, 40, 0.95)],
        [("own", 0, 42, 0.952)],
        [("own", 0, 40, 0.95)],
        [],
        [],
        [],
    ]


def test_detects_every_standard_passage(spark):
    spans_by_doc = collect_spans(
        spark,
        [
            f"{generate_text(2, 7)} {passage.text.upper()} {generate_text(3, 5)}"
            for passage in PASSAGES
        ],
    )
    for passage, spans in zip(PASSAGES, spans_by_doc, strict=True):
        assert (passage.label, 7, 1) in [
            (label, start, score) for label, start, _, score in spans
        ]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(4, 300_000)} MIT License"
    records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "mit license"),
        (5, "a"),
        (5, "a"),
        (5, "b c"),
    ]
    result_df = scan_licenses(with_colliding_columns(documents(spark, records)))
    assert_runs_in_the_jvm(result_df)
    expected = [
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        (4, 300_002, [300_000]),
        (None, 2, [0]),
        (5, 1, []),
        (5, 2, []),
    ]
    assert rows(result_df.select("doc_id", "n_words", "spans.start")) == rows(expected)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="each with a word"):
        scan_licenses(documents(spark, []), [Template("dashes", "none", "---")])
