import random

import numpy as np
import pytest

from cartilha.llm.minhash import CirculantMinHash
from cartilha.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    brute_force_edges,
    documents,
    replace_words,
    generate_text,
    brute_force_components,
    with_colliding_columns,
)
from tests.support import rows


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(records):
    shingles = {doc_id: shingle_set(text) for doc_id, text in records}
    components = brute_force_components(
        shingles,
        brute_force_edges(
            shingles, lambda a, b: a and 100 * len(a & b) >= 75 * len(a | b)
        ),
    )
    return rows(
        [
            (doc_id, len(shingles[doc_id]), root_id, doc_id == root_id)
            for doc_id, root_id in components.items()
        ]
    )


def test_signature_is_minimum_of_each_circular_shift_of_permutation():
    minhash = CirculantMinHash(bands=5, band_rows=3, universe_bits=6)
    rng = np.random.RandomState(minhash.seed)
    initial_permutation = rng.permutation(64)
    hash_permutation = rng.permutation(64)
    shingles = minhash.shingles(generate_text(1, 12))
    expected = [
        min(np.roll(hash_permutation, -shift)[initial_permutation[shingles % 64]])
        for shift in range(15)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    text = generate_text(2, 3000)
    edited_text = replace_words(text, range(0, 3000, 30))
    match_rate = np.mean(
        minhash.signature(minhash.shingles(text))
        == minhash.signature(minhash.shingles(edited_text))
    )
    shingles = shingle_set(text)
    edited_shingles = shingle_set(edited_text)
    assert match_rate == pytest.approx(
        len(shingles & edited_shingles) / len(shingles | edited_shingles), abs=0.09
    )


@pytest.mark.parametrize(
    "minhash", [CirculantMinHash(), CirculantMinHash(bands=12, band_rows=1)]
)
def test_components_match_brute_force(spark, no_automatic_broadcast, minhash):
    rng = random.Random(3)
    base_text = generate_text(4, 120)
    shared_prefix = generate_text(5, 60)
    texts = [
        *[
            replace_words(
                base_text, rng.sample(range(120), rng.randrange(1, 6)), f"v{n}x"
            )
            for n in range(70)
        ],
        *[
            f"{shared_prefix} {generate_text(100 + n, rng.randrange(6, 20))}"
            for n in range(50)
        ],
        *[
            replace_words(generate_text(6, 200), range(0, 20 * step, 5))
            for step in range(8)
        ],
        *[generate_text(7, 50)] * 40,
    ]
    records = list(zip(rng.sample(range(10**6), len(texts)), texts))
    actual_df = find_near_duplicates(
        documents(spark, records), minhash=minhash, block_rows=8, max_broadcast_bytes=0
    )
    assert rows(actual_df) == brute_force_near_duplicates(records)


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    long_text = generate_text(8, 200_000)
    records = list(
        enumerate(
            [
                *["a b c d e f g", "a b c d e f g h", "1 2 3 4 5 6", "1 2 3 4 5 6 7"],
                *[
                    None,
                    None,
                    "",
                    " \n\t",
                    "Two\x0bWords",
                    "two  words\r\n",
                    "words two",
                ],
                *["É", "é", "x\u00a0y", "x y"],
                *[
                    long_text,
                    replace_words(long_text, range(150_000, 150_500)),
                    long_text[: len(long_text) // 2],
                ],
            ]
        )
    )
    actual = rows(
        find_near_duplicates(with_colliding_columns(documents(spark, records)))
    )
    assert actual == brute_force_near_duplicates(records)
    assert sorted(doc_id for doc_id, _, _, is_kept in actual if not is_kept) == [
        1,
        9,
        16,
    ]


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_text(9, 30)
    text_b = generate_text(10, 40)
    records = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_b),
        (None, text_a),
        (None, text_a),
        (3, None),
        (3, None),
    ]
    docs = with_colliding_columns(documents(spark, records))
    expected = (
        [(1, 1, True)] * 3 + [(2, 1, False)] + [(None, None, True), (3, 3, True)] * 2
    )
    assert rows(find_near_duplicates(docs), "doc_id", "component_id", "kept") == rows(
        expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == rows(
        [(1, text_b), (None, text_a), (None, text_a), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
