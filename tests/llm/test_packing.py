import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartilha.llm.packing import assemble_sequences, pack_documents, plan_packing
from cartilha.llm.queries import resolve_tokenizer_path
from cartilha.llm.tokens import ID_TYPE, Encoder, tokenize
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support import executed_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,<aé語🙂",
    "  ",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(resolve_tokenizer_path()).read_text(encoding="utf-8"))


def unpack_token_ids(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(["sliced off", *texts]).slice(1))
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS here"
    (actual,) = Encoder(tokenizer_path.read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert (
        actual.tolist()
        == Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )


def test_plan_assigns_longest_pieces_first_to_least_filled_sequence():
    plan = plan_packing({3: 3, 6: 2, 7: 1}, capacity=10, max_padding=0.5)
    actual = [
        (
            entry.piece_length,
            entry.first_rank,
            entry.pieces,
            entry.first_sequence,
            entry.offset,
        )
        for entry in plan
    ]
    assert actual == [
        (7, 0, 1, 0, 0),
        (6, 0, 2, 1, 0),
        (3, 0, 2, 1, 6),
        (3, 2, 1, 0, 7),
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_packs_all_tokens_within_padding_limit(histogram):
    plan = list(plan_packing(histogram, 32, 0.01))
    tokens_by_length = Counter()
    for entry in plan:
        tokens_by_length[entry.piece_length] += entry.pieces * entry.taken
        assert entry.offset + entry.taken <= 32
    assert tokens_by_length == {
        length: length * piece_count for length, piece_count in histogram.items()
    }
    total_capacity = 32 * max(
        [entry.first_sequence + entry.pieces for entry in plan], default=0
    )
    assert total_capacity - tokens_by_length.total() <= max(
        31, 0.010001 * total_capacity
    )
    assert len(plan) <= 32**2


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_documents_round_trip_through_packing(
    spark, tokenizer, no_automatic_broadcast, max_broadcast_bytes
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        generate_text(1, 20_000),
        *[generate_text(n, rng.randrange(30)) for n in range(200)],
        *["a " * 39] * 300,
    ]
    docs = with_colliding_columns(documents(spark, enumerate(texts)))
    pieces_df = pack_documents(
        tokenize(docs, resolve_tokenizer_path()),
        64,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=7).collect()
    }

    tokens_by_doc = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.offset in sequences[piece.sequence_id].offsets
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(
            sequences[piece.sequence_id].token_ids
        )[piece.offset :][: piece.length]
        token_counts[piece.sequence_id] += piece.length
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 0] for n, text in enumerate(texts)
    }
    assert sorted(sequences) == list(
        range(len(sequences))
    ) and token_counts.total() >= 0.995 * 64 * len(sequences)
    for sequence_id, sequence in sequences.items():
        padding = unpack_token_ids(sequence.token_ids)[token_counts[sequence_id] :]
        assert padding == (
            []
            if token_counts[sequence_id].bit_count() == 1
            else [7] * (64 - token_counts[sequence_id])
        )
    assert ("ShuffledHashJoin" in executed_plan(pieces_df)) == (
        max_broadcast_bytes == 0
    )


def test_packs_rows_with_duplicate_or_null_ids(spark):
    docs = documents(spark, [(1, "one"), (1, "one"), (None, "one two")])
    pieces_df = pack_documents(tokenize(docs, resolve_tokenizer_path()))
    actual = (
        pieces_df.orderBy("offset")
        .select("doc_id", "length", "doc_tokens", "sequence_id", "offset")
        .collect()
    )
    assert actual == [(None, 3, 3, 0, 0), (1, 2, 2, 0, 3), (1, 2, 2, 0, 5)]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(tokenize(documents(spark, []), resolve_tokenizer_path()))
    ).isEmpty()
