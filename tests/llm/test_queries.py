import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartilha.llm import queries
from cartilha.sources.folder import read_table
from cartilha.sql import load_statement
from tests.support import assert_same_rows, run_duckdb, rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.license_scan, "base_license_phrases"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.top_k_search, "top_k_search"),
        (queries.embedding_duplicates, "embedding_duplicates"),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    expected = run_duckdb(sample_folder, load_statement("llm", sql))
    assert_same_rows(
        query(spark, sample_folder).select(expected.column_names), expected
    )


def test_detects_toxicity_in_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = (
        queries.toxicity_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    false_positive_rate, recall = (
        np.mean(
            [row.predicted for row in scored if row.held_out and row.toxic == label]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.9


def test_piece_checksums_match_token_ids(spark, small_folder):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    texts = rows(read_table(spark, small_folder, "documents"), "doc_id", "text")
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, small_folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert (
            piece.doc_tokens == len(token_ids[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
