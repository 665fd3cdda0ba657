"""Queries that run each corpus operator with its production settings on the full tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.credentials import DETECTORS, scan_credentials
from cartilha.llm.embedding_duplicates import find_embedding_duplicates
from cartilha.llm.license_templates import BASE_PHRASES
from cartilha.llm.licenses import scan_licenses
from cartilha.llm.lines import dedup_lines
from cartilha.llm.mixing import mix_sources
from cartilha.llm.near_duplicates import find_near_duplicates
from cartilha.llm.packing import pack_documents
from cartilha.llm.tokens import tokenize
from cartilha.llm.top_k import quantize, top_k_inner_product
from cartilha.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cartilha.sources.folder import read_table

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the most common licenses, all license labels and top match score."""
    spans, base_spans = F.col("spans"), F.col("base")
    base_names = [phrase.name for phrase in BASE_PHRASES]

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return (
        scan_licenses(read_table(spark, folder, "documents"))
        .withColumn(
            "base", F.filter(spans, lambda span: span.template.isin(base_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base_spans).cast("bigint").alias("n_base"),
            F.array_min(base_spans.start).alias("first_word"),
            F.array_max(base_spans.start).alias("last_word"),
            format_labels(base_spans).alias("base_labels"),
            format_labels(spans).alias("labels"),
            F.coalesce(F.array_max(spans.score), F.lit(0.0)).alias("score"),
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on 80% of the folder's labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k_inner_product(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        tokenize(read_table(spark, folder, "documents"), resolve_tokenizer_path())
    )
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the ``ids_crc32`` checksum to packed pieces and make ``token_ids`` the last column."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash of high-confidence findings, plus all findings as ``kind:start:end``."""
    spans = F.col("spans")

    def format_spans(matches: Column) -> Column:
        return F.array_join(
            F.transform(
                matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in DETECTORS if detector.is_strong],
        F.sha2(format_spans(F.filter(spans, lambda span: span.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document after removing lines that differ from an earlier line by at most one word."""
    return dedup_lines(read_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
