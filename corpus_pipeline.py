"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. Its result is
materialized as Parquet on the cluster's shared storage, so losing an executor only recomputes part of the
current stage. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm.lines import drop_repeated_lines
from cartilha.llm.mixing import mix_documents
from cartilha.llm.near_duplicates import drop_near_duplicates
from cartilha.llm.packing import assemble_sequences, pack_documents
from cartilha.llm.queries import resolve_tokenizer_path, toxicity_model, with_checksums
from cartilha.llm.tokens import tokenize
from cartilha.llm.toxicity import drop_toxic
from cartilha.session import build_session
from cartilha.sources.folder import read_table
from cartilha.sources.scratch import materialize, release_materialized


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept unless most labelled texts are toxic. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents with no lines left.

    Null and empty texts are kept. Rows with the same ID and text are cleaned identically and left to the next stage.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and one row per duplicated ID.

    Rows with no words or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Copies keep their ID. A null source counts as a separate source, and null texts are sampled like empty ones.
    """
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row independently, including copies, and return its chunks with their sequence positions.

    A null or empty text produces a single end-of-document token.
    """
    return with_checksums(pack_documents(tokenize(docs, resolve_tokenizer_path())))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack documents into training sequences."
    )
    parser.add_argument("tables", help="folder of the tables documents and labels")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
