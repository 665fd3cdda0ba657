import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartilha.llm.queries import resolve_tokenizer_path
from cartilha.llm.tasks import BATCH_BYTES_SETTING, limit_arrow_batch_bytes
from cartilha.llm.tokens import tokenize


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_tokenize_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text")
    )
    tokenize(docs, resolve_tokenizer_path())
    assert (
        docs.mapInArrow(get_batch_sizes, "size bigint").agg(F.max("size")).first()[0]
        < 3 * 1024**2
    )


def test_preserves_existing_session_batch_limit(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "12345678")
    limit_arrow_batch_bytes(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"
