"""License text detection by n-gram diagonal voting, using only DataFrame functions.

Each word n-gram of a document is joined on its hash to the matching template n-grams. A hit at document position
p and template offset t votes for diagonal p - t. An exact copy of a template puts all its votes on one diagonal,
while an inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged
into a single span. Each span is then verified by its edit distance to the template.

Texts are scanned once and never shuffled; only the votes are.
"""

import json
import re
import string
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartilha.llm.frames import doc_id, text_or_empty
from cartilha.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so their total size is capped. The full texts of the common licenses fit within the cap.
MAX_TEMPLATE_WORDS = 200_000

# For word-level Levenshtein distance, each distinct template word is encoded as one character, starting here.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.8,
    max_drift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` that match a template, for each document.

    A span has ``start`` and ``end`` (zero-based word positions, end exclusive), the ``template``, its ``label`` and
    a ``score`` of at least ``min_score``. The score is one minus the ratio of the word-level edit distance to the
    longer length. Words not covered by a matching n-gram count as edits. Up to ``max_drift`` words may be inserted
    or deleted at one position. Templates too short to allow an edit require an exact, contiguous match.

    Texts are never truncated. A null text is treated as empty, with no words and no spans, and a null id is treated
    like any other id. Rows are deduplicated by id and text, and other columns are ignored. Empty input produces
    empty output.
    """
    tokenized = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give at least one template, each with a word, and at most {MAX_TEMPLATE_WORDS} words."
        )
    spark = docs.sparkSession
    ngrams = _create_literal_df(
        spark,
        _iter_ngrams(tokenized, ngram_size),
        "template int, offset int, gram array<string>",
    )
    template_metadata = _create_literal_df(
        spark,
        [
            (i, t.name, t.label, _encode_words(words))
            for i, (t, words) in enumerate(zip(templates, tokenized, strict=True))
        ],
        "template int, name string, label string, spelling string",
    )
    ngram_sizes = sorted({min(ngram_size, len(words)) for words in tokenized})

    diagonals = (
        _find_ngram_hits(docs, ngrams, ngram_sizes)
        .repartition("doc_id", "text_hash")
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set(F.struct("position", "offset")).alias("votes"))
        .join(F.broadcast(template_metadata), "template", "left")
    )
    spans = _merge_diagonals(diagonals, min_score, max_drift).withColumn(
        "span", _score_span(ngram_size, min_score)
    )
    matched = F.when(F.col("span.score") >= min_score, F.col("span"))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(matched)).alias("spans"))
        .drop("text_hash")
    )


def _create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records_json = json.dumps(
        [dict(zip(schema.names, record, strict=True)) for record in records]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def _iter_ngrams(
    tokenized_templates: Sequence[list[str]], ngram_size: int
) -> Iterator[tuple]:
    for template_id, words in enumerate(tokenized_templates):
        for offset in range(max(len(words) - ngram_size, 0) + 1):
            yield template_id, offset, words[offset : offset + ngram_size]


def _encode_words(words: Sequence[str]) -> str:
    symbols = {
        word: chr(_FIRST_SYMBOL_CODE_POINT + index)
        for index, word in enumerate(dict.fromkeys(words))
    }
    return "".join(map(symbols.get, words))


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram hit. Position 0 is kept even without a hit so that no document is dropped."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.col("words")
    position = F.col("position")
    doc_ngram = F.slice(words, position + 1, F.col("gram_size"))
    join_condition = (F.xxhash64(doc_ngram) == F.xxhash64("gram")) & F.arrays_overlap(
        F.array(doc_ngram), F.array("gram")
    )
    return (
        docs.select(doc_id(), text_or_empty())
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0),
        )
        .toDF("doc_id", "text_hash", "words")
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))),
        )
        .withColumn("gram_size", F.explode(F.lit(ngram_sizes)))
        .join(F.broadcast(template_ngrams), join_condition, "left")
        .filter(F.col("template").isNotNull() | (position == 0))
        .select(
            "doc_id",
            "text_hash",
            F.size(words).cast("bigint").alias("n_words"),
            "template",
            position,
            "offset",
        )
    )


def _merge_diagonals(
    diagonals: DataFrame, min_score: float, max_drift: int
) -> DataFrame:
    """Merge the votes of neighbouring diagonals whose gap is within the template's edit tolerance."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    length = F.length("spelling")
    starts_new_band = (
        (gap > max_drift) | (length / (length + gap) < min_score) | (gap >= length)
    )
    return (
        diagonals.withColumn("stands_apart", starts_new_band)
        .withColumn("band", F.count_if("stands_apart").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "name", "label", "spelling", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _score_span(ngram_size: int, min_score: float) -> Column:
    """Build and score the span covered by a band's votes. The score is null if length alone rules out a match."""
    votes = F.col("votes")
    encoded_template = F.col("spelling")
    template_length = F.length("spelling")
    effective_ngram_size = F.least(template_length, F.lit(ngram_size))
    start = votes[0].position
    end = F.element_at(votes, -1).position + effective_ngram_size

    def append_ngram(acc: Column, vote: Column) -> Column:
        prefix = F.rpad(acc, vote.position - start, _UNKNOWN_WORD_SYMBOL)
        return F.concat(
            prefix, F.substring(encoded_template, vote.offset + 1, effective_ngram_size)
        )

    max_length = F.greatest(template_length, end - start)
    min_length = F.least(template_length, end - start)
    distance = F.levenshtein(
        F.aggregate(votes, F.lit(""), append_ngram), encoded_template
    )
    return F.struct(
        start.cast("bigint").alias("start"),
        end.cast("bigint").alias("end"),
        F.col("name").alias("template"),
        "label",
        F.when(
            min_length / max_length >= min_score, (max_length - distance) / max_length
        ).alias("score"),
    )
