"""Removing lines that repeat an earlier line up to one word, with DataFrame functions only.

Two lines are one edit apart exactly if deleting a word from one gives the other, or deleting the word at the
same position from both gives the same variant. So a line emits a hashed key for itself and for each deletion,
equal keys are joined, and the pairs are verified on their words. A line need only meet the earliest holder of
each of its keys, so a key that many lines share costs one pair per line.

Two exact shortcuts keep the variants few. Equal lines emit them once. And one edit leaves the first or the last
half of a line untouched, so a line that shares neither half with a different line has no neighbour and emits none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import (
    MAX_BROADCAST_BYTES,
    wrap_row,
    doc_id,
    broadcast_if_small,
    unwrap_row,
    text_or_empty,
)
from cartilha.operators.joins import join_aggregate
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize, release_materialized

_DOCUMENT_KEY = ["doc", "text_hash"]

# Two independent hashes, 96 bits in all, stand for the words of a line.
_LINE_HASH_KEY = ["wording", "wording_check"]


def dedup_lines(
    docs: DataFrame, min_words: int = 5, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Each row of ``docs`` with the repeated lines taken out of its ``text``, and their numbers as ``removed_lines``.

    A line goes if any earlier line, of its own document or of one with a smaller ``doc_id``, has the same words.
    It also goes if one inserted, deleted or replaced word would make it so and both lines have ``min_words``;
    in shorter lines one word changes the meaning. Words are separated by ASCII white space and compared exactly.

    Lines end at line feeds and are numbered from 0. Blank lines always stay, and so do null and empty texts.
    Lines count whole, however long. Rows without an id come last, and the texts of one id are ordered by their
    hash. Rows that repeat id and text are one document and get the same result. All other columns pass through,
    except that one named ``removed_lines`` is replaced. No rows give no rows. Calling this runs jobs.
    """
    cleaned = _remove_duplicate_lines(docs, min_words, max_broadcast_bytes)
    return unwrap_row(
        cleaned,
        text=F.col("cleaned"),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 5, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Like :func:`dedup_lines`, with exactly the columns of ``docs``, of which ``n_chars`` is brought up to date.

    A document that lost all its words goes; one that never had any stays.
    """
    cleaned = _remove_duplicate_lines(docs, min_words, max_broadcast_bytes).filter(
        "removed IS NULL OR size(removed) < n_lines"
    )
    updated = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        updated["n_chars"] = F.when(
            F.col("removed").isNull(), F.col("row.n_chars")
        ).otherwise(length)
    return unwrap_row(cleaned, **updated)


def _remove_duplicate_lines(
    docs: DataFrame, min_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Each boxed row with its ``cleaned`` text. If it loses any, also the ``removed`` of its ``n_lines`` with words."""
    key = [
        F.coalesce(doc_id(), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
    texts = docs.select(*key, text_or_empty())
    words = F.col("words")
    index = materialize(
        _explode_lines(texts)
        .select(
            "place", F.xxhash64(words), F.hash(words), _hash_halves(words, min_words)
        )
        .toDF("place", *_LINE_HASH_KEY, "halves")
    )

    wanted = materialize(_collect_line_numbers(_find_candidate_lines(index), "wanted"))
    suspects = materialize(
        _explode_lines(
            texts.join(broadcast_if_small(wanted, max_broadcast_bytes), _DOCUMENT_KEY),
            "wanted",
        )
    )
    variants = materialize(_find_shared_variants(suspects))
    repeated = _find_exact_duplicates(index).union(
        _find_near_duplicate_lines(variants, suspects)
    )
    n_lines = index.groupBy("place.doc", "place.text_hash").agg(
        F.count_distinct("place.line").alias("n_lines")
    )
    removals = materialize(
        _collect_line_numbers(repeated, "removed").join(n_lines, _DOCUMENT_KEY)
    )
    release_materialized(index, wanted, suspects, variants)

    lines, removed = F.col("lines"), F.col("removed")
    staying = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda line: lines[line],
    )
    return (
        wrap_row(docs, *key)
        .join(broadcast_if_small(removals, max_broadcast_bytes), _DOCUMENT_KEY, "left")
        .withColumn("lines", F.when(removed.isNotNull(), F.split("row.text", "\n")))
        .withColumn(
            "cleaned",
            F.when(removed.isNull(), F.col("row.text")).otherwise(
                F.array_join(staying, "\n")
            ),
        )
    )


def _explode_lines(texts: DataFrame, only: str | None = None) -> DataFrame:
    """The ``place`` and ``words`` of each line that has any, or ``only`` of the line numbers in that column."""
    lines = F.col("lines")
    numbers = F.col(only) if only else F.sequence(F.lit(0), F.size(lines) - 1)
    line = F.get(lines, "line")
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn("line", F.explode(numbers))
        .filter(line.rlike(r"\S"))
        .select(F.struct(*_DOCUMENT_KEY, "line").alias("place"), line.alias("content"))
        .select(
            "place", F.regexp_extract_all("content", F.lit(r"\S+"), 0).alias("words")
        )
    )


def _collect_line_numbers(places: DataFrame, name: str) -> DataFrame:
    return (
        places.select("place.*")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias(name))
    )


def _find_exact_duplicates(index: DataFrame) -> DataFrame:
    """The places of lines whose very words stand at an earlier place."""
    wordings = index.groupBy(_LINE_HASH_KEY).agg(
        F.min("place").alias("earliest"), F.count("*").alias("copies")
    )
    return (
        join_aggregate(index, wordings.filter("copies > 1"), _LINE_HASH_KEY)
        .filter("place > earliest")
        .select("place")
    )


def _hash_halves(words: Column, min_words: int) -> Column:
    """Hashes of both ends of a line, half as long as the line itself and as a line of one word less."""
    count = F.size(words)
    ends = [
        F.xxhash64(F.lit(side), F.slice(words, first, half))
        for half in (F.shiftright(count, 1), F.shiftright(count - 1, 1))
        for side, first in (("head", F.lit(1)), ("tail", count - half + 1))
    ]
    return F.when(count >= min_words, F.array_distinct(F.array(ends)))


def _find_candidate_lines(index: DataFrame) -> DataFrame:
    """The earliest place of each wording that has a half in common with another wording."""
    halves = index.select("place", *_LINE_HASH_KEY, F.explode("halves").alias("half"))
    holders = halves.groupBy("half").agg(
        (F.min("wording") < F.max("wording")).alias("differ")
    )
    shared = join_aggregate(halves, holders.filter("differ"), ["half"], "left_semi")
    return shared.groupBy(_LINE_HASH_KEY).agg(F.min("place").alias("place"))


def _find_shared_variants(lines: DataFrame) -> DataFrame:
    """``place``, ``variant`` and the position ``deleted`` (null for the whole line) of variants that occur twice.

    A key is the XOR of the hashes of each word with its position. A deletion moves the later words up by one, so
    two running XORs give all keys of a line in linear time.
    """
    word, position = F.col("word"), F.col("position")
    in_place = F.when(word.isNotNull(), F.xxhash64(word, position))
    moved_up = F.when(word.isNotNull(), F.xxhash64(word, position - 1))
    line = Window.partitionBy("line_hash", "place").orderBy(position)

    def xor_through(hashes: Column, last: int) -> Column:
        return F.zeroifnull(
            F.bit_xor(hashes).over(line.rowsBetween(Window.unboundedPreceding, last))
        )

    after = xor_through(moved_up, Window.unboundedFollowing).bitwiseXOR(
        xor_through(moved_up, Window.currentRow)
    )
    variants = (
        lines.withColumn("line_hash", F.xxhash64("place"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "line_hash")
        # Deleting the null that is added after the last word leaves the whole line.
        .select(
            "line_hash",
            "place",
            F.posexplode(F.array_append("words", F.lit(None))).alias(
                "position", "word"
            ),
        )
        .select(
            "place",
            xor_through(in_place, -1).bitwiseXOR(after),
            F.when(word.isNotNull(), position),
        )
        .toDF("place", "variant", "deleted")
    )
    return join_aggregate(
        variants,
        variants.groupBy("variant").count().filter("count > 1"),
        ["variant"],
        "left_semi",
    )


def _find_near_duplicate_lines(variants: DataFrame, lines: DataFrame) -> DataFrame:
    """The places of lines that are one edit away from an earlier line."""
    shortened = variants.filter("deleted IS NOT NULL")
    earliest = shortened.groupBy("variant", "deleted").agg(
        F.min("place").alias("other")
    )
    replaced = join_aggregate(shortened, earliest, ["variant", "deleted"]).filter(
        "place > other"
    )
    whole = variants.filter("deleted IS NULL").select(
        "variant", F.col("place").alias("other")
    )
    pairs = replaced.unionByName(shortened.join(whole, "variant"))

    def without_the_word(words: str) -> Column:
        return F.concat(
            F.slice(words, 1, F.col("deleted")),
            F.slice(words, F.col("deleted") + 2, F.size(words)),
        )

    is_replacement = F.size("words") == F.size("other_words")
    other_variant = F.when(is_replacement, without_the_word("other_words")).otherwise(
        F.col("other_words")
    )
    return (
        pairs.groupBy("place", "other")
        .agg(F.min("deleted").alias("deleted"))
        .join(lines.toDF("other", "other_words"), "other")
        .join(lines, "place")
        .filter(without_the_word("words") == other_variant)
        .select(F.greatest("place", "other").alias("place"))
    )
