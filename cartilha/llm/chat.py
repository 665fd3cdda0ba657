"""Formatting conversations for training, with a loss mask, and reading them back.

Every formatted text is parsed again and compared with its source turns before it is returned, so no message can
pose as the end of a turn or as another speaker. See ``chat_template`` for the grammar.
"""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from cartilha.llm.frames import MAX_BROADCAST_BYTES, broadcast_if_small, text_or_empty
from cartilha.llm.tasks import map_rows
from cartilha.operators.joins import join_null_safe
from cartilha.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PART_SCHEMA = f"conv_id bigint, section bigint, part int, is_whole boolean, text string, loss_spans {_SPANS_TYPE}"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 2**20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one formatted ``text`` per conversation.

    ``loss_spans`` (code points, end excluded) cover exactly the texts of the ``loss_roles``. So that no task holds
    an unbounded conversation, each ``section`` of ``section_turns`` turn numbers is formatted on its own, and a new
    ``part`` begins at the first turn after ``part_chars`` characters. Each part is a row and a valid formatted text;
    ``is_whole`` marks a conversation's only one. A turn is never cut, however long.

    Null texts and roles are empty. Rows without a turn number come last, equal numbers are ordered by role and text,
    and repeated rows are repeated turns. Rows without an id form one conversation. Other columns are ignored, and no
    rows give no rows. Calling this runs a job over ids and turn numbers.
    """
    turn = F.col("turn").cast("bigint")
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        F.floor(turn / section_turns).alias("section"),
        turn,
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        text_or_empty(),
    )
    sections = (
        rows.select("conv_id", "section")
        .distinct()
        .groupBy("conv_id")
        .agg(F.count("*").alias("sections"))
    )
    divided = broadcast_if_small(
        materialize(sections.filter("sections > 1")), max_broadcast_bytes
    )
    in_order = (
        join_null_safe(rows, divided, ["conv_id"], "left")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .select("conv_id", "section", F.col("sections").isNull(), "role", "text")
    )

    def render(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section, is_only_section), own_rows in groupby(
            sorted_rows, itemgetter(0, 1, 2)
        ):
            parts = _split_into_parts((Turn(*row[3:]) for row in own_rows), part_chars)
            for number, (part, following) in enumerate(pairwise(chain(parts, [None]))):
                text, parsed = template.render(part)
                spans = [
                    (each.start, each.end)
                    for each in parsed
                    if each.turn.role in loss_roles
                ]
                yield conv_id, section, number, is_only_section and number == 0 and not following, text, spans

    return map_rows(in_order, render, _PART_SCHEMA)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """An audit row per ``conv_id``, computed from the formatted texts and their masks alone.

    ``turns_sha256`` hashes role, line feed, text and line feed of each of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` measure and hash the unescaped text under the mask, and ``formatted_chars``
    is the length of all parts. A hash is sequential, so the parts of a divided conversation are streamed through
    one task; all other texts stay where they are.
    """

    def digest_whole(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, section, part, is_whole, text, spans in parts:
            outcome = (
                (None, None, _compute_digest([(text, spans)], template))
                if is_whole
                else (text, spans, None)
            )
            yield conv_id, section, part, is_whole, *outcome

    def digest_divided(parts: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), own in groupby(parts, itemgetter(0, 1)):
            yield conv_id, *(
                digest.values()
                if digest
                else _compute_digest((part[2:] for part in own), template)
            )

    parts = formatted.select(
        "conv_id", "section", "part", "is_whole", "text", "loss_spans"
    )
    in_order = (
        map_rows(
            parts, digest_whole, f"{_PART_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .select("conv_id", "digest", "text", "loss_spans")
    )
    return map_rows(in_order, digest_divided, f"conv_id bigint, {_DIGEST_SCHEMA}")


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for turn in turns:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part


def _compute_digest(
    parts: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        formatted_chars += len(text)
        for turn, _, _ in template.parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in spans:
            learnt = template.unescape(text[span["start"] : span["end"]])
            loss_chars += len(learnt)
            loss_hash.update(learnt.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
