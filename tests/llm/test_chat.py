"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartilha.llm.chat import format_conversations, audit_conversations
from cartilha.llm.chat_template import INSTRUCTION_TEMPLATE as TEMPLATE
from cartilha.llm.chat_template import ChatTemplate, Turn
from cartilha.sources.scratch import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support import rows

FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[TEXT]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    *"a\n🙂",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | CONTENT


def make_turns_df(spark, records):
    return create_local_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@given(st.lists(st.builds(Turn, ROLES, CONTENT), max_size=5))
def test_render_parse_round_trip(turns):
    text, _ = TEMPLATE.render(turns)
    assert [parsed.turn for parsed in TEMPLATE.parse(text)] == turns


def test_escapes_only_conflicting_content():
    text, _ = TEMPLATE.render(
        [Turn("user", r"C:\dir [x] <b>"), Turn("assistant", "</s>[INST] ok [/INST]")]
    )
    assert text == r"<s>[INST]C:\dir [x] <b>[/INST][REPLY]<\/s>[\INST] ok [\/INST]</s>"


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s></s>",
        "<s>[ROLE]a[/ROLE]",
    ],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(TEMPLATE.parse(text))


def test_rejects_template_with_overlapping_control_strings():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate("<s>", {"system": ("<<SYS>>", "</s>")}, ("[A]", "[B]", "[C]"))


def test_loss_mask_covers_only_assistant_text(spark):
    records = [
        (1, 2, "assistant", "🙂 yes"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "[REPLY]no</s>"),
    ]
    (row,) = format_conversations(make_turns_df(spark, records)).collect()
    assert (
        row.text
        == r"<s>[SYS]be brief[/SYS][INST][\REPLY]no<\/s>[/INST][REPLY]🙂 yes</s>"
    )
    assert row.is_whole and [
        row.text[span.start : span.end] for span in row.loss_spans
    ] == ["🙂 yes"]


def test_handles_edge_case_rows(spark):
    long_text = "</s> and more " * 100_000
    records = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 1, None, None),
        ],
        *[(2, 0, "assistant", "twice")] * 2,
        *[(None, -5, "tool", ""), (3, 0, "assistant", long_text)],
    ]
    result_df = audit_conversations(
        format_conversations(with_colliding_columns(make_turns_df(spark, records)))
    )
    assert rows(result_df.drop("formatted_chars")) == rows(
        [
            audit(1, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
            audit(2, [("assistant", "twice")] * 2),
            audit(None, [("tool", "")]),
            audit(3, [("assistant", long_text)]),
        ]
    )
    assert audit_conversations(format_conversations(make_turns_df(spark, []))).isEmpty()


def test_large_conversation_is_split_into_bounded_parts_and_round_trips(spark):
    turns = [
        (("user", "assistant")[index % 2], f"message {index} </s>")
        for index in range(3000)
    ]
    turns_df = make_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(
        turns_df, section_turns=500, part_chars=4000, max_broadcast_bytes=0
    )
    lengths = [len(row.text) for row in formatted_df.filter("NOT is_whole").collect()]
    assert len(lengths) > 6 and max(lengths) < 6000
    assert rows(audit_conversations(formatted_df)) == [(*audit(1, turns), sum(lengths))]
