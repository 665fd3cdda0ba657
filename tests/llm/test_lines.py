import random

import pytest

from cartilha.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import rows


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        current_row = [i]
        for j, right_word in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_word != right_word),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def brute_force_line_dedup(records):
    seen, results = set(), []
    for doc_id, text in sorted(records):
        lines, removed = text.split("\n"), []
        for line_number, words in enumerate(tuple(line.split()) for line in lines):
            near_matches = (
                min(len(words), len(other)) >= 5 and edit_distance(words, other) <= 1
                for other in seen
            )
            if words and (words in seen or any(near_matches)):
                removed.append(line_number)
            seen.add(words)
        results.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                removed,
            )
        )
    return rows(results)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_line_dedup_matches_brute_force(
    spark, no_automatic_broadcast, max_broadcast_bytes
):
    rng = random.Random(max_broadcast_bytes)

    def generate_line():
        return rng.choice([" ", " \t"]).join(rng.choices("abc", k=rng.randrange(10)))

    records = [
        (doc_id, "\n".join(generate_line() for _ in range(6)))
        for doc_id in rng.sample(range(-500, 500), 110)
    ]
    deduped_df = dedup_lines(
        documents(spark, records), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_runs_in_the_jvm(deduped_df)
    assert rows(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(records)


def test_removes_lines_at_edit_distance_one_but_not_two(spark):
    records, expected = [], []
    for length in (8, 9):
        for position in range(length):
            for replacement, is_near_duplicate in (
                ([], True),
                (["new"], True),
                (["new", "words"], False),
            ):
                words = generate_text(len(records), length).split()
                edited_words = words[:position] + replacement + words[position + 1 :]
                lines = [" ".join(words), " ".join(edited_words)][
                    :: 1 if position % 2 else -1
                ]
                expected.append((len(records), [1] if is_near_duplicate else []))
                records.append((len(records), "\n".join(lines)))
    assert rows(
        dedup_lines(documents(spark, records)), "doc_id", "removed_lines"
    ) == rows(expected)


def test_keeps_only_first_occurrence_of_templated_line(spark):
    records = [
        (doc_id, f"posted by user{doc_id} on the board\n{generate_text(doc_id, 8)}")
        for doc_id in range(3000)
    ]
    removed = rows(dedup_lines(documents(spark, records)), "doc_id", "removed_lines")
    assert removed == rows([(doc_id, [0] if doc_id else []) for doc_id in range(3000)])


def test_line_dedup_handles_edge_cases(spark):
    long_line = generate_text(1, 100_000)
    repeated_lines = "\n".join(["again"] * 50_000)
    records = [
        *[
            (1, None),
            (2, ""),
            (3, "\n \n"),
            (4, long_line),
            (5, f"own\n{replace_words(long_line, {99_990})}"),
            (6, repeated_lines),
        ],
        *[
            (7, "twin\nagain"),
            (7, "twin\nagain"),
            (None, "twin\r\n\nnameless"),
            (8, "again\n"),
        ],
    ]
    docs = with_colliding_columns(documents(spark, records))
    deduped_df = drop_repeated_lines(docs)
    expected = [
        *records[:4],
        (5, "own"),
        (6, "again"),
        (7, "twin"),
        (7, "twin"),
        (None, "\nnameless"),
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df) == rows(with_colliding_columns(documents(spark, expected)))
    assert dedup_lines(documents(spark, [])).isEmpty()
