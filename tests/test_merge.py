from cartilha.bronze.compaction import compact
from cartilha.operators.dedup import RowOrdering
from cartilha.operators.merge import DELETE, merge_changes
from cartilha.sources.scratch import create_local_df
from cartilha.streaming.runner import MicroBatch
from tests.support import assert_same_rows, list_matching_files, reopen_lake, rows

SCHEMA = "town string, value bigint, ano int"
KEY = ["town", "ano"]


def test_merge_is_idempotent_and_rewrites_no_files_until_compaction(spark, lake):
    table = lake.gold["figures"]
    initial_rows = [
        ("A", 1, 2022),
        ("A", 1, 2023),
        (None, 1, 2023),
        ("A", 1, 2024),
        ("A", 1, None),
    ]
    table.overwrite(create_local_df(spark, initial_rows, SCHEMA), ["ano"])
    all_files = list_matching_files(table)
    unaffected_files = list_matching_files(table, "ano = 2022")
    changes = [
        (None, 2, 2023, False),
        ("A", None, 2024, True),
        ("B", 3, 2025, False),
        ("A", 4, None, False),
    ]
    expected = [
        ("A", 1, 2022),
        ("A", 1, 2023),
        (None, 2, 2023),
        ("B", 3, 2025),
        ("A", 4, None),
    ]
    for _ in range(2):
        merge_changes(
            table, create_local_df(spark, changes, f"{SCHEMA}, {DELETE} boolean"), KEY
        )
        assert_same_rows(spark.table(table.name), expected)
    assert list_matching_files(table) == all_files
    assert_same_rows(reopen_lake(lake).gold["figures"].read(), expected)
    compact(table)
    assert_same_rows(table.read_stored(), expected)
    assert (
        table.read_added() is None
        and list_matching_files(table, "ano = 2022") == unaffected_files
    )


def test_merge_with_row_ordering_keeps_top_ranked_row_instead_of_latest(spark, lake):
    table = lake.gold["figures"]
    for value in (2, 5, None, 3):
        merge_changes(
            table,
            create_local_df(spark, [("A", value, 2026)], SCHEMA),
            KEY,
            RowOrdering(highest=["value"]),
        )
    assert rows(table.read()) == [("A", 5, 2026)]


def test_replay_completes_partially_written_batch_idempotently(spark, lake):
    table, row = lake.gold["lines"], ("A", 1, None)
    MicroBatch(0, is_repeat=False).append(table, create_local_df(spark, [row], SCHEMA))
    MicroBatch(1, is_repeat=False).append(table, create_local_df(spark, [row], SCHEMA))
    for _ in range(2):
        MicroBatch(1, is_repeat=True).append(
            table, create_local_df(spark, [row] * 3, SCHEMA)
        )
    assert rows(table.read()) == [(*row, 0), *[(*row, 1)] * 3]
