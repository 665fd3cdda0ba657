"""Merge-on-read upserts and deletes by key, with cost proportional to the number of changes.

Changes are appended to a regular table alongside the base data, and the table's view resolves the current row
for each changed key. Compaction merges the changes into the base data.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.dedup import RowOrdering
from cartilha.sources.tables import Table

# Optional boolean tombstone column: if true, the key is deleted instead of upserted.
DELETE = "_delete"

_SEQUENCE = "_sequence"


def merge_changes(
    table: Table,
    changes: DataFrame,
    key_cols: Sequence[str],
    ordering: RowOrdering | None = None,
    sequence: int | None = None,
) -> None:
    """Upsert or delete rows by key, creating the table if it does not exist.

    ``changes`` must be unique by key, with null keys treated as equal. Missing columns are filled with null. The
    highest ``sequence`` (by default, the current time) takes precedence. If ``ordering`` is given, the top-ranked
    row is kept instead, with ties going to the earlier row. Applying the same changes is idempotent.
    """
    table.create_if_missing(changes.drop(DELETE).schema)
    schema = table.read_stored().schema
    aligned_cols = [
        (F.col(field.name) if field.name in changes.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    metadata_cols = {
        DELETE: F.col(DELETE) if DELETE in changes.columns else F.lit(False),
        _SEQUENCE: F.lit(time.time_ns() if sequence is None else sequence).cast(
            "bigint"
        ),
    }
    staged_df = changes.select(
        *aligned_cols, *[expr.alias(name) for name, expr in metadata_cols.items()]
    )
    change_log = table.prepare_changes(
        staged_df.schema,
        _build_merge_query(key_cols, _build_sort_order(ordering, schema.names)),
    )
    staged_df.select("*", change_log.since).write.insertInto(change_log.table)
    table.spark.catalog.refreshTable(change_log.table)


def _build_sort_order(
    ordering: RowOrdering | None, columns: Sequence[str]
) -> list[str]:
    if ordering is None:
        return [f"{_SEQUENCE} DESC NULLS LAST"]
    directions = dict.fromkeys(ordering.highest, "DESC") | dict.fromkeys(
        ordering.lowest, "ASC"
    )
    sort_exprs = [
        f"{name} {direction} NULLS LAST"
        for name, direction in directions.items()
        if name in columns
    ]
    return [*sort_exprs, f"{_SEQUENCE} ASC NULLS FIRST"]


def _build_merge_query(key_cols: Sequence[str], sort_order: Sequence[str]) -> str:
    """Build the SQL template for the merge-on-read view. Stored rows with unchanged keys bypass the ranking window."""
    join_condition = " AND ".join(
        f"stored.{name} <=> added.{name}" for name in key_cols
    )
    return f"""
        SELECT {{columns}} FROM {{stored}} stored LEFT ANTI JOIN {{added}} added ON {join_condition}
        UNION ALL
        SELECT {{columns}}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY {", ".join(sort_order)}) AS _place
            FROM (
                SELECT {{columns}}, false AS {DELETE}, NULL AS {_SEQUENCE}
                FROM {{stored}} stored LEFT SEMI JOIN {{added}} added ON {join_condition}
                UNION ALL
                SELECT {{columns}}, {DELETE}, {_SEQUENCE} FROM {{added}}
            )
        )
        WHERE _place = 1 AND NOT {DELETE}
    """
