"""Track each streamed student's best result in Spark's state store.

A built-in streaming aggregation could keep the best result, but cannot emit the result it replaced, which running
totals need. Functions that run in tasks are nested so they are pickled by value and executors do not need the library.

Transferring a key's state to Python costs far more than comparing two results. State is therefore keyed by year and
student ID hash bucket rather than by student, which bounds the number of calls per batch regardless of event volume.
"""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartilha.domain import LITERACY_CUTOFF, STUDENT_KEY
from cartilha.functions.nulls import with_pushdown_barrier
from cartilha.silver.students import BEST_RESULT, flag_literate, filter_valid_results

_KEY = list(STUDENT_KEY)
_HIGHEST = list(BEST_RESULT.highest)
_LOWEST = ["id_municipio", "rede"]

# Number of state keys (hash buckets) per year. Changing it breaks existing checkpoints.
STATE_GROUPS = 4096


def stream_best_result_changes(
    events: DataFrame, cutoff: float = LITERACY_CUTOFF
) -> DataFrame:
    """Return a changelog stream of new best results (``sign`` 1) and retractions of those they replace (-1).

    A batch reads and writes state only for its students' buckets. Worse, equal and duplicate results emit nothing.
    """

    def preaggregate_best_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep each student's best result per Arrow batch before the shuffle, to limit skew from hot keys."""
        sort_keys = [
            *((name, "descending") for name in _HIGHEST),
            *((name, "ascending") for name in _LOWEST),
        ]
        aggregations = [
            (name, "first", pc.ScalarAggregateOptions(skip_nulls=False))
            for name, _ in sort_keys
        ]
        for batch in batches:
            best_results = (
                pa.table(batch)
                .sort_by(sort_keys)
                .group_by(_KEY, use_threads=False)
                .aggregate(aggregations)
            )
            yield from best_results.rename_columns(batch.schema.names).to_batches()

    def get_sort_key(result_json: str) -> list[tuple]:
        result = json.loads(result_json)
        descending_keys = [
            (name not in result, -result.get(name, 0)) for name in _HIGHEST
        ]
        return descending_keys + [
            (name not in result, result.get(name, "")) for name in _LOWEST
        ]

    def update_best_results(
        _: tuple, candidates: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        updates = {}
        for pdf in candidates:
            for student_id, result in zip(
                pdf["id_aluno"].tolist(), pdf["result"].tolist(), strict=True
            ):
                current_best = updates.get(student_id) or stored.get(student_id)
                if current_best is None or get_sort_key(result) < get_sort_key(
                    current_best
                ):
                    updates[student_id] = result
        if updates:
            retractions = [
                stored[student_id] for student_id in updates if student_id in stored
            ]
            state.update(
                (
                    zlib.compress(
                        json.dumps(stored | updates).encode(), zlib.Z_BEST_SPEED
                    ),
                )
            )
            signs = [1] * len(updates) + [-1] * len(retractions)
            yield pd.DataFrame(
                {"result": [*updates.values(), *retractions], "sign": signs}
            )

    results = filter_valid_results(events).select(*_KEY, *_HIGHEST, *_LOWEST)
    bucket = F.pmod(F.xxhash64("id_aluno"), F.lit(STATE_GROUPS)).alias("group")
    result = F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("result")
    changes = (
        results.mapInArrow(preaggregate_best_results, results.schema)
        .select("ano", bucket, F.col("id_aluno").cast("string"), result)
        .groupBy("ano", "group")
        .applyInPandasWithState(
            update_best_results,
            "result string, sign int",
            "best binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("result", F.from_json("result", results.schema))
    )
    return flag_literate(
        with_pushdown_barrier(changes, "result").select("result.*", "sign"), cutoff
    )
