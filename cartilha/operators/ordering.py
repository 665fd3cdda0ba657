"""Exact running totals, ranks, percentiles and sliding sums over groups of any size.

A window function processes each group in a single task, which does not scale to large or skewed groups such as a
nationwide year or a municipality with a third of all students. These operators sort rows by the group and order
columns and range-partition them into evenly sized slices, then apply windows within each slice. Only groups that
span a slice boundary need offsets from other slices, which come from a table with at most two rows per slice.

The slices are materialized in the shared folder because Spark samples the range boundaries and would choose
different ones on recomputation. Calling these operators therefore triggers a Spark job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import join_null_safe
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize

_SLICE = "_slice"
_IS_SLICE_START = "_opens_slice"
_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and a group total ``<name>_total`` for each measure.

    Measures must not be null. Ties in ``order_by`` are broken arbitrarily.
    """
    slices = _SortedSlices(rows, group_by, order_by)
    window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    total_cols = []
    for name, expr in measures.items():
        running, total = (
            F.sum(expr).over(window.rowsBetween(*frame))
            for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
        )
        total_cols += [
            (running + F.col(f"{name}_earlier")).alias(f"{name}_so_far"),
            (total + F.col(f"{name}_elsewhere")).alias(f"{name}_total"),
        ]
    return slices.with_other_slices(slices.scan(), group_by, measures).select(
        *rows.columns, *total_cols
    )


def with_rank_counts(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add counts of the rows in the group with a ``lower``, ``same`` (including this row) or ``higher`` value."""
    slices = _SortedSlices(rows, group_by, [value_col])
    with_group_offsets = slices.with_other_slices(
        slices.scan(), group_by, {"_group": F.lit(1)}
    )
    with_tie_offsets = slices.with_other_slices(
        with_group_offsets, [*group_by, value_col], {"_tie": F.lit(1)}
    )
    window = Window.partitionBy(_SLICE, *group_by).orderBy(value_col)
    local_lower = F.rank().over(window) - 1
    local_lower_or_equal = F.count("*").over(window)
    return with_tie_offsets.select(
        *rows.columns,
        (local_lower + F.col("_group_earlier") - F.col("_tie_earlier")).alias("lower"),
        (local_lower_or_equal - local_lower + F.col("_tie_elsewhere")).alias("same"),
        (
            F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME))
            + F.col("_group_elsewhere")
        ).alias("_all"),
    ).select(
        *rows.columns,
        "lower",
        "same",
        (F.col("_all") - F.col("lower") - F.col("same")).alias("higher"),
    )


def rank_distinct_values(
    rows: DataFrame, group_by: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Like :func:`with_rank_counts`, but with one row per distinct value. ``copies`` is an optional frequency column."""
    counts = rows.groupBy(*group_by, value_col).agg(
        (F.sum(copies) if copies else F.count("*")).alias("same")
    )
    return with_running_totals(
        counts, group_by, [value_col], {"rows": F.col("same")}
    ).select(
        *group_by,
        value_col,
        (F.col("rows_so_far") - F.col("same")).alias("lower"),
        "same",
        (F.col("rows_total") - F.col("rows_so_far")).alias("higher"),
    )


def exact_percentiles(
    rows: DataFrame, group_by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's non-null ``count`` and a ``p<percent>`` column for each requested percentile.

    Percentile p is linearly interpolated at the zero-based position ``(count - 1) * p / 100``.
    Values are pre-aggregated into counts, so only distinct values are sorted.
    """
    ranked = rank_distinct_values(
        rows.filter(F.col(value_col).isNotNull()), group_by, value_col
    )
    start = F.col("lower")
    end = F.col("lower") + F.col("same")
    count = F.col("count")

    def value_at(index: Column) -> Column:
        return F.max(F.when((start <= index) & (index < end), F.col(value_col)))

    def percentile(p: int) -> Column:
        position = (count - 1) * p / 100
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return (low + (high - low) * (position - F.floor(position))).alias(f"p{p}")

    return (
        ranked.withColumn("count", end + F.col("higher"))
        .groupBy(*group_by, count)
        .agg(*map(percentile, percents))
    )


def with_neighbour_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    radius: int,
    measures: Mapping[str, Column],
    block_rows: int = 4096,
) -> DataFrame:
    """Add each measure's sum over up to ``radius`` preceding and following rows in the group, excluding this row.

    Groups are split into blocks of consecutive rows, and rows near a boundary are replicated to the adjacent block.
    """
    block_rows = max(block_rows, radius)
    position = F.col("_rows_so_far")

    def block_at(offset: int) -> Column:
        return F.floor((position + offset) / block_rows)

    sliding_window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy(position)
        .rowsBetween(-radius, radius)
    )
    return (
        with_running_totals(rows, group_by, order_by, {"_rows": F.lit(1)})
        .withColumn(
            "_block", F.explode(F.sequence(block_at(-radius), block_at(radius)))
        )
        .withColumns(
            {
                name: F.sum(expr).over(sliding_window) - expr
                for name, expr in measures.items()
            }
        )
        .filter(F.col("_block") == block_at(0))
        .select(*rows.columns, *measures)
    )


class _SortedSlices:
    """Rows sorted by the group and order columns, materialized as numbered range partitions (slices)."""

    def __init__(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ):
        self._most_slices = get_shuffle_partitions(rows.sparkSession)
        # Use the input partition ID as the last range key so that tied values can be split across slices.
        partitioned = rows.withColumn(
            "_input", F.spark_partition_id()
        ).repartitionByRange(*group_by, *order_by, "_input")
        # The lower 33 bits of this ID hold the row number within the partition.
        is_first = F.monotonically_increasing_id() % 2**33 == 0
        self._stored = materialize(
            partitioned.drop("_input")
            .sortWithinPartitions(*group_by, *order_by)
            .withColumns({_SLICE: F.spark_partition_id(), _IS_SLICE_START: is_first})
        )

    def scan(self) -> DataFrame:
        """Read the materialized rows with one partition per slice."""
        return self._stored.drop(_IS_SLICE_START).repartitionById(
            self._most_slices, _SLICE
        )

    def with_other_slices(
        self, rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Add each key's sums over preceding slices (``<name>_earlier``) and all other slices (``<name>_elsewhere``).

        ``rows`` must come from :meth:`scan`, and ``keys`` must be a prefix of the sort columns.
        """
        offsets = F.broadcast(self._in_other_slices(keys, measures))
        offset_cols = [
            f"{name}_{suffix}"
            for name in measures
            for suffix in ("earlier", "elsewhere")
        ]
        return join_null_safe(rows, offsets, [_SLICE, *keys], "left").fillna(
            0, offset_cols
        )

    def _in_other_slices(
        self, keys: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """For each key that starts a slice, compute per-slice sums over preceding slices and all other slices.

        Only a slice's first and last keys can qualify, so the result has at most two rows per slice.
        """
        boundary_keys = self._stored.filter(_IS_SLICE_START).select(*keys)
        subtotals = (
            join_null_safe(self._stored, F.broadcast(boundary_keys), keys, "left_semi")
            .groupBy(*keys, _SLICE)
            .agg(
                *[F.sum(expr).alias(f"{name}_here") for name, expr in measures.items()]
            )
        )
        key_window = Window.partitionBy(*keys)
        offset_cols = []
        for name in measures:
            subtotal = F.col(f"{name}_here")
            offset_cols += [
                (F.sum(subtotal).over(key_window.orderBy(_SLICE)) - subtotal).alias(
                    f"{name}_earlier"
                ),
                (F.sum(subtotal).over(key_window) - subtotal).alias(
                    f"{name}_elsewhere"
                ),
            ]
        return subtotals.select(*keys, _SLICE, *offset_cols)
