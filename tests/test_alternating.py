import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.operators.alternating import Margin, fit_alternately
from cartilha.operators.joins import MAX_BROADCAST_BYTES
from tests.support import assert_same_rows

LINES, COLUMNS = 7000, 3

# Alternating least squares updates for the rank-1 model value = of_line * of_column.
ROW_MARGIN_SPEC = ("of_line", "line", "value * of_column", "of_column * of_column")
COLUMN_MARGIN_SPEC = ("of_column", "column", "value * of_line", "of_line * of_line")


def make_margin(name, group_key, numerator, denominator):
    return Margin(name, [group_key], F.expr(numerator), F.expr(denominator))


@pytest.mark.parametrize(
    ("passes", "fine_first", "limit"),
    [(1, True, MAX_BROADCAST_BYTES), (2, True, 0), (2, False, 0)],
)
def test_alternating_fit_matches_numpy_reference(
    spark, no_automatic_broadcast, passes, fine_first, limit
):
    cells_df = spark.range(LINES * COLUMNS).selectExpr(
        f"id div {COLUMNS} AS line",
        f"id % {COLUMNS} AS column",
        "1 + id * id % 11 AS value",
    )
    fitted_df = fit_alternately(
        cells_df,
        make_margin(*ROW_MARGIN_SPEC),
        make_margin(*COLUMN_MARGIN_SPEC),
        1.0,
        passes,
        fine_first,
        limit,
    )

    matrix = (1 + np.arange(LINES * COLUMNS) ** 2 % 11).reshape(LINES, COLUMNS)
    row_factors, column_factors = np.ones(LINES), np.ones(COLUMNS)
    for is_row_update in [fine_first, not fine_first] * passes:
        if is_row_update:
            row_factors = matrix @ column_factors / (column_factors @ column_factors)
        else:
            column_factors = row_factors @ matrix / (row_factors @ row_factors)
    expected = [
        (row, column, row_factors[row], column_factors[column])
        for row, column in np.ndindex(matrix.shape)
    ]
    assert_same_rows(
        fitted_df.select("line", "column", "of_line", "of_column"), expected
    )
