"""Window expressions for year-over-year comparisons."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def previous_year_value(value: Column | str, *key_cols: str) -> Column:
    """Return the value for the same key in ``ano - 1``, or null if missing. Rows must be unique per key and year."""
    window = Window.partitionBy(*key_cols).orderBy("ano")
    return F.when(
        F.lag("ano").over(window) == F.col("ano") - 1, F.lag(value).over(window)
    )
