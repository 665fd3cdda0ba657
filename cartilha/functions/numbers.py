"""Numeric parsing and percentage helpers that return null on invalid input instead of failing the job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional sign, digits with an optional decimal point, optional exponent, and optional surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite(number: Column | str) -> Column:
    """Cast the number to double, returning null if it is NaN or infinite.

    Spark sorts NaN above every number, so an unguarded NaN would pass the literacy cutoff and win every tiebreak.
    """
    value = _to_column(number).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal string as a double, returning null for any other input.

    A direct cast would also accept ``NaN``, ``Infinity``, ``750d`` and hexadecimal notation.
    """
    text = _to_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def cast_to_finite_doubles(df: DataFrame, *col_names: str) -> DataFrame:
    """Cast the given string or numeric columns to double. Invalid and non-finite values become null."""
    string_cols = [
        name for name in col_names if isinstance(df.schema[name].dataType, StringType)
    ]
    parsed_df = (
        df.withColumns({name: parse_decimal(name) for name in string_cols})
        if string_cols
        else df
    )
    return parsed_df.withColumns({name: finite(name) for name in col_names})


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Multiplying first leaves a single rounding step, so equal ratios of counts produce identical doubles.
    """
    return F.try_divide(100.0 * _to_column(numerator), _to_column(denominator))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp the number to the range ``[low, high]``, preserving nulls."""
    return (
        F.when(number < low, float(low))
        .when(number > high, float(high))
        .otherwise(number)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
