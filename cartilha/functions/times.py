"""UTC event-time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

# Local time and UTC offset patterns for an ISO-8601 date-time in extended format.
ISO_LOCAL_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Other ISO-8601 variants (basic format, decimal comma) and the rules that normalize them.
_ALTERNATE_LOCAL_TIME = (
    r"\d{8}T\d{4}(?:\d\d(?:[.,]\d++)?)?|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d,\d++"
)
_NORMALIZATION_RULES = {
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)": "$1-$2-$3T$4:$5:00",
    ",": ".",
    r"T[\d:.]++\z": "$0Z",
}

_AFTER_MINUTES = len("2000-01-01T00:00") + 1


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 date-time as a timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    normalized = text
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    has_seconds = F.substring(text, _AFTER_MINUTES, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _AFTER_MINUTES, 0)
    )
    return (
        F.when(text.rlike(rf"\A{ISO_LOCAL_TIME}{ISO_OFFSET}\z"), with_seconds)
        .when(text.rlike(rf"\A{ISO_LOCAL_TIME}\z"), F.concat(with_seconds, F.lit("Z")))
        .when(text.rlike(rf"\A(?:{_ALTERNATE_LOCAL_TIME}){ISO_OFFSET}?\z"), normalized)
        .try_cast("timestamp")
    )


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down. Negative for pre-epoch timestamps."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))
