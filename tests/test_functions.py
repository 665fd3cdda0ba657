"""Tests for column expressions. The malformed values are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from cartilha.functions.json import parse_json_members
from cartilha.functions.numbers import clamp, finite, parse_decimal, percent
from cartilha.functions.times import parse_instant, utc_date
from cartilha.functions.years import previous_year_value
from cartilha.sources.scratch import create_local_df
from tests.support import assert_same_rows, rows


def assert_maps(spark, function, expected, data_type="string"):
    df = create_local_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert_same_rows(
        df.select("value", function(F.col("value")).alias("result")),
        list(expected.items()),
    )


def test_parse_decimal_accepts_decimal_strings(spark):
    expected = {
        "743": 743.0,
        " 742.5 ": 742.5,
        "+7.43e2": 743.0,
        "-1": -1.0,
        ".5": 0.5,
        "5.": 5.0,
        "007": 7.0,
    }
    assert_maps(spark, parse_decimal, expected)


def test_parse_decimal_is_stricter_than_cast(spark):
    invalid = [
        "NaN",
        "Infinity",
        "750d",
        "750f",
        "0x1p9",
        "750\n",
        "\t750",
        "743,5",
        "750 pts",
        "",
        ".",
        "1e",
        None,
    ]
    assert_maps(spark, parse_decimal, dict.fromkeys(invalid))


def test_finite_maps_nan_and_infinity_to_null(spark):
    assert_maps(
        spark,
        finite,
        {1e308: 1e308, math.nan: None, math.inf: None, -math.inf: None, None: None},
        "double",
    )


def test_clamp_preserves_null(spark):
    assert_maps(
        spark,
        lambda value: clamp(value, 0, 100),
        {-3.0: 0.0, 7.0: 7.0, 101.0: 100.0, None: None},
        "double",
    )


def test_equal_fractions_give_identical_percentages(spark):
    percentages = spark.range(1, 5000).select(percent(F.col("id"), 3 * F.col("id")))
    assert rows(percentages.distinct()) == [(100 / 3,)]


def test_percent_is_null_for_zero_denominator(spark):
    assert_maps(
        spark,
        lambda denominator: percent(F.lit(1), denominator),
        {0: None, 4: 25.0},
        "int",
    )


def test_parse_instant_assumes_utc_unless_offset_is_given(spark):
    noon = datetime(2026, 10, 1, 12)
    timestamps = [
        "2026-10-01T12:00:00Z",
        "2026-10-01T12:00:00",
        "2026-10-01T09:00:00-03:00",
        "2026-10-01T12:00",
    ]
    with_fraction = {"2026-10-01T12:00:00.25+00:00": noon.replace(microsecond=250_000)}
    assert_maps(spark, parse_instant, dict.fromkeys(timestamps, noon) | with_fraction)


def test_parse_instant_accepts_iso_basic_format_and_decimal_comma(spark):
    eleven = datetime(2026, 11, 23, 11)
    basic = dict.fromkeys(
        [
            "20261123T110000Z",
            "20261123T1100",
            "20261123T080000-0300",
            "20261123T1200+01",
        ],
        eleven,
    )
    with_comma = dict.fromkeys(
        ["2026-11-23T11:00:00,5Z", "20261123T110000,5"],
        eleven.replace(microsecond=500_000),
    )
    assert_maps(
        spark,
        parse_instant,
        basic | with_comma | {"20261323T110000Z": None, "20261123": None},
    )


def test_parse_instant_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "2026-10-01",
        "2026-10-01 12:00:00",
        "2026-02-30T12:00:00Z",
        "2026-10-01T25:00:00",
        "now",
        "2026",
        None,
    ]
    assert_maps(spark, parse_instant, dict.fromkeys(invalid))


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    expected = {
        "2026-10-01T23:59:59Z": date(2026, 10, 1),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_maps(spark, lambda text: utc_date(parse_instant(text)), expected)


def test_parse_json_members_preserves_order_and_type(spark):
    def format_members(text):
        return F.array_join(
            F.transform(
                parse_json_members(text),
                lambda m: F.concat_ws(":", m["name"], m["json_type"]),
            ),
            " ",
        )

    expected = {
        '{"a": "1", "b": 1, "c": null}': "a:string b:number c:null",
        '{"a": {"inner": 1}, "a": [], "q\\"": false}': 'a:object a:array q":boolean',
        '{"a": "{", "b": "true", "c": ""}': "a:string b:string c:string",
        "{}": "",
        '{"a": 1} {"b": 2}': None,
        '{"a": 1}, {"b": 2}': None,
        '[{"a": 1}]': None,
    }
    assert_maps(spark, format_members, expected)


def test_previous_year_value_is_null_after_missing_year(spark):
    df = create_local_df(
        spark,
        [("A", 2022), ("A", 2023), ("A", 2025), ("B", 2024)],
        "town string, ano int",
    )
    assert_same_rows(
        df.select("ano", previous_year_value("ano", "town").alias("before")),
        [(2022, None), (2023, 2022), (2024, None), (2025, None)],
    )
