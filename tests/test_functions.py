"""Tests for the timestamp, numeric, trade side and limit column expressions."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from takerflow.functions import clock, numbers, sides
from takerflow.functions.limits import BAR_LIMIT, PAGE_LIMIT
from tests.rows import MIDNIGHT_S, utc_time, collect_rows, kst_time


def assert_maps(spark, column_fn, sql_type, expected):
    """Assert that ``column_fn`` maps each ``expected`` key, typed as ``sql_type``, to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {sql_type}"
    )
    results = [
        result for (result,) in collect_rows(input_df.select(column_fn("value")))
    ]
    assert dict(zip(expected, results, strict=True)) == expected


def test_parse_epoch_millis_floors_to_seconds(spark):
    valid = {
        f"{MIDNIGHT_S}000": utc_time(),
        f"{MIDNIGHT_S}999": utc_time(),
        "-1": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = dict.fromkeys([None, "", "soon", "1.5", "1e12", "9" * 18, "9" * 30])
    assert_maps(spark, clock.parse_epoch_millis, "string", valid | invalid)


def test_iso_timestamps_require_z_suffix_and_at_most_six_fractional_digits(spark):
    valid = {
        f"2024-02-29T15:00:00{suffix}": utc_time()
        for suffix in ("Z", ".1Z", ".999999Z")
    }
    bad_suffixes = (
        f"2024-02-29T15:00:00{suffix}"
        for suffix in ("", "+09:00", ".1234567Z", ".Z", "Z\n")
    )
    invalid = (
        "2023-02-29T15:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29 15:00:00Z",
        None,
    )
    expected = valid | dict.fromkeys([*bad_suffixes, *invalid])
    assert_maps(spark, clock.parse_iso_instant, "string", expected)


def test_kst_conversion_ignores_dst_in_session_time_zone(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    instant = datetime(2024, 3, 9, 17, 30, 0, 7, UTC)
    assert_maps(
        spark, clock.to_kst, "timestamp", {instant: new_york_dst_gap_time, None: None}
    )
    assert_maps(
        spark, clock.from_kst, "timestamp_ntz", {new_york_dst_gap_time: instant}
    )
    expected_text = {new_york_dst_gap_time: "2024-03-10 02:30:00.000007"}
    assert_maps(spark, clock.format_micros, "timestamp_ntz", expected_text)


def test_day_changes_at_kst_midnight(spark):
    days = {utc_time(seconds=-1e-6): date(2024, 2, 29), utc_time(): date(2024, 3, 1)}
    assert_maps(spark, clock.kst_day, "timestamp", days)


def test_out_of_range_epoch_seconds_are_clamped(spark):
    def get_kst_year(value):
        return F.year(clock.to_kst(clock.from_epoch_seconds(value)))

    assert_maps(
        spark,
        get_kst_year,
        "bigint",
        {-(2**63): 1, 0: 1970, 2**63 - 1: 9999, None: None},
    )


def test_parse_minute_accepts_only_valid_whole_minutes(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-03-01 00:00:30",
        "2024-3-1 00:00:00",
        "",
        None,
    ]
    expected = {"2024-03-01 00:00:00": kst_time()} | dict.fromkeys(invalid)
    assert_maps(spark, clock.parse_minute, "string", expected)


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {"1": 1.0, " 2.50 ": 2.5, "-.5": -0.5, "+3.": 3.0, "1E-2": 0.01}
    missing = dict.fromkeys([None, "NaN", " NaN "])
    malformed = [
        "",
        " ",
        ".",
        "e",
        "1e",
        "1 2",
        "--1",
        "n/a",
        "1,250",
        "1d",
        "0x1p3",
        "inf",
        "nan",
    ]
    assert_maps(
        spark,
        numbers.parse_number,
        "string",
        valid | missing | dict.fromkeys(malformed),
    )
    expected_flags = dict.fromkeys(valid | missing, False) | dict.fromkeys(
        malformed, True
    )
    assert_maps(spark, numbers.is_malformed_number, "string", expected_flags)


def test_is_positive_finite_rejects_nan_and_infinity(spark):
    expected = {1.0: True, 0.0: False, math.nan: False, math.inf: False}
    assert_maps(spark, numbers.is_positive_finite, "double", expected)


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    expected = {value: value // 60 for value in (-61, -60, -1, 0, 59, 2**62 + 59)}
    assert_maps(
        spark, lambda name: numbers.floor_div(F.col(name), 60), "bigint", expected
    )


def test_buyer_maker_flag_maps_to_taker_sell(spark):
    assert_maps(
        spark, sides.side_from_flag, "boolean", {True: "Sell", False: "Buy", None: None}
    )


def test_side_labels_must_match_exactly(spark):
    expected = {"Buy": "Buy", "Sell": "Sell"} | dict.fromkeys(
        ["buy", "SELL", "Buy ", "", None]
    )
    assert_maps(spark, sides.side_from_label, "string", expected)


def test_out_of_range_limit_falls_back_to_default(spark):
    expected = {None: 10, 9: 10, 10: 10, 100: 100, 101: 10}
    assert_maps(spark, BAR_LIMIT.granted, "int", expected)
    assert {requested: BAR_LIMIT.grant(requested) for requested in expected} == expected
    assert [PAGE_LIMIT.grant(requested) for requested in (499, 500, 1001)] == [
        1000,
        500,
        1000,
    ]
