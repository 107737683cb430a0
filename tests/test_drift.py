"""Tests for schema drift in response fields and value types, using synthetic payloads."""

import json
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from takerflow.analytics.drift import compute_field_drift
from takerflow.functions.json_text import mask_values
from tests.rows import (
    collect_row_counts,
    create_input_df,
    utc_time,
    make_poll,
    collect_rows,
)

LEAP_DAY = date(2024, 2, 29)
FIRST = date(2024, 3, 1)
THIRD = date(2024, 3, 3)


def collect_field_counts(spark, polls):
    drift_df = compute_field_drift(create_input_df(spark, "payloads", polls))
    return collect_row_counts(
        drift_df, "field_name", "json_type", "record_count", "record_share"
    )


def test_field_is_reported_on_every_day_with_records_since_first_seen(spark):
    before_midnight = make_poll(
        1, "binance", '[{"a":1},{"a":2}]', polled_at=utc_time(seconds=-1)
    )
    polls = [
        before_midnight,
        before_midnight,
        make_poll(2, "binance", '[{"a":"1"},{},{"a":"1"},{"a":3}]'),
        make_poll(3, "binance", "[]", polled_at=utc_time(24 * 60)),
        make_poll(4, "binance", "[{}]", polled_at=utc_time(48 * 60)),
    ]
    assert sorted(
        collect_rows(
            compute_field_drift(create_input_df(spark, "payloads", polls)).drop(
                "exchange_name"
            )
        )
    ) == [
        (LEAP_DAY, "a", "number", 2, 1.0, LEAP_DAY),
        (FIRST, "a", "number", 1, 0.25, LEAP_DAY),
        (FIRST, "a", "string", 2, 0.5, FIRST),
        (THIRD, "a", "number", 0, 0.0, LEAP_DAY),
        (THIRD, "a", "string", 0, 0.0, FIRST),
    ]


def test_keys_are_unescaped_and_duplicate_keys_use_last_value(spark):
    record = r"""{"a": 1, "a" : "x\":1", "A": -1e999, "": null, "t": true, "s": "true",
        "k\"9": [1, {"b": 2}], "o": {"b": 1, "b": 2}, "n": "[", "e": ""}"""
    body = f'{{"result": [{record}, 5, null, "{{}}", [{{"c": 1}}]], "other": 1}}'
    field_types = {
        "A": "number",
        "": "null",
        "t": "boolean",
        'k"9': "array",
        "o": "object",
    }
    field_types |= dict.fromkeys("asne", "string")
    expected = Counter(
        (name, json_type, 1, 1.0) for name, json_type in field_types.items()
    )
    assert collect_field_counts(spark, [make_poll(1, "bybit", body)]) == expected


def test_ignores_malformed_payloads_and_unknown_exchanges(spark):
    bodies = [
        None,
        "",
        '[{"a":1}',
        '[{"a":1}] []',
        '[{"a":01}]',
        '{"result":[{"a":1}]}',
    ]
    polls = [make_poll(n, "bitmex", body) for n, body in enumerate(bodies)]
    polls += [make_poll(10, "bybit", '[{"a":1}]'), make_poll(11, "Bitmex", '[{"a":1}]')]
    assert collect_field_counts(spark, polls) == Counter()


def test_masking_values_does_not_change_json_validity(spark):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    tokens = [
        "",
        "0",
        "1",
        "-",
        ".",
        "e",
        "+",
        '"',
        "\\",
        "\n",
        "u",
        ",",
        ":",
        " ",
        "true",
    ]
    values = {a + b + c for a in tokens for b in tokens for c in tokens}
    rows = [
        (text,) for v in values for text in (f"[{v}]", f'["{v}",1]', f'{{"{v}":1{v}}}')
    ]
    masked_df = spark.createDataFrame(rows, "text string").select(
        "text", mask_values(F.col("text"))
    )
    assert [
        text
        for text, masked in collect_rows(masked_df)
        if is_valid_json(text) != is_valid_json(masked)
    ] == []
