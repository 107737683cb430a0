"""Tests for decoding exchange API responses. The malformed payloads are synthetic."""

import json
import re

import pytest
from pyspark.sql import functions as F

from takerflow.exchanges import EXCHANGE_NAMES
from takerflow.functions.json_text import UP_TO_DELIMITER_PATTERN, split_top_level
from takerflow.operators.decode import (
    filter_accepted_trades,
    decode_records,
    get_rejected_records,
    with_page_size,
    with_original_text,
)
from tests.rows import (
    make_payload_record,
    create_input_df,
    utc_time,
    make_payload,
    make_poll,
    response,
    collect_rows,
    make_trade,
    kst_time,
)

SELL_TRADE = make_trade(7, utc_time(seconds=5.9), "Sell", 1.5, price=100.25)


@pytest.fixture(params=[False, True], ids=["at_once", "element_by_element"])
def decode(spark, request):
    """Return a function that decodes (exchange, body) pairs as polls numbered from 0."""

    def decode_payloads(*payloads):
        polls = [
            make_poll(poll_id, *payload) for poll_id, payload in enumerate(payloads)
        ]
        return decode_records(
            create_input_df(spark, "payloads", polls), whole_elements=request.param
        )

    return decode_payloads


def test_all_exchange_formats_decode_to_same_trade(decode):
    trades_df = filter_accepted_trades(
        decode(*((name, make_payload(name, [SELL_TRADE])) for name in EXCHANGE_NAMES))
    )
    columns = ("exch_id", "trade_id", "time_utc", "time_kst", "side", "price", "qty")
    assert collect_rows(trades_df, *columns) == [
        (exch_id, 7, utc_time(seconds=5), kst_time(seconds=5), "Sell", 100.25, 1.5)
        for exch_id in ("01", "02", "03")
    ]


def test_payload_is_rejected_with_first_matching_reason(decode):
    reasons = {
        ("Binance", None): "unknown_exchange",
        ("bitmex", None): "no_body",
        ("bitmex", ""): "no_body",
        ("bitmex", " "): "not_json",
        ("bitmex", "<html>"): "not_json",
        ("bitmex", "[] trailing"): "not_json",
        ("bitmex", "[],[]"): "not_json",
        ("bitmex", "[]]"): "not_json",
        ("bitmex", "[{'size':1}]"): "not_json",
        ("bitmex", '[]],"closed":true}'): "not_json",
        ("bitmex", '[{"size":Infinity}]'): "not_json",
        ("bitmex", "-INF"): "not_json",
        ("bitmex", '"\\"Infinity"'): "no_trade_array",
        ("bitmex", "null"): "no_trade_array",
        ("bitmex", '"[]"'): "no_trade_array",
        (
            "bitmex",
            json.dumps(make_payload_record("bitmex", SELL_TRADE)),
        ): "no_trade_array",
        ("binance", '{"code":-1}'): "no_trade_array",
        ("bybit", "[]"): "no_trade_array",
        ("bybit", '{"result":null}'): "no_trade_array",
        ("bybit", '{"result":{}}'): "no_trade_array",
    }
    rejected_rows = collect_rows(
        decode(*reasons), "record_no", "exchange_name", "raw_text", "reason"
    )
    assert rejected_rows == [
        (0, *payload, reason) for payload, reason in reasons.items()
    ]


def test_truncated_payload_is_rejected_as_invalid_json(decode):
    pages = {
        name: make_payload(name, [SELL_TRADE, SELL_TRADE]) for name in EXCHANGE_NAMES
    }
    truncated = [
        (name, body[:end])
        for name, body in pages.items()
        for end in range(1, len(body))
    ]
    assert collect_rows(decode(*truncated), "reason") == [("not_json",)] * len(
        truncated
    )


def test_empty_pages_produce_no_rows(decode):
    assert decode(
        ("binance", "[]"), ("bitmex", " [\n] "), ("bybit", '{"result":[]}')
    ).isEmpty()


def test_malformed_element_does_not_affect_other_records(decode):
    valid_record = make_payload_record("bybit", SELL_TRADE)
    elements = [
        7,
        None,
        valid_record | {"time": "soon", "qty": "n/a"},
        valid_record | {"qty": "1,250"},
        valid_record,
    ]
    records_df = decode(("bybit", response("bybit", elements)))
    reasons = ["bad_time", "bad_time", "bad_time", "bad_quantity", None]
    assert collect_rows(records_df, "record_no", "reason") == list(
        enumerate(reasons, 1)
    )
    rejected_rows = sorted(
        collect_rows(get_rejected_records(records_df), "record_no", "raw_text")
    )
    assert [json.loads(text) for _, text in rejected_rows] == elements[:-1]


def test_trade_with_missing_values_is_accepted(decode):
    minimal_record = {"timestamp": "2024-02-29T15:00:00Z"}
    dirty_record = minimal_record | {
        "id": "x",
        "side": "buy",
        "price": "?",
        "size": "NaN",
    }
    trades_df = filter_accepted_trades(
        decode(("bitmex", response("bitmex", [minimal_record, dirty_record], indent=2)))
    )
    assert (
        collect_rows(trades_df, "trade_id", "side", "price", "qty") == [(None,) * 4] * 2
    )


def test_quantity_text_is_preserved_with_or_without_quotes(decode):
    qty_literals = ["0.50", '"0.50"', "0.5", "5e-1", "12345678.0"]
    records_df = decode(
        *(("binance", f'[{{"time":0,"qty" : {qty}}}]') for qty in qty_literals)
    )
    assert collect_rows(records_df, "qty_text") == [
        (qty.strip('"'),) for qty in qty_literals
    ]


def test_whole_elements_mode_preserves_unknown_fields(spark):
    record = {"time": "soon", "venue_note": "halted"}
    payloads_df = create_input_df(
        spark, "payloads", [make_poll(1, "binance", response("binance", [record]))]
    )
    [(all_fields_json,)] = collect_rows(
        decode_records(payloads_df, whole_elements=True), "raw_text"
    )
    [(known_fields_json,)] = collect_rows(decode_records(payloads_df), "raw_text")
    assert (json.loads(all_fields_json), json.loads(known_fields_json)) == (
        record,
        {"time": "soon"},
    )


def test_restores_original_text_of_rejected_elements(spark):
    raw_elements = [
        '{"time":"soon","qty":0.50,"price":1.10,"x":1e2}',
        '{ "time" : [1, {"a": "],\\"é"}],\n"q\\u0074y": 1 }',
        '"text, with a comma"',
        "null",
        "[]",
    ]
    array = f"[ {json.dumps(make_payload_record('bybit', SELL_TRADE))},{' ,\n'.join(raw_elements)}\t]"
    body = f'{{"ext": {{"result": [7]}}, "result" : {array}, "time_now": 1.50}}'
    payloads_df = create_input_df(
        spark,
        "payloads",
        [make_poll(1, "bybit", body)] * 2 + [make_poll(2, "bybit", " [")],
    )
    rejected_df = with_original_text(
        get_rejected_records(decode_records(payloads_df)), payloads_df
    )
    assert sorted(collect_rows(rejected_df, "record_no", "raw_text")) == [
        (0, " ["),
        *enumerate(raw_elements, 2),
    ]


@pytest.mark.parametrize("exchange", EXCHANGE_NAMES)
def test_delimiter_pattern_matches_once_per_element_or_member(exchange):
    body = make_payload(exchange, [SELL_TRADE] * 1000)
    assert len(re.findall(UP_TO_DELIMITER_PATTERN, body)) == 1 + len(json.loads(body))


def test_split_top_level_preserves_nested_elements(spark):
    nested = [
        '{"a": [' * depth + '"],", 1.50' + "]}" * depth for depth in (1, 2, 3, 40)
    ]
    arrays = [[], ["[]", "{}"], nested, *(["1", text, '"["'] for text in nested)]
    bodies_df = spark.createDataFrame(
        [(f" [ {' , '.join(elements)}\n] ",) for elements in arrays], ["body"]
    )
    assert [
        elements
        for (elements,) in bodies_df.select(split_top_level(F.col("body"))).collect()
    ] == arrays


def test_page_size_includes_invalid_elements(spark):
    polls = [
        make_poll(1, "bitmex", body) for body in ("[1,{},null]", "[]", "[1,", "{}")
    ]
    sizes_df = with_page_size(create_input_df(spark, "payloads", polls))
    assert collect_rows(sizes_df, "page_size") == [(3,), (0,), (None,), (None,)]
