"""Tests for single requests and JSON responses, using hand-computed examples."""

import json
import math

import pytest

from takerflow.exchanges import ALL_EXCHANGES, EXCHANGE_NAMES
from takerflow.schemas import STORED_COLUMNS
from takerflow.serving import responses
from takerflow.serving.newest import (
    answer_request,
    answer_requests,
    newest_bars_of_archive,
)
from takerflow.serving.totals import compute_range_totals
from takerflow.serving.trade_pages import answer_page_query
from tests.rows import (
    MIDNIGHT_S,
    make_bar,
    create_input_df,
    utc_time,
    collect_rows,
    create_stored_bars_df,
    make_trade,
    kst_time,
)


@pytest.fixture(scope="module")
def stored(spark):
    """Return two hours of bars for each exchange, starting at midnight."""
    rows = [
        make_bar(n, n, 1, exchange_name=name)
        for name in EXCHANGE_NAMES
        for n in range(120)
    ]
    return create_stored_bars_df(spark, rows)


def make_request(request_id, exchange, from_s=0, to_s=2 * MIDNIGHT_S, **overrides):
    params = {
        "exchange_name": exchange,
        "symbol": "BTCUSD",
        "from_s": from_s,
        "to_s": to_s,
    }
    return {"request_id": request_id, "requested_at": utc_time()} | params | overrides


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [(0, 120, [2, 1, 0]), (1, 119, [1]), (1, 59, []), (120, 0, [])],
)
def test_range_filters_on_minute_start_with_inclusive_bounds(
    stored, start, end, minutes
):
    result_df = answer_request(
        stored, "binance", "BTCUSD", MIDNIGHT_S + start, MIDNIGHT_S + end
    )
    assert collect_rows(result_df, "exchange_name", "minute_kst") == [
        ("binance", kst_time(n)) for n in minutes
    ]


@pytest.mark.parametrize(
    ("limit", "count"), [(None, 10), (9, 10), (100, 100), (101, 10)]
)
def test_limit_applies_across_exchanges_and_defaults_when_out_of_range(
    stored, limit, count
):
    assert (
        answer_request(stored, ALL_EXCHANGES, None, 0, 2 * MIDNIGHT_S, limit).count()
        == count
    )


def test_legacy_range_scope_filters_only_bybit(stored):
    result_df = answer_request(
        stored,
        ALL_EXCHANGES,
        "BTCUSD",
        MIDNIGHT_S,
        MIDNIGHT_S + 120,
        range_scope="bybit_only",
    )
    expected = [
        (name, kst_time(n))
        for n in range(119, 114, -1)
        for name in ("binance", "bitmex")
    ]
    assert collect_rows(result_df, "exchange_name", "minute_kst") == expected


def test_unknown_exchanges_and_scopes_are_rejected(stored):
    with pytest.raises(ValueError, match="unknown exchange"):
        answer_request(stored, "Binance", "BTCUSD", 0, 1)
    with pytest.raises(ValueError, match="unknown range scope"):
        answer_request(stored, ALL_EXCHANGES, "BTCUSD", 0, 1, range_scope="some")


def test_duplicates_are_kept_for_single_exchange_but_removed_for_all_exchanges(spark):
    bars_df = create_stored_bars_df(
        spark, [make_bar(0, 1, 1), make_bar(0, 1, 1), make_bar(0, 2, 2, loaded=5)]
    )

    def get_buy_volumes(exchange, **options):
        result_df = answer_request(
            bars_df, exchange, "BTCUSD", 0, MIDNIGHT_S, **options
        )
        return [buy for (buy,) in collect_rows(result_df, "taker_buy_volume")]

    assert get_buy_volumes("bybit") == [2, 1, 1]
    assert get_buy_volumes(ALL_EXCHANGES) == [2, 1]
    assert get_buy_volumes("bybit", latest=True) == [2]


@pytest.mark.parametrize("exchange", ["bitmex", ALL_EXCHANGES])
def test_batch_request_matches_single_request(spark, stored, exchange):
    end = MIDNIGHT_S + 3000
    requests_df = create_input_df(
        spark, "api_requests", [make_request(1, exchange, to_s=end, row_limit=20)]
    )
    batch_df = answer_requests(requests_df, stored).orderBy("row_no")
    single_df = answer_request(stored, exchange, "BTCUSD", 0, end, 20)
    assert collect_rows(batch_df, *STORED_COLUMNS) == collect_rows(single_df)


def test_range_totals_support_full_int64_range(spark, stored):
    requests_df = create_input_df(
        spark, "api_requests", [make_request(1, "bybit", -(2**63), 2**63 - 1)]
    )
    assert collect_rows(compute_range_totals(requests_df, stored)) == [
        (1, "bybit", 120, sum(range(120)), 120)
    ]


def test_responses_are_written_as_json_without_double_encoding(spark, tmp_path):
    bars_df = create_stored_bars_df(
        spark,
        [make_bar(0, 12345678, math.nan, loaded=1.001), make_bar(1, None, math.inf)],
    )
    requests = [
        make_request(1, "bybit"),
        make_request(2, "binance"),
        make_request(3, "Bybit"),
    ]
    requests_df = create_input_df(spark, "api_requests", requests)
    encoded_df = responses.encode_responses(
        requests_df, answer_requests(requests_df, bars_df)
    )
    responses.write_responses(encoded_df, str(tmp_path / "out"))
    lines = [
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_text().splitlines()
    ]
    assert {
        line["request_id"]: line["response"] for line in map(json.loads, lines)
    } == {
        1: [
            [
                "bybit",
                "2024-03-01 00:01:00.000000",
                None,
                None,
                "2024-03-01 00:00:00.000000",
            ],
            [
                "bybit",
                "2024-03-01 00:00:00.000000",
                12345678,
                None,
                "2024-03-01 00:01:00.060000",
            ],
        ],
        2: [],
        3: "Nothing to Return",
    }


def test_trades_outside_requested_range_determine_gap_fill_bounds(spark):
    boundary_trades = [
        (minute, side) for minute in (-500, 500) for side in ("Buy", "Sell")
    ]
    rows = [
        make_trade(n, utc_time(minute), side, 1)
        for n, (minute, side) in enumerate(boundary_trades)
    ]
    result_df = newest_bars_of_archive(
        create_input_df(spark, "trades", rows), 0, MIDNIGHT_S, limit=101
    )
    assert sorted(
        collect_rows(result_df, "row_no", "minute_kst", "taker_buy_volume")
    ) == [(n + 1, kst_time(-n), 0) for n in range(10)]


def test_page_query_applies_filters_offset_and_projection(spark):
    rows = [
        make_trade(n, utc_time(n), "Buy" if n % 2 else "Sell", n) for n in range(12)
    ]
    page_df = answer_page_query(
        create_input_df(spark, "trades", rows * 2),
        "bybit",
        side="Buy",
        start_time=utc_time(3),
        end_time=utc_time(9),
        newest_first=True,
        start_row=1,
        fields=["qty"],
    )
    assert collect_rows(page_df) == [
        ("bybit", "BTCUSD", n, utc_time(n), n) for n in (7, 5, 3)
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_page_is_full_with_only_one_trade_per_minute(spark, newest_first):
    rows = [make_trade(n, utc_time(n), "Buy", 1) for n in range(600)]
    archive_df = create_input_df(spark, "trades", rows * 2)
    page_df = answer_page_query(
        archive_df, "bybit", newest_first=newest_first, start_row=7, limit=500
    )
    ids = sorted(range(600), reverse=newest_first)
    assert collect_rows(page_df, "trade_id") == [(n,) for n in ids[7:507]]
