"""Boundary condition tests for reports, with hand-computed expected values."""

import math
from datetime import date
from itertools import accumulate

import pytest

from takerflow.plans import archive, collector, indicators, serving
from takerflow.schemas import BUY_VOLUME, VOLUMES
from tests.rows import (
    MIDNIGHT_S,
    make_bar,
    group_by_exchange_table,
    utc_time,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)


@pytest.fixture
def report(narrow, tmp_path):
    def run_report(plan, *columns, **tables):
        return sorted(
            collect_rows(plan(narrow, write_tables(tmp_path, **tables)), *columns)
        )

    return run_report


def test_as_of_query_includes_loads_at_request_time_but_not_after(report):
    base_request = {
        "exchange_name": "all_exchange",
        "symbol": "BTCUSD",
        "from_s": MIDNIGHT_S,
    }
    requests = [
        base_request
        | {"request_id": 1, "requested_at": utc_time(5), "to_s": MIDNIGHT_S + 59},
        base_request
        | {
            "request_id": 2,
            "requested_at": utc_time(5, -1e-6),
            "to_s": MIDNIGHT_S + 60,
        },
    ]
    stored_bars = [
        make_bar(-1, 9, 9),
        make_bar(0, 1, 1),
        make_bar(0, 2, 2, loaded=5),
        make_bar(0, None, 9, loaded=5),
    ]
    stored_bars += [
        make_bar(0, 9, 9, loaded=5.001),
        make_bar(0, 3, 3, exchange_name="bitmex"),
        make_bar(1, 4, 4),
    ]
    columns = ("request_id", "row_no", BUY_VOLUME)
    tables = {"api_requests": requests, **group_by_exchange_table(stored_bars)}
    actual = report(serving.serve_latest_as_of_request, *columns, **tables)
    assert actual == [(1, 1, 3), (1, 2, 2), (2, 1, 4), (2, 2, 3), (2, 3, 1)]


def test_outage_requires_three_minute_gap_with_ten_trades_strictly_inside(report):
    gap_bounds = [utc_time(-1), utc_time(2), utc_time(5, -0.001), utc_time(9)]
    bitmex_times = (
        [utc_time(0)] * 10 + [utc_time(3)] * 10 + [utc_time(6)] * 9 + gap_bounds
    )
    trades = [make_trade(n, time, None, None) for n, time in enumerate(gap_bounds)]
    trades += [
        make_trade(n, time, "Buy", 1, exchange_name="bitmex")
        for n, time in enumerate(bitmex_times)
    ]
    actual = report(archive.exchange_outages, trades=trades * 2)
    assert actual == [("bybit", "BTCUSD", utc_time(-1), utc_time(2), 10)]


def test_reference_price_expires_after_sixty_seconds_and_ties_use_highest_id(report):
    reference_trades = [
        make_trade(n, utc_time(-1), None, 1, exchange_name="binance", price=25 * n)
        for n in (1, 2)
    ]
    times = [utc_time(-1, -0.001), utc_time(-1), utc_time(0), utc_time(0, 0.001)]
    trades = reference_trades + [
        make_trade(n, time, "Buy", 1) for n, time in enumerate(times)
    ]
    columns = ("hour_kst", "trade_count", "matched_trades", "mean_price_ratio")
    actual = report(archive.cross_exchange_premium, *columns, trades=trades)
    assert actual == [(kst_time(-60), 2, 1, 2.0), (kst_time(0), 2, 1, 2.0)]


def test_volume_buckets_split_at_one_fiftieth_of_daily_volume_and_reset_at_midnight(
    report,
):
    trades = [
        make_trade(n, utc_time(-1), "Buy", qty)
        for n, qty in enumerate([1, 1, 96, 1, 1])
    ]
    trades += [
        make_trade(9, utc_time(0), "Sell", 5),
        make_trade(10, utc_time(0), "Buy", math.inf),
    ]
    columns = ("day_kst", "bucket_no", "trade_count", *VOLUMES)
    assert report(archive.equal_volume_bars, *columns, trades=trades) == [
        (date(2024, 2, 29), 1, 2, 2, 0),
        (date(2024, 2, 29), 2, 1, 96, 0),
        (date(2024, 2, 29), 50, 2, 2, 0),
        (date(2024, 3, 1), 1, 1, 0, 5),
    ]


@pytest.mark.parametrize(
    ("n_trades", "expected"), [(100, (99, 1, 100)), (99, (99, 0, 0))]
)
def test_large_trade_detection_requires_one_hundred_trades(report, n_trades, expected):
    trades = [make_trade(n, utc_time(), "Buy", n + 1) for n in range(n_trades)] * 2
    columns = ("threshold_qty", "large_trades", "large_buy")
    assert report(archive.large_trade_volume, *columns, trades=trades) == [expected]


def test_rank_ties_break_by_symbol_and_previous_rank_can_exceed_ten(report):
    trades = [
        make_trade(1, utc_time(0, -0.001), "Buy", 5, symbol=symbol)
        for symbol in "ABCDEFGHIJK"
    ]
    trades += [
        make_trade(minute, utc_time(minute), "Sell", 1, symbol="K")
        for minute in (0, 120)
    ]
    columns = ("hour_kst", "rank_no", "symbol", "previous_rank_no")
    assert report(archive.top_symbols_hourly, *columns, trades=trades) == [
        *(
            (kst_time(-60), rank, symbol, None)
            for rank, symbol in enumerate("ABCDEFGHIJ", 1)
        ),
        (kst_time(0), 1, "K", 11),
        (kst_time(120), 1, "K", None),
    ]


def test_spike_requires_over_five_times_baseline_and_fifteen_bars_in_last_hour(report):
    def make_market_bars(symbol, first_minute, volume):
        baseline = [make_bar(first_minute + n, 1, 1, symbol=symbol) for n in range(15)]
        return [*baseline, make_bar(0, volume, None, symbol=symbol)]

    stored_bars = (
        make_market_bars("ABOVE", -60, 10.25)
        + make_market_bars("EQUAL", -60, 10)
        + make_market_bars("TOO_OLD", -61, 99)
    )
    actual = report(indicators.volume_spikes, **group_by_exchange_table(stored_bars))
    assert actual == [("bybit", "ABOVE", kst_time(0), 10.25, 15, 2.0)]


def test_five_bar_streak_spans_midnight_but_breaks_on_tie_or_gap(report):
    stored_bars = [
        make_bar(n, 2, 1) for n in (*range(-2, 3), *range(4, 8), *range(9, 13))
    ] + [make_bar(3, 1, 1)]
    actual = report(indicators.buy_sell_streaks, **group_by_exchange_table(stored_bars))
    assert actual == [("bybit", "BTCUSD", kst_time(-2), kst_time(2), "Buy", 5, 10, 5)]


def test_missing_overlap_is_flagged_only_after_first_poll_when_all_trades_are_new(
    report,
):
    pages = {
        2: [(1, "1"), (1, "1"), (None, "1")],
        3: [(None, "1")],
        7: [(None, "1.0"), (2, "n/a")],
    }
    rows = [
        make_polled_trade(n, kst_time(), "Buy", qty, poll_no=poll_no)
        for poll_no in pages
        for n, qty in pages[poll_no]
    ]
    assert report(collector.poll_progress, polled_trades=rows) == [
        (1, 2, 3, 2, 2, False),
        (1, 3, 1, 0, 2, False),
        (1, 7, 2, 2, 4, True),
    ]


def test_edge_trimming_at_minute_boundaries(report):
    trades_by_run = {
        1: {-1: "Buy", 0: "Buy", 59: "Sell", 60: "Sell"},
        2: {-1: "Buy", 0: "Sell"},
    }
    rows = [
        make_polled_trade(second, kst_time(0, second), side, "1", run_id=run_id)
        for run_id, side_by_second in trades_by_run.items()
        for second, side in side_by_second.items()
    ]
    columns = ("run_id", "minute_kst", "reason")
    assert report(collector.trimmed_edge_minutes, *columns, polled_trades=rows) == [
        (1, kst_time(-1), "leading"),
        (1, kst_time(1), "trailing"),
        (2, kst_time(-1), "no_bars"),
        (2, kst_time(0), "no_bars"),
    ]


def test_position_alignment_errors_occur_only_when_sides_start_in_different_minutes(
    report,
):
    trades = [(-1, "Buy", "1"), (300, "Buy", "1"), (0, "Sell", "2"), (120, "Sell", "4")]
    rows = [
        make_polled_trade(second, kst_time(0, second), side, qty)
        for second, side, qty in trades
    ]
    rows += [
        make_polled_trade(1, kst_time(), "Buy", "1", run_id=2),
        make_polled_trade(2, kst_time(0, 59), "Sell", "1", run_id=2),
    ]
    columns = (
        "minute_kst",
        "paired_minute_kst",
        "paired_sell_volume",
        "true_sell_volume",
    )
    assert report(
        collector.position_alignment_errors, *columns, polled_trades=rows
    ) == [
        (kst_time(-1), kst_time(0), 2, None),
        (kst_time(0), kst_time(1), 0, 2),
        (kst_time(1), kst_time(2), 4, 0),
    ]


def test_ema_matches_recurrence_long_after_infinite_volume(report):
    stored_bars = [make_bar(n, math.inf if n == 7 else 1, n % 5) for n in range(20_000)]
    columns = ("minute_kst", "smoothed_buy", "smoothed_sell")
    _, *actual = zip(
        *report(
            indicators.smoothed_taker_volume,
            *columns,
            **group_by_exchange_table(stored_bars),
        )
    )
    for averages, column in zip(actual, VOLUMES):
        expected = accumulate(
            (row[column] for row in stored_bars),
            lambda ema, volume: (19 * ema + 2 * volume) / 21,
        )
        assert averages == pytest.approx(tuple(expected))
