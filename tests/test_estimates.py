"""Check approximate aggregates and iterative baselines against pure-Python reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random
from statistics import fmean, pstdev

import pytest

from takerflow.analytics import baselines
from takerflow.functions.clock import KST
from takerflow.plans import archive, collector, indicators
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    make_bar,
    group_by_exchange_table,
    utc_time,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)


@pytest.fixture(scope="module")
def tables():
    """Return the edge-case tables plus one market too large for the sketches to represent exactly."""
    tables = generate_edge_case_tables()
    rng = Random(2)
    for n in range(40_000):
        qty = round(rng.lognormvariate(0, 2), 1 if n % 2 else 6)
        tables["trades"].append(
            make_trade(n, utc_time(n / 10), "Buy", qty, symbol="LARGE")
        )
        polled_at = utc_time(seconds=rng.paretovariate(1) - 2)
        tables["polled_trades"].append(
            make_polled_trade(n, kst_time(), None, None, polled_at=polled_at)
        )
    return tables


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_trades_with_valid_qty(tables):
    trades_by_key = {
        (t["exchange_name"], t["symbol"], t["trade_id"]): t for t in tables["trades"]
    }
    return [row for row in trades_by_key.values() if 0 < (row["qty"] or 0) < math.inf]


def assert_quantiles(rows, groups, quantiles, scale):
    """Assert that each estimate occurs in its group and has a relative rank error of at most ``0.5 / scale``."""
    assert sorted(row[:-2] for row in rows) == sorted(
        (*k, q) for k in groups for q in quantiles
    )
    for *key, quantile, count, estimate in rows:
        values = sorted(groups[tuple(key)])
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank <= count * (quantile + 0.5) / scale
        assert upper_rank >= count * (quantile - 0.5) / scale


def test_size_quantiles(spark, tables, data_dir):
    sizes = group_by_key(
        ((row["exchange_name"], row["symbol"], row["side"]), row["qty"])
        for row in get_trades_with_valid_qty(tables)
        if row["side"] in ("Buy", "Sell")
    )
    estimates = collect_rows(archive.approx_trade_size_quantiles(spark, data_dir))
    assert_quantiles(estimates, sizes, (50, 90, 99), 100)


def test_arrival_delays(spark, tables, data_dir):
    def get_delay_seconds(row):
        return (row["polled_at"] - row["time_kst"].replace(tzinfo=KST)).total_seconds()

    delays = group_by_key(
        ((row["exch_id"],), get_delay_seconds(row)) for row in tables["polled_trades"]
    )
    estimates = collect_rows(collector.approx_arrival_delays(spark, data_dir))
    assert_quantiles(estimates, delays, (500, 950, 990, 999), 1000)


def test_distinct_trades(spark, tables, data_dir):
    deliveries = group_by_key(
        ((row["exchange_name"], period), (row["symbol"], row["trade_id"]))
        for row in tables["trades"]
        for period in (str(row["time_utc"].astimezone(KST).date()), "all")
    )
    assert sorted(collect_rows(archive.approx_distinct_trades(spark, data_dir))) == [
        (*key, len(rows), pytest.approx(len(set(rows)), rel=0.02, abs=1))
        for key, rows in sorted(deliveries.items())
    ]


def test_frequent_sizes(spark, tables, data_dir):
    sizes = group_by_key(
        (row["exchange_name"], row["qty"]) for row in get_trades_with_valid_qty(tables)
    )
    assert sorted(
        collect_rows(archive.approx_frequent_trade_sizes(spark, data_dir))
    ) == sorted(
        (exchange, qty, len(values), count)
        for exchange, values in sizes.items()
        for qty, count in Counter(values).items()
        if count * 100 >= len(values)
    )


def compute_exact_clipping(volumes):
    """Return the volumes left after 3-sigma clipping and the number of iterations that removed outliers."""
    remaining, n_iterations = list(map(Fraction, volumes)), 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return list(map(float, remaining)), n_iterations
        remaining, n_iterations = inliers, n_iterations + 1


@pytest.mark.parametrize("bins_per_doubling", [baselines.BINS_PER_DOUBLING, 8])
def test_clipped_baseline(spark, tmp_path, monkeypatch, bins_per_doubling):
    monkeypatch.setattr(baselines, "BINS_PER_DOUBLING", bins_per_doubling)
    rng = Random(4)
    volumes_by_symbol = {
        "SKEWED": [rng.lognormvariate(0, 0.7) for _ in range(1500)],
        "BOTH WAYS": [rng.gauss(0, 1) for _ in range(300)] + [-50, 70],
        "NARROW": [1e9 + rng.randrange(10) for _ in range(100)] + [1e9 + 500],
        "ONE AT A TIME": [1.0] * 30 + [4.0**n for n in range(1, 71)],
        "ON THE BOUND": [0.0] * 9 + [10.0],
        "CONSTANT": [0.1] * 30,
        "SINGLE": [5.0],
    }
    rows = [
        make_bar(minute, volume, rng.choice((None, math.nan, 0.0)), symbol=symbol)
        for symbol, volumes in volumes_by_symbol.items()
        for minute, volume in enumerate(volumes)
    ]
    superseded_bar = make_bar(0, 1e6, 1e6, loaded=-1, symbol="SINGLE")
    data_dir = write_tables(
        tmp_path, **group_by_exchange_table([*rows, *rows[:9], superseded_bar])
    )

    expected = []
    for symbol, volumes in sorted(volumes_by_symbol.items()):
        inliers, n_iterations = compute_exact_clipping(volumes)
        moments = (
            pytest.approx(moment(inliers), rel=1e-9) for moment in (fmean, pstdev)
        )
        expected.append(
            ("bybit", symbol, len(volumes), len(inliers), n_iterations, *moments)
        )
    assert (
        sorted(collect_rows(indicators.clipped_volume_baseline(spark, data_dir)))
        == expected
    )


def test_seasonal_factors(spark, tmp_path):
    rng = Random(6)
    market_specs = {
        "A": (1, range(0, 400, 3)),
        "B": (1000, range(300, 2000, 7)),
        "C": (5, range(-90, 0)),
    }
    bars = [
        (
            symbol,
            minute,
            0.0 if kst_time(minute).hour == 9 else scale * (rng.random() - 0.1),
        )
        for symbol, (scale, minutes) in market_specs.items()
        for minute in minutes
        if kst_time(minute).hour != 15
    ]
    rows = [
        make_bar(minute, volume, None, symbol=symbol) for symbol, minute, volume in bars
    ]
    data_dir = write_tables(
        tmp_path,
        **group_by_exchange_table([*rows, make_bar(900, 0, 0, symbol="STILL")]),
    )

    observations = [
        (symbol, kst_time(minute).hour, max(volume, 0))
        for symbol, minute, volume in bars
    ]
    totals = {
        s: sum(values)
        for s, values in group_by_key((s, v) for s, _, v in observations).items()
    }
    factors = dict.fromkeys(range(24), 1.0)
    for _ in range(20):
        exposure = group_by_key(
            (symbol, factors[hour]) for symbol, hour, _ in observations
        )
        levels = {symbol: totals[symbol] / sum(exposure[symbol]) for symbol in totals}
        ratios = group_by_key(
            (hour, volume / levels[symbol]) for symbol, hour, volume in observations
        )
        factors = {hour: fmean(values) for hour, values in ratios.items()}
    assert sorted(
        collect_rows(indicators.intraday_seasonal_factors(spark, data_dir))
    ) == [
        (hour, pytest.approx(factors[hour], rel=1e-9), len(ratios[hour]))
        for hour in sorted(ratios)
    ]


def test_day_partitioned_ema_matches_recurrence_over_long_history(spark, tmp_path):
    minutes = [*range(-3 * 1440, 0, 700), *range(20_000), *range(30_000, 40_000, 900)]
    volumes = [1e200 if minute < 0 else float(minute % 7) for minute in minutes]
    rows = [
        make_bar(minute, volume, None)
        for minute, volume in zip(minutes, volumes, strict=True)
    ]
    result_df = indicators.smoothed_taker_volume(
        spark, write_tables(tmp_path, **group_by_exchange_table(rows))
    )
    averages = [
        average
        for (average,) in collect_rows(result_df.orderBy("minute_kst"), "smoothed_buy")
    ]
    expected = accumulate(volumes, lambda ema, volume: (2 * volume + 19 * ema) / 21)
    assert averages == pytest.approx(list(expected), rel=1e-9)
