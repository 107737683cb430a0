"""Tests for aggregating trades into bars, with hand-computed expected values."""

import math

from takerflow.operators import bars
from takerflow.operators.trades import dedup_polled
from takerflow.schemas import MARKET_KEY, POLLED_RUN_KEY, VOLUMES
from tests.rows import (
    collect_row_counts,
    create_input_df,
    utc_time,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
)


def compute_bars(spark, trades, align=bars.align_by_time):
    """Return sorted bars for trades given as (minute, side, quantity) tuples."""
    rows = [
        make_trade(n, utc_time(minute), side, qty)
        for n, (minute, side, qty) in enumerate(trades)
    ]
    totals_df = bars.aggregate_archive_by_minute(create_input_df(spark, "trades", rows))
    return sorted(collect_rows(align(totals_df, MARKET_KEY), "minute_kst", *VOLUMES))


def test_zero_fills_inner_gaps_and_trims_one_sided_edges(spark):
    trades = [
        (-2, "Buy", 1),
        (-1, "Sell", 4),
        (-1, "Buy", 3),
        (1, "Buy", 16),
        (2, "Sell", 32),
    ]
    assert compute_bars(spark, trades) == [
        (kst_time(-1), 3, 4),
        (kst_time(0), 0, 0),
        (kst_time(1), 16, 0),
    ]


def test_one_sided_trades_produce_no_bars(spark):
    assert (
        compute_bars(
            spark, [(0, "Buy", 1), (1, "Buy", 1), (0, "sell", 1), (1, None, 1)]
        )
        == []
    )


def test_non_overlapping_sides_align_only_by_position(spark):
    trades = [(0, "Buy", 1), (5, "Sell", 2)]
    assert compute_bars(spark, trades) == []
    assert compute_bars(spark, trades, bars.align_by_position) == [(kst_time(0), 1, 2)]


def test_trade_with_missing_quantity_still_produces_bar(spark):
    trades = [
        (0, "Buy", None),
        (1, "Buy", math.nan),
        (1, "Buy", 2),
        (0, "Sell", 1),
        (1, "Sell", 1),
    ]
    assert compute_bars(spark, trades) == [(kst_time(0), 0, 1), (kst_time(1), 2, 1)]


def test_large_minute_grid_is_spread_across_partitions(spark):
    spans_df = spark.createDataFrame(
        [("a", -50_000, 49_999)], "key string, first long, last long"
    )
    grid_df = bars.build_minute_grid(spans_df, ["key"])
    partition_sizes = collect_row_counts(grid_df.selectExpr("spark_partition_id()"))
    assert grid_df.distinct().count() == partition_sizes.total() == 100_000
    assert max(partition_sizes.values()) < 30_000


def test_deduplicates_by_id_or_by_content_when_id_is_null(spark):
    rows = [
        make_polled_trade(1, kst_time(), "Buy", "9", polled_at=utc_time(2)),
        make_polled_trade(1, kst_time(), "Buy", "1", polled_at=utc_time(1)),
        make_polled_trade(2, kst_time(), "Buy", "1"),
        *[make_polled_trade(None, kst_time(), "Buy", "1.0")] * 3,
        make_polled_trade(None, kst_time(), "Buy", "1.00"),
        make_polled_trade(3, kst_time(), "Buy", "n/a"),
    ]
    deduped_df = dedup_polled(
        create_input_df(spark, "polled_trades", rows), POLLED_RUN_KEY
    )
    expected = {(1, "1", 2), (2, "1", 1), (None, "1.0", 3), (None, "1.00", 1)}
    assert (
        set(collect_rows(deduped_df, "trade_id", "qty_text", "deliveries")) == expected
    )
