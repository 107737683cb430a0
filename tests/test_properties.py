"""Property-based tests for bar aggregation and compaction."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from takerflow.operators.bars import build_bars_from_archive
from takerflow.operators.versions import keep_latest
from takerflow.schemas import VOLUMES
from tests.rows import (
    collect_row_counts,
    make_bar,
    create_input_df,
    utc_time,
    create_stored_bars_df,
    make_trade,
    kst_time,
)

# Each example triggers several Spark jobs, so use few examples with multiple markets in each.
property_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
amounts = st.sampled_from([None, math.nan, 0.0, 0.25, 1.0, 7.5])
trade_lists = st.lists(
    st.tuples(st.integers(-400, 400), st.sampled_from(["Buy", "Sell", None]), amounts)
)
bar_version_lists = st.lists(
    st.tuples(st.integers(0, 5), amounts, amounts, st.integers(0, 2)), min_size=10
)


def compute_expected_bars(trades):
    """Sum and zero-fill each side's volume per minute, then inner join the sides on minute."""
    series = []
    for target_side in ("Buy", "Sell"):
        sums = Counter()
        for second, side, qty in trades:
            if side == target_side:
                sums[second // 60] += 0 if qty is None or math.isnan(qty) else qty
        series.append(
            {n: sums[n] for n in range(min(sums), max(sums) + 1)} if sums else {}
        )
    buys, sells = series
    return [
        (kst_time(minute), buys[minute], sells[minute])
        for minute in buys
        if minute in sells
    ]


@property_settings
@given(st.lists(trade_lists, min_size=10), st.randoms())
def test_bars_are_invariant_to_duplicates_and_input_order(spark, markets, rng):
    rows = [
        make_trade(trade_id, utc_time(seconds=second), side, qty, symbol=str(market))
        for market, trades in enumerate(markets)
        for trade_id, (second, side, qty) in enumerate(trades)
        for _ in range(rng.randint(1, 3))
    ]
    rng.shuffle(rows)
    expected = [
        (str(n), *row)
        for n, trades in enumerate(markets)
        for row in compute_expected_bars(trades)
    ]
    bars_df = build_bars_from_archive(create_input_df(spark, "trades", rows))
    assert collect_row_counts(bars_df, "symbol", "minute_kst", *VOLUMES) == Counter(
        expected
    )


@property_settings
@given(bar_version_lists, bar_version_lists)
def test_incremental_compaction_matches_full_compaction(spark, first_load, second_load):
    first_df, second_df = (
        create_stored_bars_df(spark, [make_bar(*row) for row in load])
        for load in (first_load, second_load)
    )
    incremental_df = keep_latest(keep_latest(keep_latest(first_df)).union(second_df))
    assert collect_row_counts(incremental_df) == collect_row_counts(
        keep_latest(second_df.union(first_df))
    )
