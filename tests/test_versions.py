"""Tests for selecting the latest version of each minute bar, using hand-computed examples."""

import math

from takerflow.operators import versions
from takerflow.schemas import VOLUMES
from tests.rows import make_bar, utc_time, collect_rows, create_stored_bars_df, kst_time

# Four overlapping loads, as (minute, load time).
LOADS = [(0, 10), (1, 10), (1, 20), (2, 20), (2, 30), (3, 30), (4, 40)]


def stored(spark, loads):
    return create_stored_bars_df(
        spark, [make_bar(minute, 1, 1, load_time) for minute, load_time in loads]
    )


def assert_loads(df, expected_loads):
    expected = [
        (kst_time(minute), utc_time(load_time)) for minute, load_time in expected_loads
    ]
    assert sorted(collect_rows(df, "minute_kst", "created_at")) == expected


def test_staleness_is_marked_per_minute_not_per_load(spark):
    marked_df = versions.mark_stale(stored(spark, LOADS))
    assert_loads(marked_df.filter("stale"), [(1, 10), (2, 20)])
    assert_loads(
        marked_df.filter("NOT stale"), [(0, 10), (1, 20), (2, 30), (3, 30), (4, 40)]
    )


def test_tied_versions_are_not_stale_but_are_deduplicated_by_compaction(spark):
    bars_df = stored(spark, [(0, 10), (0, 20), (0, 20)])
    assert_loads(versions.mark_stale(bars_df).filter("NOT stale"), [(0, 20), (0, 20)])
    assert_loads(versions.keep_latest(bars_df), [(0, 20)])


def test_keep_latest_selects_entire_row_ranking_null_lowest_and_nan_highest(spark):
    bars = [
        *(make_bar(0, 9, 9, loaded=1), make_bar(0, None, 1, loaded=2)),
        *(make_bar(1, None, 9), make_bar(1, -1, None)),
        *(make_bar(2, math.inf, 9), make_bar(2, math.nan, 1)),
        *(make_bar(3, 1, 2), make_bar(3, 1, None)),
    ]
    latest_df = versions.keep_latest(create_stored_bars_df(spark, bars)).orderBy(
        "minute_kst"
    )
    assert collect_rows(latest_df, *VOLUMES) == [
        (None, 1),
        (-1, None),
        ("NaN", 1),
        (1, 2),
    ]


def test_upsert_updates_only_when_incoming_row_ranks_strictly_higher(spark):
    existing_df = stored(spark, [(0, 20), (1, 20), (2, 20)])
    merged_df = versions.upsert_latest(
        existing_df, stored(spark, [(0, 10), (1, 20), (2, 30), (3, 10)])
    )
    outcomes = collect_rows(merged_df.orderBy("minute_kst"), "outcome")
    assert outcomes == [("kept",), ("kept",), ("updated",), ("inserted",)]


def test_drops_null_and_nan_bars_but_keeps_zero_volume(spark):
    bars_df = create_stored_bars_df(
        spark, [make_bar(0, 0, 0), make_bar(1, None, 1), make_bar(2, 1, math.nan)]
    )
    assert collect_rows(versions.drop_null_bars(bars_df), "minute_kst") == [
        (kst_time(0),)
    ]
