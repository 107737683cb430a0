"""Check that a backfill needs only one shuffle for trades and one for bars."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from takerflow.jobs.backfill import publish_rebuilt_bars
from takerflow.operators import sizing
from takerflow.operators.bars import aggregate_archive_by_minute
from takerflow.operators.versions import upsert_overwrite
from takerflow.schemas import VOLUMES
from takerflow.sources.bar_store import BarStore
from tests.rows import (
    collect_row_counts,
    make_bar,
    create_input_df,
    utc_time,
    create_stored_bars_df,
    make_trade,
    kst_time,
)

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df):
        df.explain()
        return len(re.findall(r"\bExchange", capsys.readouterr().out))

    return count_shuffles


def test_deduplication_and_aggregation_share_one_shuffle(spark, shuffles):
    trades = [make_trade(n, utc_time(n % 100), "Buy", 1) for n in range(1000)]
    totals_df = aggregate_archive_by_minute(
        create_input_df(spark, "trades", trades * 2)
    )
    assert shuffles(totals_df) == 1
    assert collect_row_counts(totals_df, *VOLUMES, "buy_count") == {(10, 0, 10): 100}


def test_aggregation_handles_nulls_and_nan_in_skewed_data(spark):
    skewed_trades = [make_trade(n, utc_time(), "Buy", 1) for n in range(1000)]
    edge_cases = [
        *(make_trade(None, utc_time(1, second), "Buy", 2) for second in (1, 2)),
        *(
            make_trade(7, utc_time(2, n), "Sell", qty)
            for n, qty in enumerate((None, math.nan, 3))
        ),
        make_trade(8, None, "Buy", 4),
        make_trade(9, utc_time(), "Sell", 5, symbol=None),
        make_trade(10, utc_time(3), None, 6),
    ]
    totals_df = aggregate_archive_by_minute(
        create_input_df(spark, "trades", (skewed_trades + edge_cases) * 2)
    ).drop("exchange_name")
    expected = [
        ("BTCUSD", kst_time(0), 1000, 0, 1000, 0),
        ("BTCUSD", kst_time(1), 4, 0, 2, 0),
        ("BTCUSD", kst_time(2), 0, 3, 0, 3),
        ("BTCUSD", None, 4, 0, 1, 0),
        (None, kst_time(0), 0, 5, 0, 1),
    ]
    assert collect_row_counts(totals_df) == Counter(expected)


def test_upsert_and_write_share_one_shuffle(spark, tmp_path, monkeypatch, shuffles):
    stored_bars = [
        make_bar(n, load, 1, loaded=load) for n in range(-500, 500) for load in (1, 2)
    ]
    store = BarStore(spark, str(tmp_path)).seed(
        create_stored_bars_df(spark, stored_bars)
    )
    original_write = DataFrameWriter.parquet
    shuffles_per_write = []

    def count_shuffles_and_write(writer, path):
        shuffles_per_write.append(shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    trades = [make_trade(1, utc_time(), "Buy", 7), make_trade(2, utc_time(), "Sell", 8)]
    publish_rebuilt_bars(create_input_df(spark, "trades", trades), store, utc_time())
    assert shuffles_per_write == [1]
    assert collect_row_counts(store.read(), *VOLUMES) == {(2, 1): 999, (7, 8): 1}
    files = list(tmp_path.glob("data/commit=0000000002-*/*/*/*.parquet"))
    assert max(pq.read_metadata(path).num_rows for path in files) < ROWS_PER_TASK
    # Only the task whose range spans midnight writes to both date partitions.
    assert len(files) <= len({path.name.split("-")[1] for path in files}) + 1


def test_upsert_handles_nulls_and_nan_in_skewed_data(spark):
    stored_bars = [make_bar(0, n, 1, loaded=n) for n in range(1000)]
    stored_bars += [
        make_bar(1, buy_volume, 1, symbol=None) for buy_volume in (None, 3, math.nan)
    ]
    stored_bars += [make_bar(2, 4, 1, minute_kst=None)] * 2 + [
        make_bar(3, 5, 1, loaded=9)
    ]
    incoming_bars = [make_bar(3, None, 1, created_at=None)]
    latest_df = upsert_overwrite(
        create_stored_bars_df(spark, stored_bars),
        create_stored_bars_df(spark, incoming_bars),
    )
    expected = [
        (kst_time(0), 999),
        (kst_time(1), "NaN"),
        (None, 4),
        (kst_time(3), None),
    ]
    assert collect_row_counts(latest_df, "minute_kst", "taker_buy_volume") == Counter(
        expected
    )
    assert upsert_overwrite(
        create_stored_bars_df(spark, []), create_stored_bars_df(spark, [])
    ).isEmpty()
