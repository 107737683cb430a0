"""Tests that larger inputs increase task count rather than task size, without changing results."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from takerflow.analytics import cross_exchange, dollars
from takerflow.analytics.sketches import estimate_size_quantiles
from takerflow.jobs import backfill
from takerflow.models.sides import build_side_examples
from takerflow.operators import sizing, versions
from takerflow.operators.trades import get_positive_qty_trades
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import CommittedTable
from takerflow.sources.tables import read_parquet_stream
from takerflow.streaming.flow import dedup_archive
from takerflow.streaming.ledger import read_touched
from takerflow.workspace import materialize
from tests.rows import (
    create_arrow_table,
    collect_row_counts,
    make_bar,
    create_input_df,
    utc_time,
    collect_rows,
    create_stored_bars_df,
    make_trade,
    kst_time,
)

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_partition_sizes(df):
    return list(
        collect_row_counts(materialize(df).select(F.spark_partition_id())).values()
    )


def assert_markets_span_only_adjacent_partitions(trades_df):
    market_partitions = collect_row_counts(
        materialize(trades_df).select("exchange_name", "symbol", F.spark_partition_id())
    )
    markets = {key[:2] for key in market_partitions}
    partition_ids = {key[2] for key in market_partitions}
    assert len(partition_ids) > 1
    assert len(market_partitions) < len(markets) + len(partition_ids)


def test_task_count_exceeds_shuffle_bypass_threshold_only_when_configured(spark):
    high_parallelism_session = spark.newSession()
    high_parallelism_session.conf.set("spark.sql.shuffle.partitions", "5000")
    assert [
        sizing.estimate_num_tasks(s, 1000 * ROWS_PER_TASK)
        for s in (spark, high_parallelism_session)
    ] == [200, 1000]


@pytest.mark.parametrize("in_order", [False, True])
def test_skewed_key_is_aggregated_map_side(spark, in_order):
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr("if(id % 2 = 0, id, null) AS key")

    def count_rows_and_partitions(df):
        tagged_df = df.withColumn("task", F.spark_partition_id())
        return tagged_df.groupBy("key").agg(F.count("*"), F.size(F.collect_set("task")))

    counts_df = sizing.aggregate_with_skew_handling(
        skewed_df, ["key"], count_rows_and_partitions, in_order
    )
    assert collect_row_counts(counts_df) == Counter(
        [(None, 3000, 8), *((n, 1, 1) for n in range(0, 6000, 2))]
    )


def test_minute_range_lookup_does_not_shuffle_ledger(uncoalesced, tmp_path, capsys):
    ledger_bars = [
        make_bar(n, 1, 1, symbol=symbol)
        for n in range(-200, 200)
        for symbol in ("BTCUSD", "ETH")
    ]
    ledger_bars = with_day(create_stored_bars_df(uncoalesced, ledger_bars))
    table = CommittedTable.open_or_create(
        uncoalesced, str(tmp_path), ledger_bars.schema, ["day_kst"]
    )
    table.append(ledger_bars)
    batch_df = create_stored_bars_df(
        uncoalesced, [make_bar(n, 1, 1) for n in (1, 25, 154)]
    )
    existing_df = read_touched(table, batch_df, ["exchange_name", "symbol"], reach=4)
    expected = [("BTCUSD", kst_time(n)) for n in (*range(-3, 30), *range(150, 159))]
    assert sorted(collect_rows(existing_df, "symbol", "minute_kst")) == expected
    existing_df.explain()
    ledger_plan, _, batch_plan = capsys.readouterr().out.partition("BroadcastExchange")
    assert "FileScan" in ledger_plan and "Exchange" not in ledger_plan
    # A checkpoint would have truncated the lineage, removing the batch aggregation from the plan.
    assert "bit_or" in batch_plan


@pytest.mark.parametrize("n_minutes", [600, 3000])
def test_duplicate_minute_detection_bounds_partition_size(spark, n_minutes):
    bars = [
        make_bar(n, 1, 1, loaded=load_time)
        for n in range(n_minutes)
        for load_time in (0, 0, 1)
    ]
    duplicates_df = versions.find_duplicate_minutes(create_stored_bars_df(spark, bars))
    assert (
        collect_rows(duplicates_df, "row_count", "version_count")
        == [(3, 2)] * n_minutes
    )
    assert max(get_partition_sizes(duplicates_df)) < ROWS_PER_TASK / 2


@pytest.fixture(scope="module")
def archive(spark):
    """Return one trade per minute for 60 markets over 100 minutes, with every tenth duplicated."""
    trades = [
        make_trade(
            n,
            utc_time(n),
            ("Buy", "Sell")[n % 2],
            n + 1,
            symbol=f"S{s:02}",
            price=9.0 - n % 2,
        )
        for s in range(60)
        for n in range(100)
    ]
    return create_input_df(spark, "trades", trades + trades[::10])


def test_trade_numbering_bounds_partition_size(archive):
    numbered_df = backfill.number_newest_first(archive)
    assert (
        collect_rows(numbered_df, "trade_id", "row_no")
        == [(100 - n, n) for n in range(1, 101)] * 60
    )
    assert max(get_partition_sizes(numbered_df)) < 2 * ROWS_PER_TASK


def test_sorted_write_bounds_file_size_and_preserves_global_order(archive, tmp_path):
    backfill.write_newest_first(archive, str(tmp_path))
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert [row["trade_id"] for rows in rows_by_file for row in rows] == [
        *reversed(range(100))
    ] * 60
    assert max(map(len, rows_by_file)) < 2 * ROWS_PER_TASK


def test_build_side_examples_bounds_partition_size_without_changing_results(
    archive, monkeypatch
):
    examples_df = build_side_examples(archive)
    assert max(get_partition_sizes(examples_df)) < 3 * ROWS_PER_TASK
    monkeypatch.undo()
    assert collect_row_counts(examples_df) == collect_row_counts(
        build_side_examples(archive)
    )


def test_deduplicated_trades_are_written_without_reshuffling(spark, tmp_path):
    trades = [make_trade(n, utc_time(n * 7 % 1000), "Buy", 1) for n in range(2000)]
    pq.write_table(create_arrow_table("trades", trades * 2), tmp_path / "0.parquet")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/*.parquet", "trades")
    deduped_df = dedup_archive(stream_df, f"{tmp_path}/job").wait()
    assert sorted(collect_rows(deduped_df, "trade_id")) == [(n,) for n in range(2000)]
    files = sorted((tmp_path / "job").rglob("*.parquet"))
    timestamps_by_file = [pq.read_table(path)["time_utc"].to_pylist() for path in files]
    assert max(map(len, timestamps_by_file)) < ROWS_PER_TASK
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(timestamps_by_file)
    )


def test_existing_trades_are_read_once_per_batch(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    def read_touched_spy(*args):
        return read_touched(*args).filter(count_row("trade_id"))

    monkeypatch.setattr("takerflow.streaming.ledger.read_touched", read_touched_spy)
    trades = create_arrow_table(
        "trades", [make_trade(n, utc_time(n), "Buy", 1) for n in range(600)]
    )
    for n in range(2):
        pq.write_table(trades, tmp_path / f"{n}.parquet")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/*.parquet", "trades", files_per_batch=1
    )
    deduped_df = dedup_archive(stream_df, f"{tmp_path}/job").wait()
    assert sorted(collect_rows(deduped_df, "trade_id")) == [(n,) for n in range(600)]
    assert rows_read.value == 600


def test_quantile_estimation_bounds_partition_size(archive):
    assert (
        max(get_partition_sizes(get_positive_qty_trades(archive))) < 2 * ROWS_PER_TASK
    )
    p99_df = estimate_size_quantiles(archive).filter("pct = 99")
    expected = {("Buy", 50, 99): 60, ("Sell", 50, 100): 60}
    assert collect_row_counts(p99_df, "side", "trade_count", "qty_estimate") == expected


def test_positive_qty_trades_are_clustered_by_market(archive):
    assert_markets_span_only_adjacent_partitions(get_positive_qty_trades(archive))


def test_usd_conversion_bounds_partition_size(archive):
    assert max(get_partition_sizes(dollars.get_usd_trades(archive))) < 2 * ROWS_PER_TASK
    shares = collect_rows(
        dollars.compute_exchange_shares(archive),
        "usd_volume",
        "buy_share",
        "exchange_share",
    )
    assert shares == [(5050, 2500 / 5050, 1)] * 60


def test_usd_trades_are_clustered_by_market(archive):
    assert_markets_span_only_adjacent_partitions(dollars.get_usd_trades(archive))


def test_outage_detection_bounds_partition_size(spark, archive, monkeypatch):
    partition_sizes = []

    def materialize_spy(df):
        df = materialize(df)
        partition_sizes.extend(get_partition_sizes(df))
        return df

    monkeypatch.setattr(cross_exchange, "materialize", materialize_spy)
    sparse_trades = [
        make_trade(n, utc_time(n), "Buy", 1, symbol=f"S{s:02}", exchange_name="bitmex")
        for s in range(60)
        for n in (-5, 20, 50, 55)
    ]
    outages_df = cross_exchange.detect_outages(
        archive.union(create_input_df(spark, "trades", sparse_trades))
    )
    expected = {
        (utc_time(-5), utc_time(20), 20): 60,
        (utc_time(20), utc_time(50), 29): 60,
    }
    assert (
        collect_row_counts(
            outages_df, "silent_from", "silent_until", "trades_elsewhere"
        )
        == expected
    )
    assert max(partition_sizes) < 3 * ROWS_PER_TASK
