"""Tests for streaming jobs with late, duplicate and out-of-order data."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from takerflow.schemas import VOLUMES
from takerflow.sources.committed import CommittedTable
from takerflow.sources.tables import read_parquet_stream, stream_table
from takerflow.streaming import flow, ingest, ledger, sessions, stored
from tests.rows import (
    create_arrow_table,
    make_bar,
    utc_time,
    make_payload,
    make_poll,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
)


class FileStreamHarness:
    """Test harness that runs a streaming job on Parquet files in a landing directory."""

    def __init__(self, spark, base_dir, table_name, start, **options):
        self.table = table_name
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        stream_df = read_parquet_stream(spark, str(self.landing), table_name)
        self.start = lambda: start(stream_df, str(base_dir / "job"), **options)

    def land(self, *rows):
        """Atomically write the rows to a new Parquet file in the landing directory."""
        staging_path = self.landing / "_draft"
        pq.write_table(create_arrow_table(self.table, rows), staging_path)
        staging_path.rename(
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def deliver(self, *rows):
        """Write the rows, start a new run of the job, and return its result once they are processed."""
        self.land(*rows)
        self.job = self.start()
        return self.job.wait()


@pytest.fixture
def feed(narrow, tmp_path):
    return lambda table_name, start, **options: FileStreamHarness(
        narrow, tmp_path, table_name, start, **options
    )


def test_running_ingest_processes_new_files(feed):
    first_trade = make_trade(1, utc_time(500), "Buy", 1)
    late_trade = make_trade(2, utc_time(0), "Sell", 2)
    harness = feed("payloads", ingest.ingest_responses, every="100 milliseconds")
    job = harness.start()
    try:
        for poll_id, trades in enumerate([[first_trade], [first_trade, late_trade]]):
            harness.land(
                make_poll(poll_id, "bybit", make_payload("bybit", trades)),
                make_poll(9, "bybit", ""),
            )
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    minute_volumes = sorted(collect_rows(job.read(), "minute_kst", *VOLUMES))
    assert minute_volumes == [(kst_time(0), 0, 2), (kst_time(500), 1, 0)]
    assert collect_rows(job.read_set_aside(), "poll_id", "reason") == [(9, "no_body")]


def test_duplicate_poll_is_decoded_and_quarantined_once(feed):
    payload = make_payload(
        "bitmex",
        [make_trade(1, utc_time(), "Buy", "n/a"), make_trade(2, utc_time(), "Buy", 1)],
    )
    harness = feed("payloads", ingest.decode_responses)
    harness.deliver(make_poll(1, "bitmex", payload))
    assert collect_rows(
        harness.deliver(make_poll(1, "bitmex", payload)), "record_no", "trade_id"
    ) == [(2, 2)]
    assert collect_rows(harness.job.read_set_aside(), "record_no", "reason") == [
        (1, "bad_quantity")
    ]


def test_on_time_duplicate_reclassifies_late_trade(feed):
    harness = feed("polled_trades", ingest.sum_punctual_trades)
    columns = ("taker_buy_volume", "late_trades", "late_volume")
    late_trade, on_time_trade = (
        make_polled_trade(1, kst_time(), "Buy", "3", polled_at=utc_time(10, s))
        for s in (0.001, 0)
    )
    assert collect_rows(harness.deliver(late_trade), *columns) == [(0, 1, 3)]
    assert collect_rows(harness.deliver(on_time_trade), *columns) == [(3, 0, 0)]
    assert collect_rows(harness.job.read_set_aside(), "polled_at") == [
        (late_trade["polled_at"],)
    ]


def test_late_trade_extends_gap_fill_range_without_zeroing_existing_volume(feed):
    harness = feed("trades", flow.fill_bars)
    buys = make_trade(1, utc_time(-2), "Buy", 1), make_trade(2, utc_time(), "Buy", 2)
    initial_df = harness.deliver(*buys, make_trade(3, utc_time(), "Sell", 4))
    assert collect_rows(initial_df, "minute_kst", *VOLUMES) == [(kst_time(0), 2, 4)]
    updated_bars = collect_rows(
        harness.deliver(make_trade(4, utc_time(-2), "Sell", 8)), "minute_kst", *VOLUMES
    )
    assert sorted(updated_bars) == [
        (kst_time(-2), 1, 8),
        (kst_time(-1), 0, 0),
        (kst_time(0), 2, 4),
    ]


def test_late_trade_retracts_alerts_for_affected_windows(feed):
    harness = feed("trades", flow.alert_on_imbalance)
    assert (
        harness.deliver(
            *(make_trade(n, utc_time(), "Buy", 1) for n in range(20))
        ).count()
        == 5
    )
    remaining_alerts_df = harness.deliver(make_trade(99, utc_time(-1), "Sell", 6))
    assert collect_rows(remaining_alerts_df, "start_kst", "leading_side") == [
        (kst_time(0), "Buy")
    ]


def test_retracts_only_windows_that_may_have_alerted(feed, narrow, tmp_path):
    harness = feed("trades", flow.alert_on_imbalance)
    balanced_trades = (
        make_trade(n, utc_time(), ("Buy", "Sell")[n % 2], 1) for n in range(20)
    )
    assert harness.deliver(*balanced_trades).isEmpty()
    assert CommittedTable(narrow, str(tmp_path / "job/alerts")).read().isEmpty()
    assert harness.deliver(make_trade(20, utc_time(), "Buy", 30)).count() == 5
    assert harness.deliver(make_trade(21, utc_time(), "Sell", 1)).isEmpty()


def test_alerts_are_raised_and_retracted_with_malformed_and_duplicate_trades(feed):
    harness = feed("trades", flow.alert_on_imbalance, window_minutes=1, least_trades=3)
    edge_case_trades = [
        make_trade(None, utc_time(), "Buy", None),
        make_trade(1, utc_time(), "Buy", math.nan),
        make_trade(1, utc_time(), "Buy", 2),
        make_trade(2, utc_time(), None, 9),
        make_trade(3, utc_time(), "Sell", 9, symbol=None),
    ]
    assert collect_rows(
        harness.deliver(*edge_case_trades, *edge_case_trades), "trade_count", *VOLUMES
    ) == [(3, 2, 0)]
    assert collect_rows(harness.deliver(), "trade_count", *VOLUMES) == [(3, 2, 0)]
    assert harness.deliver(
        *edge_case_trades, make_trade(4, utc_time(), "Sell", 1)
    ).isEmpty()


def test_batch_is_scanned_once_for_affected_minutes(feed, narrow, monkeypatch):
    original_read_touched = ledger.read_touched
    rows_read = narrow.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    def read_touched_spy(table, batch_df, *args):
        return original_read_touched(
            table, batch_df.filter(count_row("trade_id")), *args
        )

    monkeypatch.setattr(ledger, "read_touched", read_touched_spy)
    harness = feed("trades", flow.alert_on_imbalance)
    buys = [make_trade(n, utc_time(), "Buy", 1) for n in range(20)]
    harness.deliver(*buys[:8])
    assert harness.deliver(*buys[8:]).count() == 5
    assert rows_read.value == 12


def test_late_trade_retracts_divergence(feed):
    harness = feed("trades", flow.find_divergences)
    harness.deliver(*(make_trade(n, utc_time(), "Buy", 1) for n in range(5)))
    sells = (
        make_trade(n, utc_time(), "Sell", 2, exchange_name="bitmex") for n in range(5)
    )
    assert collect_rows(harness.deliver(*sells)) == [
        ("BTCUSD", kst_time(), "bybit", "bitmex", 5, -10)
    ]
    assert harness.deliver(make_trade(9, utc_time(), "Sell", 3)).isEmpty()


def test_late_poll_merges_sessions_across_midnight(feed):
    harness = feed("payloads", sessions.track_sessions)
    initial_polls = (
        make_poll(n, "bybit", None, run_id=n, polled_at=utc_time(n)) for n in (-5, 5)
    )
    assert harness.deliver(*initial_polls).count() == 2
    merged_df = harness.deliver(make_poll(0, "bybit", None, run_id=5))
    assert collect_rows(merged_df) == [
        ("bybit", "BTCUSD", utc_time(-5), utc_time(5), 3, 2)
    ]


def test_out_of_order_version_does_not_overwrite_latest(feed):
    harness = feed("bybit_taker_volume", stored.follow_latest)
    harness.deliver(make_bar(0, 1, 1, loaded=9))
    latest_df = harness.deliver(make_bar(0, 5, 5, loaded=2))
    columns = ("taker_buy_volume", "created_at", "first_created_at")
    assert collect_rows(latest_df, *columns) == [(1, utc_time(9), utc_time(2))]


def test_correction_does_not_restore_evicted_minute(feed):
    harness = feed("bybit_taker_volume", stored.follow_newest, count=2)
    harness.deliver(make_bar(0, 1, 1), make_bar(1, 1, 1), make_bar(2, 1, 1))
    latest_df = harness.deliver(
        make_bar(0, 9, 9, loaded=9), make_bar(1, 7, 7, loaded=9)
    )
    rows = sorted(collect_rows(latest_df, "row_no", "minute_kst", "taker_buy_volume"))
    assert rows == [(1, kst_time(2), 1), (2, kst_time(1), 7)]


def test_week_late_batch_drops_duplicates_and_counts_new_trades(feed, monkeypatch):
    original_read_touched = ledger.read_touched
    read_stats = []

    def read_touched_spy(*args):
        existing_df = original_read_touched(*args)
        read_stats.append(
            (
                existing_df.count(),
                sum("/seen/" in file for file in existing_df.inputFiles()),
            )
        )
        return existing_df

    monkeypatch.setattr(ledger, "read_touched", read_touched_spy)
    harness = feed("trades", flow.sum_minutes)
    trades = [make_trade(n, utc_time(720 * n), "Buy", 1) for n in range(16)]
    harness.deliver(*trades[:8])
    harness.deliver(*trades[8:])
    minutes_df = harness.deliver(
        *[trades[0]] * 1000, make_trade(99, utc_time(0, 30), "Buy", 4)
    )
    volumes = sorted(collect_rows(minutes_df, "minute_kst", "taker_buy_volume"))
    assert volumes == [(kst_time(720 * n), 1 if n else 5) for n in range(16)]
    # A batch reads only the affected day's file and minute's trades, however many days are stored.
    assert read_stats == [(0, 0), (0, 0), (1, 1)]
    assert harness.job.queries[0].lastProgress.stateOperators == []


def test_small_ledger_files_are_compacted(feed, narrow, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "MOST_COMMITS_PER_DAY", 1)
    harness = feed("trades", flow.dedup_archive)
    for max_trade_id in range(3):
        deduped_df = harness.deliver(
            *(make_trade(n, utc_time(), None, None) for n in range(max_trade_id + 1))
        )
    assert sorted(collect_rows(deduped_df, "trade_id")) == [(0,), (1,), (2,)]
    (commits,) = (
        CommittedTable(narrow, str(tmp_path / "job/trades")).partitions().values()
    )
    assert len(commits) == 1


def test_small_late_volume_keeps_precision_with_large_on_time_volume(feed):
    harness = feed("polled_trades", ingest.sum_punctual_trades)
    late_trade = make_polled_trade(
        2, kst_time(), "Buy", "0.00000001", polled_at=utc_time(11)
    )
    minutes_df = harness.deliver(
        make_polled_trade(1, kst_time(), "Buy", "1e9"), late_trade
    )
    assert collect_rows(
        minutes_df, "taker_buy_volume", "late_trades", "late_volume"
    ) == [(1e9, 1, 1e-8)]


def test_failed_stream_raises_exception(feed):
    harness = feed("trades", flow.dedup_archive)
    (harness.landing / "broken.parquet").write_text("made up, and not Parquet")
    with pytest.raises(StreamingQueryException):
        harness.start().wait()


def test_single_file_is_replayed_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    stream_df = stream_table(spark, awkward_dir, "payloads", str(tmp_path))
    original_conf = spark.conf.getAll
    job = ingest.decode_pages(stream_df, str(tmp_path))
    job.wait()
    assert (
        len(
            [
                progress
                for progress in job.queries[0].recentProgress
                if progress.numInputRows
            ]
        )
        == 3
    )
    assert spark.conf.getAll == original_conf
