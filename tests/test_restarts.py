"""Tests that batch jobs recover from a crash before each commit and are idempotent on rerun."""

import traceback
from datetime import date

import pytest

from takerflow.exchanges import EXCHANGES
from takerflow.jobs import refresh
from takerflow.jobs.refresh import DailyRefresh
from takerflow.plans import archive
from takerflow.sources.committed import CommittedTable
from tests.rows import (
    collect_row_counts,
    make_bar,
    group_by_exchange_table,
    create_input_df,
    utc_time,
    make_payload,
    make_poll,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)

# Minute 0 has a stale version and two tied on load time. Minute -1 (previous day) is never updated.
STORED_BARS = [
    make_bar(-1, 1, 1),
    make_bar(0, 2, 2),
    make_bar(0, 3, 3, loaded=1),
    make_bar(0, 4, 4, loaded=1),
]
TRADES = [make_trade(1, utc_time(), "Buy", 7), make_trade(2, utc_time(), "Sell", 7)]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_staged_bar(load_id, minute_text):
        values = {
            "load_id": load_id,
            "minute_text": minute_text,
            "loaded_at": utc_time(9),
        }
        return make_bar(0, 5, 5) | values

    raw_trades = [(1, "Buy", "6"), (2, "Sell", "6"), (3, "Buy", "n/a")]
    return write_tables(
        tmp_path_factory.mktemp("restarts"),
        trades=TRADES,
        payloads=[
            make_poll(1, "bybit", make_payload("bybit", TRADES)),
            make_poll(2, "bybit", None),
        ],
        polled_trades=[
            make_polled_trade(n, kst_time(), *fields, polled_at=utc_time(9))
            for n, *fields in raw_trades
        ],
        bar_loads=[
            *(make_staged_bar(1 + n // 2, str(kst_time(n))) for n in range(3)),
            make_staged_bar(2, None),
        ],
        dim_exch=[
            {"exchange_id": int(e.code), "exchange_name": e.name} for e in EXCHANGES
        ],
        **group_by_exchange_table(STORED_BARS),
    )


@pytest.fixture
def stop_before_each_commit(monkeypatch):
    """Fail the first commit from each library call path, after its data files are written."""
    original_commit = CommittedTable._commit
    seen_call_paths = set()

    def crash_once(table, *args):
        stack = traceback.extract_stack()
        call_path = tuple(
            (frame.name, frame.lineno)
            for frame in stack
            if "takerflow/" in frame.filename
        )
        if call_path not in seen_call_paths:
            seen_call_paths.add(call_path)
            raise SimulatedCrash
        original_commit(table, *args)

    monkeypatch.setattr(CommittedTable, "_commit", crash_once)


def run_until_done(job, on_crash=lambda: None):
    """Retry a job until it completes and return the number of simulated crashes."""
    for crash_count in range(10):
        try:
            job()
            return crash_count
        except SimulatedCrash:
            on_crash()
    pytest.fail("the job made no progress")


def test_archive_has_no_duplicate_trades_after_restarts(
    spark, tmp_path, stop_before_each_commit
):
    polls = [
        make_poll(1, "bybit", make_payload("bybit", TRADES)),
        make_poll(2, "bybit", None),
    ]
    base_dir = write_tables(tmp_path, trades=TRADES[:1], payloads=polls)

    def run_job():
        return archive.extend_trade_archive(spark, base_dir, base_dir)

    assert run_until_done(run_job) == 4
    assert sorted(collect_rows(run_job(), "trade_id", "first_poll_id")) == [
        (1, None),
        (2, 1),
    ]
    assert CommittedTable(spark, f"{base_dir}/unarchived_trades").read().count() == 1


@pytest.mark.parametrize("plan", [archive.backfill_taker_volume])
def test_backfill_overwrites_previous_output(spark, data_dir, tmp_path, plan):
    first_result = collect_row_counts(plan(spark, data_dir, str(tmp_path)))
    assert (
        first_result
        and collect_row_counts(plan(spark, data_dir, str(tmp_path))) == first_result
    )


class TestDailyRefresh:
    DAYS = [date(2024, 3, day) for day in (1, 2, 3)]
    ROWS = [
        make_polled_trade(1, kst_time(0), "Buy", "1"),
        make_polled_trade(None, kst_time(1), "Sell", "2"),
        # Day 2 has a late trade and duplicates of both trades above, one with a new timestamp.
        make_polled_trade(2, kst_time(0), "Buy", "4", polled_at=utc_time(1500)),
        make_polled_trade(1, kst_time(1450), "Buy", "1", polled_at=utc_time(1500)),
        make_polled_trade(None, kst_time(1), "Sell", "2", polled_at=utc_time(1500)),
        make_polled_trade(3, kst_time(2), "Sell", "8", polled_at=utc_time(3000)),
    ]
    MINUTES = [
        (kst_time(0), 5, 0, DAYS[1]),
        (kst_time(1), 0, 2, DAYS[0]),
        (kst_time(2), 0, 8, DAYS[2]),
    ]

    @pytest.fixture
    def apply(self, spark, tmp_path):
        def apply_pending_days(rows, through=None):
            job = DailyRefresh(spark, str(tmp_path))
            return job.apply_pending(
                create_input_df(spark, "polled_trades", rows), through
            )

        return apply_pending_days

    def minutes(self, spark, output_dir):
        return sorted(
            collect_rows(
                DailyRefresh(spark, str(output_dir)).read().drop("exch_id", "symbol")
            )
        )

    def test_applies_only_days_with_new_rows(self, spark, tmp_path, apply):
        assert apply(self.ROWS[:1]) == self.DAYS[:1]
        assert apply(self.ROWS, through=self.DAYS[1]) == self.DAYS[:2]
        assert apply(self.ROWS) == self.DAYS[2:]
        assert apply(self.ROWS) == []
        assert self.minutes(spark, tmp_path) == self.MINUTES

    def test_resumes_after_crash(
        self, spark, tmp_path, apply, stop_before_each_commit, monkeypatch
    ):
        monkeypatch.setattr(refresh, "DAYS_PER_PASS", 2)
        assert run_until_done(lambda: apply(self.ROWS)) == 2
        assert self.minutes(spark, tmp_path) == self.MINUTES

    def test_late_arriving_earlier_version_reassigns_trade_minute_despite_crashes(
        self, spark, tmp_path, apply, request
    ):
        apply(self.ROWS[1:])
        assert (kst_time(1450), 1, 0, self.DAYS[1]) in self.minutes(spark, tmp_path)
        request.getfixturevalue("stop_before_each_commit")
        assert run_until_done(lambda: apply(self.ROWS)) == 3
        assert self.minutes(spark, tmp_path) == self.MINUTES
