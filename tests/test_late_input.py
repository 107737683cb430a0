"""Tests that rerunning batch jobs with late-arriving data matches a single run over all input."""

from random import Random

import pytest

from takerflow.operators.versions import keep_latest
from takerflow.plans import ingest, stages
from takerflow.schemas import VOLUMES
from takerflow.sources.bar_store import read_stored_bars
from takerflow.sources.committed import CommittedTable
from tests.rows import (
    collect_row_counts,
    utc_time,
    make_payload,
    make_poll,
    make_polled_trade,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)


@pytest.fixture
def run(narrow, tmp_path):
    """Run a plan on all rows received so far, reusing the same output directory by default."""

    def run_plan(plan, output="out", **tables):
        data_dir = write_tables(
            tmp_path / f"input{len(list(tmp_path.iterdir()))}", **tables
        )
        return plan(narrow, data_dir, str(tmp_path / output))

    return run_plan


@pytest.mark.parametrize(
    "plan", [ingest.ingest_taker_volume, ingest.ingest_taker_volume_as_written]
)
def test_late_polls_update_already_ingested_run(narrow, tmp_path, run, plan):
    initial_trades = [
        make_trade(1, utc_time(), "Buy", 1),
        make_trade(2, utc_time(), "Sell", 1),
    ]
    late_trades = [
        make_trade(3, utc_time(), "Buy", 4),
        make_trade(4, utc_time(1), "Buy", 2),
    ]
    late_trades += [make_trade(5, utc_time(1), "Sell", 2)]
    initial_polls = [make_poll(2, "bybit", make_payload("bybit", initial_trades))]
    all_polls = [
        *initial_polls,
        make_poll(1, "bybit", make_payload("bybit", late_trades)),
        make_poll(3, "bybit", "<html>"),
    ]

    assert run(plan, payloads=initial_polls).count() == 1
    assert run(plan, payloads=all_polls).count() == 2
    assert run(plan, payloads=all_polls * 2).isEmpty()
    assert run(plan, payloads=initial_polls).isEmpty()

    stored_df = read_stored_bars(narrow, str(tmp_path / "out"))
    latest = sorted(collect_rows(keep_latest(stored_df), "minute_kst", *VOLUMES))
    assert (stored_df.count(), latest) == (
        3,
        [(kst_time(0), 5, 1), (kst_time(1), 2, 2)],
    )
    quarantine_df = CommittedTable(
        narrow, str(tmp_path / "out/rejected_payloads")
    ).read()
    assert collect_rows(quarantine_df, "poll_id", "reason") == [(3, "not_json")]


def test_late_polled_trades_update_existing_bars(run):
    initial_trades = [
        make_polled_trade(1, kst_time(), "Buy", "1"),
        make_polled_trade(2, kst_time(), "Sell", "1"),
    ]
    run(ingest.ingest_and_keep_latest, polled_trades=initial_trades)
    all_trades = [
        *initial_trades,
        make_polled_trade(3, kst_time(), "Buy", "4", poll_no=2),
    ]
    bars_df = run(ingest.ingest_and_keep_latest, polled_trades=all_trades)
    assert collect_rows(bars_df, "minute_kst", *VOLUMES) == [(kst_time(), 5, 1)]


def test_append_is_idempotent_and_quarantines_unknown_exchange_codes(
    narrow, tmp_path, run
):
    rows = [
        make_polled_trade(n, kst_time(), side, "1", exch_id=code)
        for code in ("03", "99")
        for n, side in enumerate(["Buy", "Sell"])
    ]
    run(stages.append_bars, polled_trades=rows)
    assert collect_rows(
        run(stages.append_bars, polled_trades=rows), "exchange_name"
    ) == [("bybit",)]
    quarantine_df = CommittedTable(
        narrow, str(tmp_path / "out/rejected_polled_trades")
    ).read()
    assert (
        collect_rows(quarantine_df, "exch_id", "reason")
        == [("99", "unknown_exchange")] * 2
    )


def test_incremental_refresh_with_late_data_matches_full_refresh(run):
    choice = Random(1).choice

    def make_random_trade():
        trade_id = choice([None, *range(25)])
        side = choice(["Buy", "Sell", None])
        polled_at = utc_time(choice([0, 1500, 3000]) + choice(range(9)))
        return make_polled_trade(
            trade_id,
            kst_time(choice(range(-9, 9))),
            side,
            choice("124"),
            polled_at=polled_at,
        )

    rows = [make_random_trade() for _ in range(90)]
    for row_count in (30, 60, 90):
        incremental_df = run(
            ingest.refresh_bars_incrementally, polled_trades=rows[:row_count]
        )
    full_refresh_df = run(
        ingest.refresh_bars_incrementally, "at_once", polled_trades=rows
    )
    assert collect_row_counts(incremental_df) == collect_row_counts(full_refresh_df)
