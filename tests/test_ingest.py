"""Tests for batch ingestion, using a run that crosses midnight and hand-computed results."""

import pytest

from takerflow.exchanges import EXCHANGE_NAMES
from takerflow.jobs.ingest import RejectedInputError, ingest_payloads
from takerflow.schemas import VOLUMES
from takerflow.sources.bar_store import BarStore
from takerflow.sources.committed import CommittedTable
from tests.rows import (
    create_input_df,
    utc_time,
    make_payload,
    make_poll,
    collect_rows,
    make_trade,
    kst_time,
)

# Trades 1 and 2 differ only in ID and sub-second time. Trades 3 and 4 appear on both pages.
TRADES = [
    make_trade(1, utc_time(-2, 5.1), "Buy", 1),
    make_trade(2, utc_time(-2, 5.9), "Buy", 1),
    make_trade(3, utc_time(-1, 10), "Sell", 4),
    make_trade(4, utc_time(-1, 59.999), "Buy", 3),
    make_trade(5, utc_time(0), "Sell", 8),
    make_trade(6, utc_time(1, 30.5), "Buy", 16),
    make_trade(7, utc_time(2, 0.25), "Sell", 32),
]
POLLS = [
    make_poll(10 * run_id + page_index, name, make_payload(name, trades), run_id=run_id)
    for run_id, name in enumerate(EXCHANGE_NAMES)
    for page_index, trades in enumerate([TRADES[:4], TRADES[2:]])
]
# Synthetic example of a truncated response body.
MALFORMED_POLL = make_poll(99, "bybit", '{"result":[{', run_id=2)


@pytest.fixture
def store(spark, tmp_path):
    return BarStore(spark, str(tmp_path / "bars"))


@pytest.fixture
def ingest(spark, store, tmp_path):
    def run_ingest(polls, **options):
        payloads_df = create_input_df(spark, "payloads", polls)
        return ingest_payloads(
            payloads_df, store, str(tmp_path / "quarantine"), **options
        )

    return run_ingest


def collect_bars_by_exchange(store):
    rows = sorted(collect_rows(store.read(), "exchange_name", "minute_kst", *VOLUMES))
    return {name: [row[1:] for row in rows if row[0] == name] for name, *_ in rows}


def test_ingest_writes_bars_in_one_load_and_quarantines_rejects(
    spark, ingest, store, tmp_path
):
    ingest([*POLLS, *POLLS, MALFORMED_POLL, MALFORMED_POLL])
    expected = [(kst_time(-1), 3, 4), (kst_time(0), 0, 8), (kst_time(1), 16, 0)]
    assert collect_bars_by_exchange(store) == dict.fromkeys(EXCHANGE_NAMES, expected)
    assert store.read().select("created_at").distinct().count() == 1
    quarantine_df = CommittedTable(spark, str(tmp_path / "quarantine")).read()
    assert collect_rows(quarantine_df) == [
        (99, 0, "bybit", "BTCUSD", "not_json", MALFORMED_POLL["payload"])
    ]


def test_legacy_rules_drop_a_trade_and_misalign_sell_volumes(ingest, store):
    ingest(POLLS, dedup="row", align="position")
    common_bars = [(kst_time(-1), 3, 8), (kst_time(0), 0, 0), (kst_time(1), 16, 32)]
    assert collect_bars_by_exchange(store) == {
        "binance": [(kst_time(-2), 1, 4), *common_bars],
        "bitmex": [(kst_time(-2), 1, 4), *common_bars],
        "bybit": [(kst_time(-2), 2, 4), *common_bars],
    }


def test_ingest_supports_exchange_filter_and_single_legacy_rule(ingest, store):
    ingest(POLLS, exchange="bitmex", align="position")
    assert {
        name: rows[0] for name, rows in collect_bars_by_exchange(store).items()
    } == {"bitmex": (kst_time(-2), 2, 4)}


def test_incremental_ingest_appends_only_new_runs(ingest, store):
    ingest(POLLS[:2], created_at=utc_time(10))
    ingest(POLLS, created_at=utc_time(20))
    loads = sorted(
        collect_rows(store.read().groupBy("exchange_name", "created_at").count())
    )
    assert loads == [
        ("binance", utc_time(10), 3),
        ("bitmex", utc_time(20), 3),
        ("bybit", utc_time(20), 3),
    ]


def test_strict_ingest_fails_before_writing(ingest, store):
    with pytest.raises(RejectedInputError, match="poll 99, record 0: not_json"):
        ingest([*POLLS, MALFORMED_POLL], strict=True)
    assert store.read().isEmpty()


@pytest.mark.parametrize("option", ["exchange", "dedup", "align"])
def test_unknown_option_values_are_rejected(ingest, option):
    with pytest.raises(ValueError, match="choose"):
        ingest(POLLS, **{option: "other"})
