"""Tests for extending the trade archive from synthetic API responses."""

from collections import Counter

from takerflow.plans import serving
from takerflow.plans.archive import extend_trade_archive
from takerflow.sources.committed import CommittedTable
from takerflow.sources.trade_store import TRADES_FOLDER
from tests.rows import (
    collect_row_counts,
    utc_time,
    make_payload,
    make_poll,
    collect_rows,
    make_trade,
    write_tables,
)

ARCHIVED_TRADE = make_trade(1, utc_time(-1), "buy", 1.0)


def make_bybit_poll(poll_id, *trades):
    return make_poll(poll_id, "bybit", make_payload("bybit", trades))


def test_new_trades_are_deduplicated_archived_and_served(spark, tmp_path):
    first_poll = make_bybit_poll(
        1,
        make_trade(1, utc_time(), "Sell", 9),
        make_trade(2, utc_time(), "Buy", "n/a"),
        make_trade(2, utc_time(seconds=0.123999), "Sell", "NaN", price="n/a"),
        make_trade(2, utc_time(1), "Buy", 9),
        make_trade(None, utc_time(), "Buy", 9),
    )
    second_poll = make_bybit_poll(
        2, make_trade(2, utc_time(), "Buy", 9), make_trade(3, utc_time(2), "sell", "3")
    )
    polls = [first_poll, first_poll, second_poll, make_poll(3, "bybit", None)]
    data_dir = write_tables(
        tmp_path / "data", trades=[ARCHIVED_TRADE, ARCHIVED_TRADE], payloads=polls
    )
    output_dir = str(tmp_path / "out")

    archive_df = extend_trade_archive(spark, data_dir, output_dir).drop(
        "exchange_name", "symbol"
    )
    assert sorted(collect_rows(archive_df)) == [
        (1, utc_time(-1), "buy", 100.0, 1.0, None),
        (2, utc_time(seconds=0.123), "Sell", None, None, 1),
        (3, utc_time(2), None, 100.0, 3.0, 2),
    ]
    rejected_df = CommittedTable(spark, f"{output_dir}/unarchived_trades").read()
    assert collect_row_counts(rejected_df, "poll_id", "record_no", "reason") == Counter(
        [(1, 2, "bad_quantity"), (1, 5, "bad_id"), (3, 0, "no_body")]
    )

    recent_df = serving.recent_trades_page(spark, output_dir, "bybit", "BTCUSD")
    assert sorted(collect_rows(recent_df, "row_no", "trade_id")) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    page_df = serving.trades_page_query(
        spark, output_dir, "bybit", start_time=utc_time(), fields=["qty"]
    )
    assert collect_rows(page_df.drop("exchange_name", "symbol", "time_utc")) == [
        (2, None),
        (3, 3.0),
    ]


def test_late_arriving_earlier_poll_takes_precedence(spark, tmp_path):
    later_poll = make_bybit_poll(
        2, make_trade(2, utc_time(), "Buy", 2), make_trade(3, utc_time(), "Buy", 3)
    )
    earlier_poll = make_bybit_poll(
        1, make_trade(1, utc_time(), "Buy", 9), make_trade(2, utc_time(-1), "Sell", 5)
    )
    for polls in ([later_poll], [earlier_poll]):
        data_dir = write_tables(tmp_path, trades=[ARCHIVED_TRADE], payloads=polls)
        archive_df = extend_trade_archive(spark, data_dir, data_dir)
    assert sorted(
        collect_rows(archive_df, "trade_id", "time_utc", "qty", "first_poll_id")
    ) == [
        (1, utc_time(-1), 1.0, None),
        (2, utc_time(-1), 5.0, 1),
        (3, utc_time(), 3.0, 2),
    ]

    version = CommittedTable(spark, f"{data_dir}/{TRADES_FOLDER}").version
    extend_trade_archive(spark, data_dir, data_dir)
    assert CommittedTable(spark, f"{data_dir}/{TRADES_FOLDER}").version == version
