"""Tests for the command-line interface."""

import json

import pytest

from takerflow.cli import build_parser, main
from tests.rows import (
    MIDNIGHT_S,
    make_bar,
    group_by_exchange_table,
    utc_time,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)


def parse_args(*argv):
    return build_parser().parse_args(argv)


def test_query_result_is_saved_as_parquet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **group_by_exchange_table([make_bar(n, 1, 1) for n in range(5)])
    )
    output_path = str(tmp_path / "answer")
    options = ["--exchange", "bybit", "--from-s", "0", "--to-s", str(MIDNIGHT_S + 60)]
    main(["query_exchange", data_dir, *options, "--save", output_path])
    assert collect_rows(spark.read.parquet(output_path), "minute_kst") == [
        (kst_time(1),),
        (kst_time(0),),
    ]


def test_query_without_range_returns_latest_bars_as_json(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **group_by_exchange_table([make_bar(0, 1, None), make_bar(525_600, 0.5, 2)]),
    )
    main(
        ["query_all_exchanges", data_dir, "--as-json", "--save", str(tmp_path / "all")]
    )
    main(["query_exchange", data_dir, "--as-json", "--save", str(tmp_path / "none")])
    assert json.loads(spark.read.parquet(str(tmp_path / "all")).first().response) == [
        ["bybit", "2025-03-01 00:00:00.000000", 0.5, 2, "2024-03-01 00:00:00.000000"],
        ["bybit", "2024-03-01 00:00:00.000000", 1, None, "2024-03-01 00:00:00.000000"],
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "none"))) == [("[]",)]


def test_trade_pages_support_market_filter_and_field_selection(spark, tmp_path):
    markets = [{}, {"symbol": "ETHUSD"}, {"exchange_name": "bitmex"}]
    trades = [
        make_trade(n, utc_time(), "Buy", 1, **market)
        for n, market in enumerate(markets)
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    recent_path = str(tmp_path / "recent")
    query_path = str(tmp_path / "queried")
    main(
        [
            "recent_trades_page",
            data_dir,
            "--exchange=bybit",
            "--symbol=ETHUSD",
            "--save",
            recent_path,
        ]
    )
    main(["trades_page_query", data_dir, "--fields", "price", "--save", query_path])
    assert collect_rows(spark.read.parquet(recent_path), "trade_id") == [(1,)]
    assert collect_rows(spark.read.parquet(query_path)) == [
        ("bitmex", "BTCUSD", 2, utc_time(), 100)
    ]


def test_naive_timestamp_is_parsed_as_kst():
    args = parse_args(
        "ingest_taker_volume", "data", "--strict", "--created-at", "2024-03-01T00:05"
    )
    assert (args.strict, args.created_at, args.dedup) == (True, utc_time(5), "id")


def test_invalid_choice_is_rejected():
    with pytest.raises(SystemExit):
        parse_args("ingest_taker_volume", "data", "--align", "nearest")
