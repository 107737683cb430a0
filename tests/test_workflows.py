"""End-to-end tests that run jobs in sequence on shared directories, as in production."""

import json

import pyarrow.parquet as pq
import pytest

from takerflow.plans import archive, ingest, serving, streams
from takerflow.schemas import BUY_VOLUME
from tests.rows import (
    make_bar,
    make_bar_request,
    group_by_exchange_table,
    utc_time,
    make_payload,
    make_poll,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)

TRADES = [make_trade(1, utc_time(), "Buy", 7), make_trade(2, utc_time(), "Sell", 7)]
PAYLOAD = make_payload("bybit", TRADES)


@pytest.fixture
def data_dir(tmp_path):
    existing_bars = group_by_exchange_table([make_bar(-1, 1, 1), make_bar(0, 2, 2)])
    return write_tables(
        tmp_path / "data", payloads=[make_poll(1, "bybit", PAYLOAD)], **existing_bars
    )


def collect_served_bars(spark, output_dir):
    return collect_rows(
        serving.query_exchange(spark, str(output_dir), "bybit"),
        "minute_kst",
        BUY_VOLUME,
    )


@pytest.mark.parametrize(
    "job", [archive.backfill_taker_volume, streams.stream_ingest_taker_volume]
)
def test_backfilled_and_streamed_bars_are_served(narrow, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data", trades=TRADES, payloads=[make_poll(1, "bybit", PAYLOAD)]
    )
    job(narrow, data_dir, str(tmp_path / "out"))
    assert collect_served_bars(narrow, tmp_path / "out") == [(kst_time(), 7)]


def test_backfill_overwrites_bars_even_with_future_load_timestamps(spark, tmp_path):
    existing_bars = [
        make_bar(-1, 1, 1),
        make_bar(-1, None, 9),
        make_bar(0, 2, 2, loaded=10**8),
        make_bar(1, 3, 3),
    ]
    requests = [make_bar_request(1, "all_exchange"), make_bar_request(2, "Bybit")]
    data_dir = write_tables(
        tmp_path / "data",
        trades=TRADES,
        api_requests=requests,
        **group_by_exchange_table(existing_bars)
    )
    for _ in range(2):
        responses_df = serving.backfill_and_serve(
            spark, data_dir, str(tmp_path / "out")
        )
        rows = collect_rows(responses_df, "request_id", "row_no", BUY_VOLUME, "rebuilt")
        assert sorted(rows) == [(1, 1, 7, True), (1, 2, 1, False)]
    assert collect_served_bars(spark, tmp_path / "out") == [
        (kst_time(1), 3),
        (kst_time(0), 7),
        (kst_time(-1), 1),
    ]


def test_streamed_payloads_are_served_as_json(narrow, tmp_path):
    requests = [
        make_bar_request(1, "bybit"),
        make_bar_request(2, "bitmex"),
        make_bar_request(3, "Bybit"),
    ]
    polls = [make_poll(1, "bybit", PAYLOAD), make_poll(2, "bybit", PAYLOAD)]
    data_dir = write_tables(tmp_path / "data", payloads=polls, api_requests=requests)
    output_dir = tmp_path / "out"
    streams.stream_ingest_and_serve(narrow, data_dir, str(output_dir))

    lines = "".join(
        file.read_text() for file in output_dir.glob("responses/*/part-*")
    ).splitlines()
    responses_by_id = {
        record["request_id"]: record["response"] for record in map(json.loads, lines)
    }
    assert [row[:4] for row in responses_by_id[1]] == [
        ["bybit", "2024-03-01 00:00:00.000000", 7, 7]
    ]
    assert (responses_by_id[2], responses_by_id[3]) == ([], "Nothing to Return")
    for request in requests:
        response_df = serving.query_exchange(
            narrow, str(output_dir), request["exchange_name"], as_json=True
        )
        assert (
            json.loads(response_df.first().response)
            == responses_by_id[request["request_id"]]
        )


def test_archived_responses_are_replayed(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    ingest.archive_payloads(spark, data_dir, output_dir)
    ingest.ingest_taker_volume(spark, output_dir, output_dir, source="archive")
    assert collect_served_bars(spark, output_dir) == [(kst_time(), 7)]


def test_trades_are_written_newest_first_across_files(
    uncoalesced, awkward_dir, tmp_path
):
    sorted_df = archive.sort_trades_newest_first(
        uncoalesced, awkward_dir, str(tmp_path)
    )
    files = sorted(tmp_path.rglob("part-*.parquet"))
    sort_keys = [
        (row["symbol"], row["exchange_name"], row["row_no"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1 and len(sort_keys) == sorted_df.count()
    assert sort_keys == sorted(sort_keys)
