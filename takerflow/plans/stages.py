"""Individual pipeline stages, from raw exchange responses to served bars.

Use these to inspect intermediate results when debugging an unexpected value.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.analytics.collection import compute_poll_progress
from takerflow.exchanges import (
    ALL_EXCHANGES,
    exchange_code,
    exchange_has,
    exchange_name_from_code,
)
from takerflow.functions import clock
from takerflow.functions.numbers import is_malformed_number, parse_number
from takerflow.functions.sides import side_from_flag, side_from_label
from takerflow.jobs.backfill import number_newest_first
from takerflow.jobs.ingest import append_polled_runs
from takerflow.operators import bars, trades, versions
from takerflow.operators.constraints import with_exchange_name
from takerflow.operators.decode import filter_accepted_trades, decode_records
from takerflow.schemas import DAY, MARKET_KEY, POLLED_RUN_KEY, VOLUMES
from takerflow.serving import newest
from takerflow.serving.responses import bar_as_json, extract_bar_fields
from takerflow.sources.bar_store import open_store, read_dated_bars, read_stored_bars
from takerflow.sources.payloads import read_payloads
from takerflow.sources.tables import read_table, union_all
from takerflow.sources.trade_store import read_trades
from takerflow.workspace import new_run_name, resolve_output_folder

RECORD_KEY = ("poll_id", "record_no")
DELIVERY_KEY = ("run_id", "poll_no", "trade_id")
TRADE_FIELDS = ("symbol", "trade_id", "time_utc", "time_kst", "side", "price", "qty")
SECONDS_PER_DAY = clock.DAY // clock.SECOND


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the poll responses and drop exact duplicates."""
    return read_table(spark, data_dir, "payloads").distinct()


def tag_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response's exchange code; null for an unknown exchange."""
    payloads = read_table(spark, data_dir, "payloads")
    return payloads.select("poll_id", "exchange_name", exchange_code().alias("exch_id"))


def decode_binance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Binance responses and return the valid trades."""
    decoded = _read_accepted_trades(
        spark, data_dir, F.col("exchange_name") == "binance"
    )
    return decoded.select(*RECORD_KEY, *TRADE_FIELDS, "quote_qty")


def decode_bitmex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode BitMEX responses and return the valid trades."""
    decoded = _read_accepted_trades(spark, data_dir, F.col("exchange_name") == "bitmex")
    return decoded.select(*RECORD_KEY, *TRADE_FIELDS)


def decode_bybit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Bybit responses and return the valid trades."""
    decoded = _read_accepted_trades(spark, data_dir, F.col("exchange_name") == "bybit")
    return decoded.select(*RECORD_KEY, *TRADE_FIELDS)


def time_from_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw epoch-millisecond times with their parsed timestamps (null if malformed)."""
    decoded = _read_decoded_records(
        spark, data_dir, exchange_has(lambda exchange: exchange.epoch_time)
    )
    return decoded.select(*RECORD_KEY, "time_text", "time_utc")


def time_from_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ISO time strings with their parsed timestamps (null if malformed)."""
    decoded = _read_decoded_records(
        spark, data_dir, exchange_has(lambda exchange: not exchange.epoch_time)
    )
    return decoded.select(*RECORD_KEY, "time_text", "time_utc")


def time_to_kst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's UTC timestamp with its KST local time."""
    archive = read_trades(spark, data_dir).select(*MARKET_KEY, "trade_id", "time_utc")
    return archive.withColumn("time_kst", clock.to_kst("time_utc"))


def cast_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed quantity of each polled row, flagging malformed values."""
    return read_table(spark, data_dir, "polled_trades").select(
        *DELIVERY_KEY,
        F.col("qty").alias("qty_text"),
        parse_number("qty").alias("qty"),
        is_malformed_number("qty").alias("malformed"),
    )


def taker_side_from_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each polled row's taker side from its ``is_buyer_maker`` flag."""
    side = side_from_flag("is_buyer_maker").alias("taker_side")
    return read_table(spark, data_dir, "polled_trades").select(
        *DELIVERY_KEY, "is_buyer_maker", side
    )


def taker_side_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each polled row's taker side from its ``side`` label."""
    side = side_from_label("side").alias("taker_side")
    return read_table(spark, data_dir, "polled_trades").select(
        *DELIVERY_KEY, "side", side
    )


def project_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid polled rows to the columns needed to build bars."""
    valid_trades = trades.filter_valid_deliveries(
        read_table(spark, data_dir, "polled_trades")
    )
    return valid_trades.select(
        "exch_id", "symbol", "trade_id", "time_kst", "side", "qty"
    )


def join_exchange_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each polled row's exchange name in the exchange dimension table."""
    polled = read_table(spark, data_dir, "polled_trades").select(
        *DELIVERY_KEY, "exch_id"
    )
    return with_exchange_name(polled, read_table(spark, data_dir, "dim_exch"))


def union_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid trades from raw payloads and polled pages, with null for missing columns."""
    common_columns = (*POLLED_RUN_KEY, "trade_id", "time_kst", "side", "qty")
    decoded = filter_accepted_trades(decode_records(read_payloads(spark, data_dir)))
    polled = trades.filter_valid_deliveries(
        read_table(spark, data_dir, "polled_trades")
    )
    return union_all(
        [
            decoded.select(*common_columns, "poll_id", "price"),
            polled.select(*common_columns, "poll_no"),
        ]
    )


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades within each run and count how many times each was delivered."""
    deduplicated = trades.dedup_polled(
        read_table(spark, data_dir, "polled_trades"), POLLED_RUN_KEY
    )
    return deduplicated.select(
        *POLLED_RUN_KEY, "trade_id", "time_kst", "side", "qty", "deliveries"
    )


def count_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative count of distinct trades after each poll."""
    progress = compute_poll_progress(read_table(spark, data_dir, "polled_trades"))
    return progress.select("run_id", "poll_no", "total_trades")


def sort_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the archived trades within each market, newest first."""
    numbered = number_newest_first(read_trades(spark, data_dir))
    return numbered.select(*MARKET_KEY, "trade_id", "row_no")


def minute_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and trade count by run, traded minute and side."""
    return bars.aggregate_runs_by_minute(read_table(spark, data_dir, "polled_trades"))


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's buy and sell series, zero-filling minutes without trades."""
    return bars.build_side_series(minute_sum(spark, data_dir), POLLED_RUN_KEY)


def align_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's bars for the minutes where its buy and sell series overlap."""
    return bars.align_by_time(minute_sum(spark, data_dir), POLLED_RUN_KEY)


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars by pairing each run's nth buy and sell minutes, as the legacy collector does."""
    return bars.align_by_position(minute_sum(spark, data_dir), POLLED_RUN_KEY)


def project_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project bars from known exchanges to the stored schema, without the load timestamp."""
    exchange_name = exchange_name_from_code(F.col("exch_id")).alias("exchange_name")
    projected = align_by_time(spark, data_dir).select(
        exchange_name, "symbol", "minute_kst", *VOLUMES
    )
    return projected.filter(F.col("exchange_name").isNotNull())


def stamp_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a load timestamp to each run's bars, using the time of the run's last poll."""
    polled = read_table(spark, data_dir, "polled_trades")
    return bars.with_last_poll_time(align_by_time(spark, data_dir), polled)


def taker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-filled bars for every market from the trade archive, without storing them."""
    return bars.build_bars_from_archive(read_trades(spark, data_dir))


def append_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Append the polled runs missing from the store in one load, and return the stored volumes."""
    output_path = resolve_output_folder(spark, output_dir)
    store = open_store(spark, output_path)
    add_created_at = partial(bars.stamp_created_at, created_at=created_at)
    polled = read_table(spark, data_dir, "polled_trades")
    append_polled_runs(
        polled, store, f"{output_path}/rejected_polled_trades", add_created_at
    )
    return store.read().drop("created_at")


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored rows, including duplicates and stale versions."""
    return read_stored_bars(spark, data_dir)


def in_duplicate_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that share a bar key (market and minute) with another row."""
    return duplicate_rows(spark, data_dir).drop("row_count")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a duplicated bar key, along with the row count for that key."""
    return versions.find_duplicate_rows(read_stored_bars(spark, data_dir))


def latest_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load timestamp for each duplicated bar key."""
    return versions.get_latest_load_times(read_stored_bars(spark, data_dir))


def stale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows superseded by a later load of the same bar."""
    return (
        versions.mark_stale(read_stored_bars(spark, data_dir))
        .filter("stale")
        .drop("stale")
    )


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct minutes and load timestamps that a cleanup would delete."""
    return versions.get_distinct_versions(stale_versions(spark, data_dir))


def delete_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would remain after deleting stale versions (dry run)."""
    return (
        versions.mark_stale(read_stored_bars(spark, data_dir))
        .filter("NOT stale")
        .drop("stale")
    )


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single row per bar key that compaction would keep (dry run)."""
    return versions.keep_latest(read_stored_bars(spark, data_dir))


def time_from_epoch_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's time range from epoch seconds to KST local time."""
    return read_table(spark, data_dir, "api_requests").select(
        "request_id",
        clock.to_kst(clock.from_epoch_seconds("from_s")).alias("from_kst"),
        clock.to_kst(clock.from_epoch_seconds("to_s")).alias("to_kst"),
    )


def select_exchange(
    spark: SparkSession, data_dir: str, exchange: str = "binance"
) -> DataFrame:
    """Return the stored rows in scope for a request to the given exchange."""
    return newest.select_exchange(read_stored_bars(spark, data_dir), exchange)


def union_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored rows in scope for an ``all_exchange`` request."""
    return select_exchange(spark, data_dir, ALL_EXCHANGES)


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    from_s: int | None = None,
    to_s: int | None = None,
) -> DataFrame:
    """Return the stored rows whose minute starts within an inclusive range of epoch seconds.

    If both bounds are omitted, use the 24 hours up to the latest stored minute.
    """
    stored_bars = read_dated_bars(spark, data_dir)
    if from_s is None and to_s is None:
        latest_minute_s = F.unix_seconds(clock.from_kst(F.max("minute_kst")))
        from_s, to_s = stored_bars.select(
            latest_minute_s - SECONDS_PER_DAY, latest_minute_s
        ).first()
    return stored_bars.filter(newest.in_time_range(stored_bars, from_s, to_s)).drop(DAY)


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored row's minute to the second and its load timestamp to the microsecond."""
    return read_stored_bars(spark, data_dir).select(
        *MARKET_KEY,
        clock.format_seconds("minute_kst").alias("minute_text"),
        clock.format_micros(clock.to_kst("created_at")).alias("created_text"),
    )


def export_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each stored row's symbol and bar array as JSON Lines, then read the output back."""
    export_path = (
        f"{resolve_output_folder(spark, output_dir)}/json_bars/{new_run_name()}"
    )
    json_prefix = F.rtrim(
        F.to_json(F.struct("symbol"), {"ignoreNullFields": "false"}), F.lit("}")
    )
    line = F.concat(json_prefix, F.lit(',"bar":'), bar_as_json(), F.lit("}"))
    read_stored_bars(spark, data_dir).select(line).write.text(export_path)
    lines = spark.read.schema("symbol string, bar variant").json(
        export_path, mode="FAILFAST"
    )
    return lines.select("symbol", *extract_bar_fields("bar"))


def _read_decoded_records(
    spark: SparkSession, data_dir: str, wanted: Column
) -> DataFrame:
    """Decode the distinct polls matching ``wanted``, including their invalid records."""
    polls = read_payloads(spark, data_dir).filter(wanted).distinct()
    return decode_records(polls).filter(F.col("record_no") > 0)


def _read_accepted_trades(
    spark: SparkSession, data_dir: str, wanted: Column
) -> DataFrame:
    return filter_accepted_trades(_read_decoded_records(spark, data_dir, wanted))
