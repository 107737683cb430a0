"""Jobs and reports on the trade archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from takerflow.analytics import cross_exchange, dollars, sketches, trade_flow
from takerflow.jobs import archiving, backfill
from takerflow.operators.bars import aggregate_archive_by_minute, build_side_series
from takerflow.schemas import DAY, MARKET_KEY
from takerflow.sources.bar_store import BACKFILL_FOLDER, BarStore, open_working_copy
from takerflow.sources.committed import overwrite_table
from takerflow.sources.payloads import read_payloads
from takerflow.sources.trade_store import read_trades, open_writable_archive
from takerflow.workspace import resolve_output_folder


def extend_trade_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new trades from the raw payloads to a copy of the archive and return that copy."""
    folder = resolve_output_folder(spark, output_dir)
    archive = open_writable_archive(spark, data_dir, folder)
    archiving.update_archive(
        read_payloads(spark, data_dir), archive, f"{folder}/unarchived_trades"
    )
    return archive.read().drop(DAY)


def backfill_taker_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Rebuild every market's zero-filled minute bars, overwriting the days they cover."""
    store = BarStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/{BACKFILL_FOLDER}"
    )
    backfill.backfill(read_trades(spark, data_dir), store, created_at)
    return store.read().drop("created_at")


def repair_bars_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile stored bars with trades and append bars for missing or incorrect minutes."""
    store = open_working_copy(spark, data_dir, resolve_output_folder(spark, output_dir))
    return backfill.repair(read_trades(spark, data_dir), store)


def sort_trades_newest_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each market's full deduplicated trade history, sorted newest first."""
    path = f"{resolve_output_folder(spark, output_dir)}/sorted_trades"
    return backfill.write_newest_first(read_trades(spark, data_dir), path)


def zero_filled_side_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled minute series per taker side, even if the other side has no trades."""
    return build_side_series(
        aggregate_archive_by_minute(read_trades(spark, data_dir)), MARKET_KEY
    )


def candles_with_taker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price candles with taker volumes, for comparing order flow with price."""
    return trade_flow.build_candles(read_trades(spark, data_dir))


def taker_order_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect taker orders that filled multiple resting orders at once."""
    return trade_flow.detect_sweeps(read_trades(spark, data_dir))


def large_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly taker volume between each market's largest 1% of trades and the rest."""
    return trade_flow.split_volume_by_trade_size(read_trades(spark, data_dir))


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50 roughly equal-volume bars per market and day, to compare busy and quiet periods."""
    return trade_flow.build_equal_volume_bars(read_trades(spark, data_dir))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's one-minute price impact as a function of taker imbalance."""
    return trade_flow.fit_price_impact(read_trades(spark, data_dir))


def usd_taker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD taker volume per symbol and minute, summed across exchanges."""
    return dollars.compute_minute_volume(read_trades(spark, data_dir))


def exchange_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's daily share of USD taker volume per symbol."""
    return dollars.compute_exchange_shares(read_trades(spark, data_dir))


def top_symbols_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by USD taker volume for each hour."""
    return dollars.rank_top_symbols(read_trades(spark, data_dir))


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages as gaps in one exchange's trades while the symbol traded elsewhere."""
    return cross_exchange.detect_outages(read_trades(spark, data_dir))


def cross_exchange_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium takers pay on other exchanges over the prevailing binance price."""
    return cross_exchange.compute_price_premium(read_trades(spark, data_dir))


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the archive's distinct trade count."""
    path = f"{resolve_output_folder(spark, output_dir)}/trade_sketches"
    daily_sketches = overwrite_table(
        sketches.build_daily_trade_sketches(read_trades(spark, data_dir)), path
    )
    return sketches.estimate_distinct_trades(daily_sketches)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade size per market and taker side."""
    return sketches.estimate_size_quantiles(read_trades(spark, data_dir))


def approx_frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each exchange's most frequent trade sizes, which risk false duplicates without an id."""
    return sketches.find_frequent_sizes(read_trades(spark, data_dir))
