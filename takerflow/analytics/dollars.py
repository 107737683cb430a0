"""Taker volume normalized to USD for aggregation and comparison across exchanges and symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.exchanges import exchange_has
from takerflow.functions.clock import HOUR, MINUTE, kst_day, kst_period, shift_minutes
from takerflow.functions.numbers import is_positive_finite, sum_where
from takerflow.functions.sides import has_side, is_buy, is_sell
from takerflow.operators.joins import lookup_join
from takerflow.operators.ordering import top_k_per_group
from takerflow.operators.trades import dedup_trades
from takerflow.workspace import materialize

SIDE_USD_COLUMNS = ("taker_buy_usd", "taker_sell_usd")


def get_usd_trades(archive: DataFrame) -> DataFrame:
    """Return deduplicated taker trades with positive, finite ``usd``, with few markets per partition."""
    is_qty_in_coins = exchange_has(lambda exchange: exchange.qty_in_coins)
    usd = F.when(is_qty_in_coins, F.col("price") * F.col("qty")).otherwise(F.col("qty"))
    valid_trades = archive.withColumn("usd", usd).filter(
        has_side() & is_positive_finite("usd")
    )
    return dedup_trades(valid_trades, "time_utc", "side", "usd", in_order=True)


def compute_minute_volume(archive: DataFrame) -> DataFrame:
    """Sum USD taker volume across exchanges for each symbol and minute with trades."""
    minute = kst_period("time_utc", MINUTE).alias("minute_kst")
    volumes = (
        get_usd_trades(archive)
        .groupBy("symbol", minute, "exchange_name")
        .agg(*_sum_usd_by_side())
    )
    return volumes.groupBy("symbol", "minute_kst").agg(
        *(F.sum(name).alias(name) for name in SIDE_USD_COLUMNS),
        F.count("*").cast("int").alias("exchange_count"),
    )


def compute_exchange_shares(archive: DataFrame) -> DataFrame:
    """Compute each exchange's share of a symbol's daily volume and the buy share of its own volume."""
    day = kst_day("time_utc").alias("day_kst")
    daily_volumes = (
        get_usd_trades(archive)
        .groupBy("symbol", day, "exchange_name")
        .agg(
            F.sum("usd").alias("usd_volume"),
            (sum_where(is_buy(), "usd") / F.sum("usd")).alias("buy_share"),
        )
    )
    total_volume = F.sum("usd_volume").over(Window.partitionBy("symbol", "day_kst"))
    return daily_volumes.withColumn(
        "exchange_share", F.col("usd_volume") / total_volume
    )


def rank_top_symbols(archive: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each hour's top symbols by USD volume, with their rank in the previous hour.

    This avoids a full sort of each hour's symbols. The previous rank is needed only for the top
    symbols, so it is computed by counting the symbols that ranked ahead of them.
    """
    hour = kst_period("time_utc", HOUR).alias("hour_kst")
    volumes = materialize(
        get_usd_trades(archive).groupBy(hour, "symbol").agg(*_sum_usd_by_side())
    )
    sort_key = F.struct((-sum(map(F.col, SIDE_USD_COLUMNS))).alias("deficit"), "symbol")
    top_symbols = top_k_per_group(volumes, ["hour_kst"], [sort_key], top_k, "rank_no")

    previous_hour = volumes.select(
        shift_minutes("hour_kst", 60).alias("hour_kst"),
        "symbol",
        sort_key.alias("standing"),
    )
    join_keys = ["hour_kst", "symbol"]
    previous_sort_keys = previous_hour.select(
        "hour_kst", F.col("standing").alias("rival")
    )
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            previous_hour.join(top_symbols, join_keys, "left_semi"),
            ["hour_kst"],
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank_no"))
    )
    return top_symbols.join(previous_ranks, join_keys, "left").select(
        "hour_kst", "rank_no", "symbol", *SIDE_USD_COLUMNS, "previous_rank_no"
    )


def _sum_usd_by_side() -> list[Column]:
    side_filters = zip((is_buy(), is_sell()), SIDE_USD_COLUMNS, strict=True)
    return [sum_where(condition, "usd").alias(name) for condition, name in side_filters]
