"""Per-market taker flow analytics on the trade archive: prices, trade sizes and orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import HOUR, MINUTE, kst_day, kst_period
from takerflow.functions.numbers import (
    floor_div,
    is_positive_finite,
    zero_if_missing,
    sum_where,
    has_multiple_values,
)
from takerflow.functions.sides import imbalance, is_buy, is_sell
from takerflow.operators.joins import lookup_join
from takerflow.operators.ordering import (
    id_block,
    with_running_sums,
    exact_quantiles,
    with_quantile_blocks,
)
from takerflow.operators.trades import (
    dedup_trades,
    get_positive_qty_trades,
    get_taker_trades,
)
from takerflow.schemas import BUY_VOLUME, MARKET_KEY, SELL_VOLUME
from takerflow.workspace import materialize

BASIS_POINTS = 10_000


def build_candles(archive: DataFrame) -> DataFrame:
    """Build one-minute OHLCV candles with VWAP and taker buy and sell volume."""
    priced_trades = archive.filter(is_positive_finite("price"))
    trades = dedup_trades(
        priced_trades, "time_utc", "side", "price", zero_if_missing("qty").alias("qty")
    )
    aggs = {
        "open_price": _first_price(),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "close_price": _last_price(),
        "volume": F.sum("qty"),
        BUY_VOLUME: sum_where(is_buy(), "qty"),
        SELL_VOLUME: sum_where(is_sell(), "qty"),
        "vwap": F.try_divide(F.sum(F.col("price") * F.col("qty")), F.sum("qty")),
    }
    candles = trades.groupBy(_minute(), *MARKET_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return candles.select(*MARKET_KEY, "minute_kst", *aggs)


def detect_sweeps(archive: DataFrame) -> DataFrame:
    """Find taker orders with multiple fills, inferred from trades sharing a timestamp and side."""
    valid_price = F.when(is_positive_finite("price"), F.col("price"))
    orders = (
        get_taker_trades(archive, "price")
        .groupBy(*MARKET_KEY, "time_utc", "side")
        .agg(
            F.count("*").alias("fills"),
            F.min("trade_id").alias("first_trade_id"),
            F.max("trade_id").alias("last_trade_id"),
            F.sum("qty").alias("volume"),
            F.min(valid_price).alias("low_price"),
            F.max(valid_price).alias("high_price"),
        )
    )
    return orders.filter(F.col("fills") > 1)


def split_volume_by_trade_size(archive: DataFrame, percentile: int = 99) -> DataFrame:
    """Aggregate hourly taker volume, split at an exact percentile of each market's trade sizes."""
    hour = kst_period("time_utc", HOUR).alias("hour_kst")
    size_counts = materialize(
        get_positive_qty_trades(archive)
        .groupBy(*MARKET_KEY, hour, "side", "qty")
        .count()
    )
    thresholds = exact_quantiles(
        size_counts,
        MARKET_KEY,
        "qty",
        lambda total: [floor_div(total * percentile + 99, 100)],
    ).select(*MARKET_KEY, F.col("qty").alias("threshold_qty"))
    is_large = F.col("qty") > F.col("threshold_qty")
    volume = F.col("qty") * F.col("count")
    return (
        lookup_join(size_counts, thresholds, MARKET_KEY)
        .groupBy(*MARKET_KEY, "hour_kst", "threshold_qty")
        .agg(
            F.sum(F.when(is_large, F.col("count")).otherwise(0)).alias("large_trades"),
            sum_where(is_large & is_buy(), volume).alias("large_buy"),
            sum_where(is_large & is_sell(), volume).alias("large_sell"),
            sum_where(~is_large & is_buy(), volume).alias("other_buy"),
            sum_where(~is_large & is_sell(), volume).alias("other_sell"),
        )
    )


def build_equal_volume_bars(archive: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Bucket each market's daily trades into roughly equal-volume bars. Trades are never split."""
    day_key = [*MARKET_KEY, "day_kst"]
    trades = with_quantile_blocks(
        get_positive_qty_trades(archive).withColumn("day_kst", kst_day("time_utc")),
        F.unix_micros("time_utc"),
        tie=id_block("trade_id"),
        spread_like=archive,
    )
    running_sums = with_running_sums(
        trades,
        day_key,
        ["time_utc", "trade_id"],
        {"earlier": F.col("qty")},
        inclusive=False,
    )
    bucket = (
        F.floor(num_buckets * F.col("earlier") / F.col("earlier_total")).cast("int") + 1
    )
    return running_sums.groupBy(
        *day_key, F.least(bucket, F.lit(num_buckets)).alias("bucket_no")
    ).agg(
        F.min("time_utc").alias("first_time"),
        F.max("time_utc").alias("last_time"),
        F.count("*").alias("trade_count"),
        sum_where(is_buy(), "qty").alias(BUY_VOLUME),
        sum_where(is_sell(), "qty").alias(SELL_VOLUME),
    )


def fit_price_impact(archive: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a per-market OLS regression of one-minute log returns (bps) on taker imbalance."""
    points = (
        get_positive_qty_trades(archive.filter(is_positive_finite("price")), "price")
        .groupBy(_minute(), *MARKET_KEY)
        .agg(
            F.count("*").alias("trades"),
            imbalance(sum_where(is_buy(), "qty"), sum_where(is_sell(), "qty")).alias(
                "x"
            ),
            (BASIS_POINTS * F.log(_last_price() / _first_price())).alias("y"),
        )
        .filter(F.col("trades") > 1)
    )
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    r_squared = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    fits = points.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("point_count"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        F.when(has_multiple_values("y"), r_squared).alias("r_squared"),
        has_multiple_values("x").alias("x_varies"),
    )
    return fits.filter((F.col("point_count") >= min_points) & F.col("x_varies")).drop(
        "x_varies"
    )


def _minute() -> Column:
    return kst_period("time_utc", MINUTE).alias("minute_kst")


def _first_price() -> Column:
    return F.min_by("price", F.struct("time_utc", "trade_id"))


def _last_price() -> Column:
    return F.max_by("price", F.struct("time_utc", "trade_id"))
