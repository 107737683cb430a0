"""Trade distribution statistics based on compact, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName
from takerflow.functions.clock import from_kst, kst_day, seconds_between
from takerflow.functions.numbers import is_positive_finite
from takerflow.operators.joins import lookup_join
from takerflow.operators.trades import dedup_trades, get_positive_qty_trades
from takerflow.schemas import MARKET_KEY
from takerflow.workspace import materialize

# 2**16 registers give a standard error of 0.4%.
HLL_REGISTER_BITS = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def build_daily_trade_sketches(archive: DataFrame) -> DataFrame:
    """Count delivered rows and build a HyperLogLog sketch of distinct trades per exchange and day."""
    return archive.groupBy("exchange_name", kst_day("time_utc").alias("day_kst")).agg(
        F.count("*").alias("delivered_rows"),
        F.hll_sketch_agg(F.xxhash64("symbol", "trade_id"), HLL_REGISTER_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate each exchange's distinct trades from daily sketches, per day and for ``all`` days."""
    periods = F.array(F.col("day_kst").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("day_or_all", F.explode(periods))
        .groupBy("exchange_name", "day_or_all")
        .agg(
            F.sum("delivered_rows").alias("delivered_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trades"),
        )
    )


def estimate_size_quantiles(
    archive: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size percentiles per market and taker side."""
    keys = [*MARKET_KEY, "side"]
    estimates = _estimate_quantiles(
        get_positive_qty_trades(archive), keys, "qty", percentiles, 100
    )
    return estimates.toDF(*keys, "pct", "trade_count", "qty_estimate")


def estimate_arrival_delays(
    polled: DataFrame, per_mille: Sequence[int] = (500, 950, 990, 999)
) -> DataFrame:
    """Estimate per-exchange quantiles of trade-to-poll latency in seconds, counting every delivery."""
    delay = seconds_between(from_kst("time_kst"), "polled_at")
    estimates = _estimate_quantiles(polled, ["exch_id"], delay, per_mille, 1000)
    return estimates.toDF("exch_id", "per_mille", "row_count", "delay_s")


def find_frequent_sizes(archive: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find trade sizes that account for at least ``min_percent`` percent of an exchange's trades.

    Counts are exact rather than sketched, since deduplication costs far more than counting.
    """
    trades = dedup_trades(archive.filter(is_positive_finite("qty")), "qty")
    size_counts = materialize(trades.groupBy("exchange_name", "qty").count())
    totals = size_counts.groupBy("exchange_name").agg(
        F.sum("count").alias("trade_count")
    )
    return (
        lookup_join(size_counts, totals, ["exchange_name"])
        .filter(F.col("count") * 100 >= F.col("trade_count") * min_percent)
        .select(
            "exchange_name",
            "qty",
            "trade_count",
            F.col("count").alias("estimated_trades"),
        )
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    levels: Sequence[int],
    scale: int,
) -> DataFrame:
    """Estimate each ``level / scale`` quantile per group, as rows of (keys, level, count, estimate)."""
    probabilities = [level / scale for level in levels]
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias("estimate"),
    )
    pairs = F.arrays_zip(F.lit(list(levels)).alias("part"), "estimate")
    return group_stats.select(*keys, "rows", F.inline(pairs)).select(
        *keys, "part", "rows", "estimate"
    )
