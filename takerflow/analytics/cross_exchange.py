"""Cross-exchange comparisons for each symbol."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from takerflow.exchanges import EXCHANGE_NAMES
from takerflow.functions.clock import HOUR, MINUTE, SECOND, kst_period
from takerflow.functions.numbers import (
    floor_div,
    is_positive_finite,
    has_multiple_values,
)
from takerflow.functions.sides import has_side, imbalance
from takerflow.operators.ordering import (
    BLOCK,
    with_running_maxima,
    with_running_sums,
    with_day_blocks,
    with_minute_window,
)
from takerflow.operators.sizing import estimate_num_tasks
from takerflow.operators.trades import dedup_trades
from takerflow.schemas import BAR_KEY, BUY_VOLUME, MARKET_KEY, SELL_VOLUME, VOLUMES
from takerflow.workspace import materialize

QUOTE_LIFETIMES_PER_BLOCK = 10


def pivot_by_exchange(bars: DataFrame) -> DataFrame:
    """Pivot volumes by exchange into one row per symbol and minute, with nulls for missing bars."""
    volume_cols = (
        _max_for_exchange(name, F.col(volume)).alias(f"{name}_{side}")
        for name in EXCHANGE_NAMES
        for side, volume in (("buy", BUY_VOLUME), ("sell", SELL_VOLUME))
    )
    exchange_count = F.count("*").cast("int").alias("exchange_count")
    return bars.groupBy("symbol", "minute_kst").agg(*volume_cols, exchange_count)


def compute_lead_lag_correlation(
    bars: DataFrame, max_lag: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Correlate one exchange's taker imbalance with another's ``lag_minutes`` later, per symbol."""
    lags = range(-max_lag, max_lag + 1)
    exchange_pairs = list(combinations(sorted(EXCHANGE_NAMES), 2))
    imbalances = bars.groupBy("symbol", "minute_kst").agg(
        *(
            _max_for_exchange(name, imbalance(*VOLUMES)).alias(name)
            for name in EXCHANGE_NAMES
        )
    )

    def build_lagged_pairs(ordered_window: WindowSpec) -> dict[str, Column]:
        observations = (
            F.struct(
                F.lit(a).alias("exchange_a"),
                F.lit(b).alias("exchange_b"),
                F.lit(lag).alias("lag_minutes"),
                F.col(a).alias("x"),
                F.max(b).over(ordered_window.rangeBetween(lag, lag)).alias("y"),
            )
            for a, b in exchange_pairs
            for lag in lags
        )
        return {"observations": F.array(*observations)}

    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        with_minute_window(
            imbalances, ["symbol"], build_lagged_pairs, before=max_lag, after=max_lag
        )
        .select("symbol", F.inline("observations"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("symbol", "exchange_a", "exchange_b", "lag_minutes")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                has_multiple_values("x") & has_multiple_values("y"), correlation
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def detect_outages(
    archive: DataFrame, min_minutes: int = 3, least_trades: int = 10
) -> DataFrame:
    """Find gaps in a market's trades during which its symbol kept trading on other exchanges.

    Only the first and last trade in each market and minute can bound a gap. Each is annotated with
    the symbol's cumulative trade count, so the count during a gap is the difference of the two.
    """
    minute = kst_period("time_utc", MINUTE).alias("minute_kst")
    trades = dedup_trades(
        archive, minute, "time_utc", together=["symbol", "minute_kst"]
    )
    timestamp_counts = trades.groupBy(*BAR_KEY, "time_utc").count()
    minute_window = Window.partitionBy("minute_kst", "symbol").orderBy(
        F.unix_micros("time_utc")
    )
    prior_count = F.sum("count").over(
        minute_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_count = F.sum("count").over(minute_window)
    minute_bounds = materialize(
        timestamp_counts.withColumns(
            {"before": F.coalesce(prior_count, F.lit(0)), "through": running_count}
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("count").alias("count"),
            F.min("time_utc").alias("first_time"),
            F.min("before").alias("before_first"),
            F.max("time_utc").alias("last_time"),
            F.max("through").alias("through_last"),
        )
    )
    num_partitions = estimate_num_tasks(archive.sparkSession, minute_bounds.count())
    symbol_days = with_day_blocks(minute_bounds).repartition(
        num_partitions, "symbol", BLOCK
    )
    running_totals = with_running_sums(
        symbol_days,
        ["symbol"],
        ["minute_kst"],
        {"earlier": F.col("count")},
        inclusive=False,
    )
    # Within a minute, only the first market's running sum excludes all of that minute's trades.
    minute_offset = F.min("earlier").over(
        Window.partitionBy("symbol", BLOCK, "minute_kst")
    )
    with_offsets = materialize(running_totals.withColumn("earlier", minute_offset))
    market_days = with_offsets.repartition(num_partitions, *reversed(MARKET_KEY), BLOCK)
    last_trade = F.struct(
        "last_time", (F.col("earlier") + F.col("through_last")).alias("trades")
    )
    lagged = with_running_maxima(
        market_days,
        MARKET_KEY,
        ["minute_kst"],
        {"previous": last_trade},
        inclusive=False,
    )
    trades_in_gap = F.col("earlier") + F.col("before_first") - F.col("previous.trades")
    gaps = lagged.select(
        *MARKET_KEY,
        F.col("previous.last_time").alias("silent_from"),
        F.col("first_time").alias("silent_until"),
        trades_in_gap.alias("trades_elsewhere"),
    )
    duration_us = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return gaps.filter(
        (duration_us >= min_minutes * MINUTE)
        & (F.col("trades_elsewhere") >= least_trades)
    )


def compute_price_premium(
    archive: DataFrame, benchmark: str = "binance", max_age_s: int = 60
) -> DataFrame:
    """Compute the hourly mean ratio of other exchanges' taker prices to the last fresh benchmark price.

    This is an as-of join that sorts benchmark and non-benchmark trades together. Trades are
    pre-aggregated by timestamp and partitioned into short time blocks, with trailing benchmark prices
    replicated into the next block. This bounds each sort regardless of a symbol's history or volume.
    """
    max_age_us = max_age_s * SECOND
    block_width_us = QUOTE_LIFETIMES_PER_BLOCK * max_age_us
    is_benchmark = F.col("exchange_name") == benchmark
    valid_trades = archive.filter(
        is_positive_finite("price") & (is_benchmark | has_side())
    )
    side = F.when(~is_benchmark, F.col("side")).alias("side")
    timestamp_stats = (
        dedup_trades(valid_trades, "time_utc", side, "price")
        .groupBy(*MARKET_KEY, "side", "time_utc")
        .agg(
            F.count("*").alias("trades"),
            F.sum("price").alias("price_sum"),
            F.max_by("price", "trade_id").alias("last_price"),
        )
    )
    time_us = F.unix_micros("time_utc")
    expiry_us = F.when(is_benchmark, time_us + max_age_us).otherwise(time_us)
    blocks = F.sequence(
        floor_div(time_us, block_width_us), floor_div(expiry_us, block_width_us)
    )
    asof_window = Window.partitionBy("block", "symbol").orderBy("time_utc")
    with_quotes = timestamp_stats.withColumn("block", F.explode(blocks)).withColumns(
        {
            "quoted_at": F.max(F.when(is_benchmark, time_us)).over(asof_window),
            "quote": F.last(
                F.when(is_benchmark, F.col("last_price")), ignorenulls=True
            ).over(asof_window),
        }
    )
    is_fresh = time_us - F.col("quoted_at") <= max_age_us
    matched_count = F.sum(F.when(is_fresh, F.col("trades")).otherwise(0))
    ratio_sum = F.sum(F.when(is_fresh, F.col("price_sum") / F.col("quote")))
    return (
        with_quotes.filter(~is_benchmark)
        .groupBy(*MARKET_KEY, "side", kst_period("time_utc", HOUR).alias("hour_kst"))
        .agg(
            F.sum("trades").alias("trade_count"),
            matched_count.alias("matched_trades"),
            F.try_divide(ratio_sum, matched_count).alias("mean_price_ratio"),
        )
    )


def _max_for_exchange(name: str, value: Column) -> Column:
    return F.max(F.when(F.col("exchange_name") == name, value))
