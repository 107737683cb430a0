"""Per-market taker flow indicators.

Input ``bars`` must have one row per market and minute and no null volumes (see ``get_current_bars``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from takerflow.functions.clock import MINUTE, minute_number, period_start
from takerflow.functions.sides import BUY, SELL
from takerflow.operators.ordering import (
    BLOCK,
    block_window,
    with_running_sums,
    with_day_blocks,
    with_minute_window,
)
from takerflow.schemas import BAR_KEY, BUY_VOLUME, MARKET_KEY, SELL_VOLUME, VOLUMES

EMA_BARS = 20
EMA_WEIGHT = 2 / (EMA_BARS + 1)
EMA_DECAY = 1 - EMA_WEIGHT
EMA_SOURCE_COLUMNS = {"smoothed_buy": BUY_VOLUME, "smoothed_sell": SELL_VOLUME}


def resample_bars(
    bars: DataFrame, intervals: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample bars to each interval (in minutes) by summing. Intervals should divide a day evenly."""
    start = period_start("minute_kst", F.col("width_minutes").cast("bigint") * MINUTE)
    return (
        bars.withColumn("width_minutes", F.explode(F.lit(list(intervals))))
        .groupBy(*MARKET_KEY, "width_minutes", start.alias("start_kst"))
        .agg(
            *(F.sum(name).alias(name) for name in VOLUMES),
            F.count("*").alias("bar_count"),
        )
    )


def compute_rolling_ratio(bars: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute the buy/sell volume ratio per minute and over a trailing window including that minute."""

    def build_rolling_totals(ordered_window: WindowSpec) -> dict[str, Column]:
        window = ordered_window.rangeBetween(1 - window_minutes, 0)
        return {
            "window_bars": F.count("*").over(window),
            "window_buy": F.sum(BUY_VOLUME).over(window),
            "window_sell": F.sum(SELL_VOLUME).over(window),
        }

    return with_minute_window(
        bars, MARKET_KEY, build_rolling_totals, before=window_minutes - 1
    ).select(
        *BAR_KEY,
        F.try_divide(BUY_VOLUME, SELL_VOLUME).alias("minute_ratio"),
        "window_bars",
        "window_buy",
        "window_sell",
        F.try_divide("window_buy", "window_sell").alias("window_ratio"),
    )


def compute_cumulative_delta(bars: DataFrame) -> DataFrame:
    """Compute volume delta (buy minus sell) per bar, with all-time and day-to-date running totals."""
    net = F.col("net_volume")
    deltas = with_day_blocks(
        bars.withColumn("net_volume", F.col(BUY_VOLUME) - F.col(SELL_VOLUME))
    )
    intraday_net = F.sum(net).over(block_window(MARKET_KEY).orderBy("minute_kst"))
    return with_running_sums(
        deltas, MARKET_KEY, ["minute_kst"], {"cumulative_net": net}
    ).select(*BAR_KEY, net, "cumulative_net", intraday_net.alias("day_net"))


def detect_volume_spikes(
    bars: DataFrame, factor: float = 5.0, window_minutes: int = 60, min_bars: int = 15
) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the mean of the preceding window."""

    def build_baseline(ordered_window: WindowSpec) -> dict[str, Column]:
        window = ordered_window.rangeBetween(-window_minutes, -1)
        return {
            "baseline_bars": F.count("*").over(window),
            "baseline_sum": F.sum("volume").over(window),
        }

    volumes = bars.select(
        *BAR_KEY, (F.col(BUY_VOLUME) + F.col(SELL_VOLUME)).alias("volume")
    )
    count = F.col("baseline_bars")
    total = F.col("baseline_sum")
    return (
        with_minute_window(volumes, MARKET_KEY, build_baseline, before=window_minutes)
        .filter(
            (count >= min_bars)
            & (total > 0)
            & (F.col("volume") * count > factor * total)
        )
        .select(*BAR_KEY, "volume", count, (total / count).alias("baseline_mean"))
    )


def find_streaks(bars: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find streaks of consecutive minutes in which the same side had the higher volume."""
    buy, sell = map(F.col, VOLUMES)
    series_key = [*MARKET_KEY, "leading_side"]
    leading_side = F.when(buy > sell, BUY).otherwise(SELL)
    labeled = bars.filter(buy != sell).withColumn("leading_side", leading_side)
    numbered = with_running_sums(
        with_day_blocks(labeled), series_key, ["minute_kst"], {"led_so_far": F.lit(1)}
    )
    # Gaps and islands: the minute number minus the per-side row number is constant within a streak.
    streak_id = (minute_number("minute_kst") - F.col("led_so_far")).alias("streak")
    streaks = numbered.groupBy(*series_key, streak_id).agg(
        F.min("minute_kst").alias("first_minute_kst"),
        F.max("minute_kst").alias("last_minute_kst"),
        F.count("*").alias("streak_minutes"),
        *(F.sum(name).alias(name) for name in VOLUMES),
    )
    return streaks.filter(F.col("streak_minutes") >= min_minutes).select(
        *MARKET_KEY,
        "first_minute_kst",
        "last_minute_kst",
        "leading_side",
        "streak_minutes",
        *VOLUMES,
    )


def compute_volume_ema(bars: DataFrame) -> DataFrame:
    """Compute the 20-bar exponential moving average of each side's volume, skipping missing minutes.

    The recurrence is linear, so each day's EMA is computed independently with a seed of 0. The true
    seed is derived from one summary row per earlier day, then decayed and added to each bar.
    """
    day_window = block_window(MARKET_KEY).orderBy("minute_kst")
    # A day has at most 1,440 bars, so the decay factor stays above 1e-63 and is safe to divide by.
    decay = F.col("fade")
    partial_emas = (
        with_day_blocks(bars)
        .withColumn("fade", F.pow(F.lit(EMA_DECAY), F.row_number().over(day_window)))
        .withColumns(
            {
                name: EMA_WEIGHT * decay * F.sum(F.col(volume) / decay).over(day_window)
                for name, volume in EMA_SOURCE_COLUMNS.items()
            }
        )
    )
    ema_cols = (
        (F.col(name) + decay * F.col(f"start_{name}")).alias(name)
        for name in EMA_SOURCE_COLUMNS
    )
    seeds = _compute_daily_ema_seeds(partial_emas).hint("merge")
    return partial_emas.join(seeds, [*MARKET_KEY, BLOCK]).select(*BAR_KEY, *ema_cols)


def _compute_daily_ema_seeds(partial_emas: DataFrame) -> DataFrame:
    """Compute each day's initial EMA. A market's first day is seeded with its first bar's volume."""
    daily_stats = partial_emas.groupBy(*MARKET_KEY, BLOCK).agg(
        F.min("fade").alias("fade"),
        *(F.max_by(name, "minute_kst").alias(name) for name in EMA_SOURCE_COLUMNS),
        *(F.min_by(name, "minute_kst").alias(name) for name in VOLUMES),
    )
    sorted_days = F.sort_array(
        F.collect_list(F.struct(BLOCK, "fade", *EMA_SOURCE_COLUMNS, *VOLUMES))
    )
    history = F.col("history")

    def build_seeds(name: str) -> Column:
        def append_next_seed(acc: Column, day: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) * day["fade"] + day[name])

        all_but_last = F.slice(history, 1, F.size(history) - 1)
        initial_seed = F.array(history[0][EMA_SOURCE_COLUMNS[name]])
        return F.aggregate(all_but_last, initial_seed, append_next_seed).alias(
            f"start_{name}"
        )

    seeds = F.arrays_zip(
        history[BLOCK].alias(BLOCK), *map(build_seeds, EMA_SOURCE_COLUMNS)
    )
    return (
        daily_stats.groupBy(*MARKET_KEY)
        .agg(sorted_days.alias("history"))
        .select(*MARKET_KEY, F.inline(seeds))
    )
