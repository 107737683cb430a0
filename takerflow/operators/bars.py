"""Aggregate trades into one-minute bars.

Trades are aggregated once into *minute sums*: one row per group and traded minute, with each side's
volume and trade count. All later steps use this much smaller dataset. A side's *series* spans its
first through last traded minute, with gaps zero-filled. Bars exist where the two series overlap.

A group (``keys``) is either a market or one collector run on a market. Grouping by run keeps the
downtime between runs from being mistaken for zero volume.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    kst_period,
    minute_number,
    minute_start,
    period_start,
)
from takerflow.functions.numbers import floor_div, zero_if_missing, sum_where
from takerflow.functions.sides import BUY, SELL, has_side, is_buy, is_sell
from takerflow.operators.joins import lookup_join
from takerflow.operators.trades import dedup_polled, get_taker_trades
from takerflow.schemas import (
    BAR_KEY,
    BUY_VOLUME,
    MARKET_KEY,
    POLLED_RUN_KEY,
    SELL_VOLUME,
    VOLUMES,
)
from takerflow.workspace import materialize, repartition_for_expansion


def side_aggregates() -> list[Column]:
    """Return aggregate expressions for each side's volume and trade count."""
    return [
        sum_where(is_buy(), zero_if_missing("qty")).alias(BUY_VOLUME),
        sum_where(is_sell(), zero_if_missing("qty")).alias(SELL_VOLUME),
        F.count_if(is_buy()).alias("buy_count"),
        F.count_if(is_sell()).alias("sell_count"),
    ]


def aggregate_by_minute(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate trades by group, minute and taker side.

    The time column is the first available of ``minute_kst``, ``time_utc`` and ``time_kst``.
    """
    if "minute_kst" in trades.columns:
        minute = F.col("minute_kst")
    elif "time_utc" in trades.columns:
        minute = kst_period("time_utc", MINUTE)
    else:
        minute = period_start("time_kst", MINUTE)
    return (
        trades.filter(has_side())
        .groupBy(*keys, minute.alias("minute_kst"))
        .agg(*side_aggregates())
    )


def aggregate_archive_by_minute(archive: DataFrame) -> DataFrame:
    """Compute minute sums for each market in the trade archive.

    Duplicates of a trade fall in the same minute, so deduplication and aggregation can share one
    shuffle.
    """
    minute = kst_period("time_utc", MINUTE).alias("minute_kst")
    return aggregate_by_minute(
        get_taker_trades(archive, minute, together=BAR_KEY), MARKET_KEY
    )


def aggregate_runs_by_minute(polled_trades: DataFrame) -> DataFrame:
    """Compute minute sums for each run and market in the polled trades."""
    return aggregate_by_minute(
        dedup_polled(polled_trades, POLLED_RUN_KEY), POLLED_RUN_KEY
    )


def get_side_spans(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each side's first and last minute number, for groups with trades on both sides."""
    buy_minute = F.when(F.col("buy_count") > 0, F.col("minute_kst"))
    sell_minute = F.when(F.col("sell_count") > 0, F.col("minute_kst"))
    spans = sums.groupBy(*keys).agg(
        minute_number(F.min(buy_minute)).alias("first_buy"),
        minute_number(F.max(buy_minute)).alias("last_buy"),
        minute_number(F.min(sell_minute)).alias("first_sell"),
        minute_number(F.max(sell_minute)).alias("last_sell"),
    )
    return spans.dropna(subset=["first_buy", "first_sell"])


def get_overlapping_spans(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first`` and ``last`` minute number of each group's buy/sell overlap, if any."""
    spans = get_side_spans(sums, keys).select(
        *keys,
        F.greatest("first_buy", "first_sell").alias("first"),
        F.least("last_buy", "last_sell").alias("last"),
    )
    return spans.filter(F.col("first") <= F.col("last"))


def build_minute_grid(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each span into one ``minute_kst`` row per minute from ``first`` through ``last``.

    Spans are first split by day and repartitioned, so long spans are distributed across tasks.
    """
    first, last = F.col("first"), F.col("last")
    days = F.sequence(
        floor_div(first, MINUTES_PER_DAY), floor_div(last, MINUTES_PER_DAY)
    )
    daily_spans = repartition_for_expansion(
        spans.filter(first <= last).withColumn("day", F.explode(days)), *keys, "day"
    )
    day_start = F.col("day") * MINUTES_PER_DAY
    minute_nums = F.sequence(
        F.greatest(first, day_start), F.least(last, day_start + MINUTES_PER_DAY - 1)
    )
    grid = daily_spans.withColumn("number", F.explode(minute_nums))
    return grid.withColumn("minute_kst", minute_start("number")).drop(
        "first", "last", "day", "number"
    )


def zero_fill_spans(
    sparse: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = VOLUMES,
) -> DataFrame:
    """Return ``value_cols`` for every minute of the spans, using 0 where ``sparse`` has no row."""
    joined = build_minute_grid(spans, keys).join(
        sparse.hint("merge"), ["minute_kst", *keys], "left"
    )
    filled_cols = (F.coalesce(name, F.lit(0)).alias(name) for name in value_cols)
    return joined.select(*keys, "minute_kst", *filled_cols)


def align_by_time(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build zero-filled bars for the minutes where the buy and sell series overlap."""
    sums = materialize(sums)
    return zero_fill_spans(sums, get_overlapping_spans(sums, keys), keys)


def build_bars_from_archive(archive: DataFrame) -> DataFrame:
    """Build zero-filled bars for every market in the trade archive."""
    return align_by_time(aggregate_archive_by_minute(archive), MARKET_KEY)


def pair_sides_by_position(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair the nth minute of each buy series with the nth minute of its sell series.

    Both series are gapless, so the pairing is a constant offset per group and needs no sort.
    ``true_sell_volume`` is the sell volume at the buy minute, or null outside the sell series.
    """
    sums = materialize(sums)
    offset = F.col("first_sell") - F.col("first_buy")
    spans = get_side_spans(sums, keys).withColumns(
        {
            "first": F.col("first_buy"),
            "last": F.least("last_buy", F.col("last_sell") - offset),
        }
    )
    minute_num = minute_number("minute_kst")
    grid = build_minute_grid(spans, keys).select(
        *keys,
        "minute_kst",
        minute_start(minute_num + offset).alias("paired_minute_kst"),
        minute_num.between(F.col("first_sell"), F.col("last_sell")).alias(
            "in_sell_series"
        ),
    )
    sells = sums.select(
        *keys,
        F.col("minute_kst").alias("paired_minute_kst"),
        F.col(SELL_VOLUME).alias("paired"),
    )
    pairs = grid.join(sums.hint("merge"), ["minute_kst", *keys], "left").join(
        sells.hint("merge"), ["paired_minute_kst", *keys], "left"
    )
    return pairs.select(
        *keys,
        "minute_kst",
        "paired_minute_kst",
        zero_if_missing(BUY_VOLUME).alias(BUY_VOLUME),
        zero_if_missing("paired").alias("paired_sell_volume"),
        F.when(F.col("in_sell_series"), zero_if_missing(SELL_VOLUME)).alias(
            "true_sell_volume"
        ),
    )


def align_by_position(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build bars by pairing sides positionally, as the legacy collector does.

    The result is only correct if both sides start in the same minute.
    """
    sell = F.col("paired_sell_volume").alias(SELL_VOLUME)
    return pair_sides_by_position(sums, keys).select(
        *keys, "minute_kst", BUY_VOLUME, sell
    )


def build_side_series(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a zero-filled ``volume`` and ``trade_count`` series for each side independently."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(volume_col).alias("volume"),
            F.col(count_col).alias("trade_count"),
        )
        for side, volume_col, count_col in (
            (BUY, BUY_VOLUME, "buy_count"),
            (SELL, SELL_VOLUME, "sell_count"),
        )
    ]
    series_keys = [*keys, "side"]
    sums = materialize(sums)
    sparse = sums.select(*keys, "minute_kst", F.inline(F.array(*side_structs))).filter(
        "trade_count > 0"
    )
    spans = sparse.groupBy(*series_keys).agg(
        minute_number(F.min("minute_kst")).alias("first"),
        minute_number(F.max("minute_kst")).alias("last"),
    )
    return zero_fill_spans(sparse, spans, series_keys, ["volume", "trade_count"])


def stamp_created_at(bars: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Set the same ``created_at`` load timestamp on all bars, defaulting to the current time."""
    return bars.withColumn("created_at", F.lit(created_at or datetime.now(UTC)))


def with_last_poll_time(bars: DataFrame, polled_trades: DataFrame) -> DataFrame:
    """Set ``created_at`` to each run's last poll time, so that reruns are deterministic."""
    load_times = polled_trades.groupBy("run_id").agg(
        F.max("polled_at").alias("created_at")
    )
    return lookup_join(bars, load_times, ["run_id"])
