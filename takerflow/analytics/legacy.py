"""Audits of data excluded by the bar rules and of errors in the legacy collector's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import exchange_has
from takerflow.functions.clock import SECOND, day_of, kst_period, minute_number
from takerflow.operators.bars import (
    pair_sides_by_position,
    aggregate_runs_by_minute,
    get_overlapping_spans,
)
from takerflow.operators.joins import lookup_join
from takerflow.operators.trades import get_taker_trades
from takerflow.schemas import MARKET_KEY, POLLED_RUN_KEY, VOLUMES
from takerflow.workspace import materialize


def find_trimmed_minutes(polled: DataFrame) -> DataFrame:
    """Find each run's minutes that have trades but no bar, as only one side's series covers them."""
    minute_totals = materialize(aggregate_runs_by_minute(polled))
    minute_index = minute_number("minute_kst")
    reason = (
        F.when(F.col("first").isNull(), "no_bars")
        .when(minute_index < F.col("first"), "leading")
        .when(minute_index > F.col("last"), "trailing")
    )
    return (
        lookup_join(
            minute_totals,
            get_overlapping_spans(minute_totals, POLLED_RUN_KEY),
            POLLED_RUN_KEY,
            "left",
        )
        .select(*POLLED_RUN_KEY, "minute_kst", *VOLUMES, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_alignment_errors(polled: DataFrame) -> DataFrame:
    """Find bars where positional alignment takes the sell volume from the wrong minute."""
    pairs = pair_sides_by_position(
        materialize(aggregate_runs_by_minute(polled)), POLLED_RUN_KEY
    )
    return pairs.filter(F.col("minute_kst") != F.col("paired_minute_kst")).select(
        *POLLED_RUN_KEY,
        "minute_kst",
        "paired_minute_kst",
        "paired_sell_volume",
        "true_sell_volume"
    )


def compute_row_dedup_loss(archive: DataFrame) -> DataFrame:
    """Compute the trades and volume lost per market and day by deduplicating on values instead of ID."""
    second = kst_period("time_utc", SECOND).alias("second")
    dedup_groups = (
        get_taker_trades(archive).groupBy(*MARKET_KEY, second, "side", "qty").count()
    )
    count, qty = F.col("count"), F.col("qty")
    lost_count = F.when(
        ~exchange_has(lambda exchange: exchange.legacy_keeps_id) & (count > 1),
        count - 1,
    )
    return dedup_groups.groupBy(*MARKET_KEY, day_of("second").alias("day_kst")).agg(
        F.sum(count).alias("trade_count"),
        F.sum(count * qty).alias("volume"),
        F.coalesce(F.sum(lost_count), F.lit(0)).alias("lost_trades"),
        F.coalesce(F.sum(lost_count * qty), F.lit(0.0)).alias("lost_volume"),
    )
