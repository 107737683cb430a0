"""Streaming jobs over archived trades: per-minute volumes, bars and taker flow signals.

Late trades are never dropped. They update their minute, and may trigger or retract a signal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerflow.functions.clock import MINUTE, kst_period, shift_minutes
from takerflow.functions.sides import BUY, SELL, has_side
from takerflow.operators.bars import align_by_time, side_aggregates
from takerflow.schemas import BAR_KEY, BUY_VOLUME, DAY, MARKET_KEY, SELL_VOLUME, VOLUMES
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import Progress
from takerflow.sources.upserts import WITHDRAWN, UpsertTable
from takerflow.streaming.ledger import IS_NEW, start_dedup_stream
from takerflow.streaming.runner import StreamJob
from takerflow.workspace import cached

SYMBOL_MINUTE = ["minute_kst", "symbol"]
EXCHANGE_NET_FLOWS_TYPE = "array<struct<exchange_name string, net double>>"
DIVERGENCES_SCHEMA = (
    f"symbol string, minute_kst timestamp_ntz, buying {EXCHANGE_NET_FLOWS_TYPE}, selling {EXCHANGE_NET_FLOWS_TYPE},"
    " withdrawn boolean, day_kst date"
)


def dedup_archive(
    trades: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Deduplicate the stream into the ``trades`` table. Duplicates of a trade must be identical."""
    return start_dedup_stream(
        _with_minute(trades), f"{folder}/trades", every, MARKET_KEY
    )


def sum_minutes(trades: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Maintain each market's per-minute totals in the ``minutes`` table."""
    return start_upsert_stream(
        _prepare_taker_trades(trades), folder, "minutes", BAR_KEY, changed_sums, every
    )


def fill_bars(trades: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Maintain gap-free, zero-filled bars that can be read after every batch.

    Only traded minutes are stored and gaps are filled at read time, so a zero can never overwrite
    a real volume, and a trade that extends the time range by a month writes only one row.
    """
    sums_job = sum_minutes(trades, folder, every)
    return StreamJob(
        sums_job.queries, lambda: align_by_time(sums_job.read(), MARKET_KEY)
    )


def alert_on_imbalance(
    trades: DataFrame,
    folder: str,
    every: str | None = None,
    window_minutes: int = 5,
    least_trades: int = 20,
    ratio: float = 4.0,
) -> StreamJob:
    """Maintain ``alerts`` for sliding windows with a buy/sell volume imbalance.

    A window qualifies if it has at least ``least_trades`` trades and one side's volume is positive
    and at least ``ratio`` times the other's.
    """
    window_starts = F.array(
        *(shift_minutes("minute_kst", -offset) for offset in range(window_minutes))
    )
    buy, sell = map(F.col, VOLUMES)
    dominant_side = F.when((buy > 0) & (buy >= ratio * sell), BUY).when(
        (sell > 0) & (sell >= ratio * buy), SELL
    )

    def compute_alert_changes(current: DataFrame) -> DataFrame:
        # A window that had too few trades before this batch has no alert to retract.
        was_eligible = (F.count_if(~F.col(IS_NEW)) >= least_trades).alias("was_busy")
        windows = changed_sums(
            current.withColumn("minute_kst", F.explode(window_starts)), was_eligible
        )
        eligible_windows = windows.filter(_trade_count() >= least_trades)
        return eligible_windows.filter(
            dominant_side.isNotNull() | F.col("was_busy")
        ).select(
            *MARKET_KEY,
            F.col("minute_kst").alias("start_kst"),
            dominant_side.alias("leading_side"),
            _trade_count().alias("trade_count"),
            *VOLUMES,
            dominant_side.isNull().alias(WITHDRAWN),
            DAY,
        )

    keys = [*MARKET_KEY, "start_kst"]
    context_minutes = window_minutes - 1
    return start_upsert_stream(
        _prepare_taker_trades(trades),
        folder,
        "alerts",
        keys,
        compute_alert_changes,
        every,
        context_minutes,
    )


def find_divergences(
    trades: DataFrame,
    folder: str,
    every: str | None = None,
    least_trades: int = 5,
    ratio: float = 2.0,
) -> StreamJob:
    """Maintain ``divergences``: minutes when exchanges have opposite taker imbalances in a symbol.

    A market is *imbalanced* in a minute if one side has over ``ratio`` times the other's volume.
    The ``leanings`` table stores those minutes, and each batch re-evaluates only the affected ones.
    """
    spark = trades.sparkSession
    taker_trades = _prepare_taker_trades(trades)
    buy, sell = F.col(BUY_VOLUME), F.col(SELL_VOLUME)
    dominant_side = F.when(buy > ratio * sell, BUY).when(sell > ratio * buy, SELL)

    def compute_imbalance_changes(current: DataFrame) -> DataFrame:
        imbalance_cols = (
            dominant_side.alias("side"),
            (buy - sell).alias("net"),
            dominant_side.isNull().alias(WITHDRAWN),
        )
        eligible_minutes = changed_sums(current).filter(_trade_count() >= least_trades)
        return eligible_minutes.select(*BAR_KEY, *imbalance_cols, DAY)

    imbalances = build_upsert_table(
        taker_trades, compute_imbalance_changes, f"{folder}/leanings", BAR_KEY
    )
    divergences = UpsertTable.open_or_create(
        spark,
        f"{folder}/divergences",
        StructType.fromDDL(DIVERGENCES_SCHEMA),
        [DAY],
        SYMBOL_MINUTE,
    )

    def process_batch(current: DataFrame, _: Progress) -> None:
        with cached(compute_imbalance_changes(current)) as changes:
            imbalances.upsert(changes)
            current_imbalances = imbalances.read_matching(changes, SYMBOL_MINUTE)
            existing_divergences = divergences.read_matching(changes, SYMBOL_MINUTE)
            divergences.upsert(
                _find_divergences(current_imbalances, existing_divergences)
            )

    dedup_job = start_dedup_stream(
        taker_trades, f"{folder}/seen", every, MARKET_KEY, process_batch
    )
    return StreamJob(
        dedup_job.queries, lambda: _explode_exchange_pairs(divergences.read())
    )


def start_upsert_stream(
    trades: DataFrame,
    folder: str,
    table_name: str,
    keys: Sequence[str],
    compute_changes: Callable[[DataFrame], DataFrame],
    every: str | None,
    context_minutes: int = 0,
) -> StreamJob:
    """Apply ``compute_changes`` to each batch's minutes and upsert the result into ``table_name``.

    ``keys`` lists the market columns followed by a minute column. ``context_minutes`` is passed
    through to ``start_dedup_stream``; see that function for details.
    """
    table = build_upsert_table(trades, compute_changes, f"{folder}/{table_name}", keys)

    def upsert_batch(current: DataFrame, _: Progress) -> None:
        table.upsert(compute_changes(current))

    dedup_job = start_dedup_stream(
        trades, f"{folder}/seen", every, keys[:-1], upsert_batch, context_minutes
    )
    return StreamJob(dedup_job.queries, table.read)


def build_upsert_table(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    path: str,
    keys: Sequence[str],
) -> UpsertTable:
    """Open the table at ``path``, or create it with the output schema of ``compute_changes``."""
    return UpsertTable.like(
        compute_changes(with_day(stream).withColumn(IS_NEW, F.lit(True))), path, keys
    )


def changed_sums(current: DataFrame, *aggregates: Column) -> DataFrame:
    """Recompute totals and extra ``aggregates`` over all trades in each minute with a new trade."""
    sums = current.groupBy(*BAR_KEY).agg(
        *side_aggregates(), *aggregates, F.bool_or(IS_NEW).alias(IS_NEW)
    )
    return with_day(sums.filter(IS_NEW).drop(IS_NEW))


def _with_minute(trades: DataFrame) -> DataFrame:
    return trades.withColumn("minute_kst", kst_period("time_utc", MINUTE))


def _prepare_taker_trades(trades: DataFrame) -> DataFrame:
    return _with_minute(trades.filter(has_side()).drop("price"))


def _trade_count() -> Column:
    """Return the total number of buy and sell trades.

    Counts only increase, so a row below the threshold was never emitted and needs no tombstone.
    """
    return F.col("buy_count") + F.col("sell_count")


def _find_divergences(
    imbalances: DataFrame, existing_divergences: DataFrame
) -> DataFrame:
    """Return symbol-minutes with an exchange on each side, plus tombstones for stale divergences."""

    def collect_net_flows(side: str) -> Column:
        return F.collect_list(
            F.when(F.col("side") == side, F.struct("exchange_name", "net"))
        )

    existing_keys = existing_divergences.select(
        *SYMBOL_MINUTE, DAY, F.lit(True).alias("reported")
    )
    return (
        imbalances.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*SYMBOL_MINUTE, DAY)
        .agg(
            collect_net_flows(BUY).alias("buying"),
            collect_net_flows(SELL).alias("selling"),
            F.bool_or("reported").alias("reported"),
        )
        .withColumn(WITHDRAWN, (F.size("buying") == 0) | (F.size("selling") == 0))
        .filter(~F.col(WITHDRAWN) | F.col("reported"))
    )


def _explode_exchange_pairs(divergences: DataFrame) -> DataFrame:
    buyers = divergences.withColumn("buyer", F.explode("buying"))
    return buyers.withColumn("seller", F.explode("selling")).select(
        "symbol",
        "minute_kst",
        F.col("buyer.exchange_name").alias("buying_exchange"),
        F.col("seller.exchange_name").alias("selling_exchange"),
        F.col("buyer.net").alias("buying_net"),
        F.col("seller.net").alias("selling_net"),
    )
