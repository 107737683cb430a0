"""Incremental refresh of minute volumes, with one batch of polled trades per KST day.

The job's folder holds two tables: ``trades`` stores the earliest polled record of every trade, and
``minutes`` stores the volumes. Applying a day is idempotent, because existing trades are never
inserted twice and each affected minute is recomputed from all its trades. Each commit to
``minutes`` records the day's input row count, and a day is reprocessed if that count has grown.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerflow.functions.clock import day_of, kst_day, kst_midnight
from takerflow.operators.bars import aggregate_by_minute
from takerflow.operators.joins import lookup_join
from takerflow.operators.ordering import id_block
from takerflow.operators.trades import DEDUP_KEY, dedup_polled, poll_order
from takerflow.schemas import DAY, POLLED_MARKET_KEY, VOLUMES
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import CommittedTable, Partition
from takerflow.sources.tables import union_all
from takerflow.sources.upserts import WITHDRAWN, UpsertTable
from takerflow.workspace import materialize

# Days of backlog to process per batch. The days in a batch share one scan of the existing trades.
DAYS_PER_PASS = 8
MINUTE_KEY = ("minute_kst", *POLLED_MARKET_KEY)
TRADE_KEY = ["identity", *POLLED_MARKET_KEY]
COARSE_KEY = (*POLLED_MARKET_KEY, "neighbourhood")

TRADES_SCHEMA = (
    "exch_id string, symbol string, trade_id bigint,"
    " look struct<time_kst timestamp_ntz, side string, qty_text string>,"
    " polled_at timestamp, time_kst timestamp_ntz, side string, qty_text string, qty double,"
    " day_kst date"
)
MINUTES_SCHEMA = (
    "exch_id string, symbol string, minute_kst timestamp_ntz, taker_buy_volume double,"
    " taker_sell_volume double, changed_on date, withdrawn boolean, day_kst date"
)


class DailyRefresh:
    """Incrementally refreshes the ``trades`` and ``minutes`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.trades = CommittedTable.open_or_create(
            spark, f"{folder}/trades", StructType.fromDDL(TRADES_SCHEMA), [DAY]
        )
        self.minutes = UpsertTable.open_or_create(
            spark,
            f"{folder}/minutes",
            StructType.fromDDL(MINUTES_SCHEMA),
            [DAY],
            MINUTE_KEY,
        )

    def read(self) -> DataFrame:
        """Return the volumes of every traded minute, with their last update day ``changed_on``."""
        return self.minutes.read()

    def apply_pending(
        self, polled: DataFrame, through: date | None = None
    ) -> list[date]:
        """Apply ``polled_at`` days that are new or have new rows, oldest first, and return them."""
        sizes = dict(polled.groupBy(kst_day("polled_at")).count().collect())
        changed = (
            day
            for day, count in sizes.items()
            if count > self._applied().get(str(day), 0)
        )
        pending = sorted(day for day in changed if through is None or day <= through)
        for days in batched(pending, DAYS_PER_PASS):
            self._apply(
                _filter_by_poll_days(polled, days), {day: sizes[day] for day in days}
            )
        return pending

    def _applied(self) -> dict[str, int]:
        """Return each day's input row count as of the last time it was applied."""
        return self.minutes.progress.get("rows_by_day", {})

    def _apply(self, increments: DataFrame, sizes: dict[date, int]) -> None:
        """Commit each day in turn. Days up to the last applied day share one correction commit."""
        self._add_new_trades(increments)
        affected = self.trades.partitions_of(increments) | self._days_that_lost_trades()
        last_applied = date.fromisoformat(max(self._applied(), default=str(min(sizes))))
        totals = materialize(self._totals_by_step(affected, last_applied))
        for step, days in groupby(sizes, key=lambda day: max(day, last_applied)):
            changes = totals.filter(F.col("step") == step).withColumn(
                WITHDRAWN, F.lit(False)
            )
            if step == last_applied and self.minutes.version:
                deletes = self.minutes.read_with_day(affected).join(
                    changes, [*MINUTE_KEY], "anti"
                )
                changes = union_all(
                    [changes, deletes.withColumn(WITHDRAWN, F.lit(True))]
                )
            applied = self._applied() | {str(day): sizes[day] for day in days}
            self.minutes.upsert(
                changes, {"rows_by_day": applied, "summed": self.trades.version}
            )

    def _add_new_trades(self, increments: DataFrame) -> None:
        """Insert new trades, and replace existing ones if the incoming record was polled first."""
        incoming = dedup_polled(increments, POLLED_MARKET_KEY).withColumn(
            DAY, day_of("time_kst")
        )
        if self.trades.version:
            # Prefilter the history by coarse key so that only potential matches are shuffled.
            coarse_keys = _with_coarse_key(increments).select(*COARSE_KEY).distinct()
            existing = lookup_join(
                _with_coarse_key(self.trades.read()), coarse_keys, COARSE_KEY, "semi"
            )
            new_order = F.struct(*poll_order())
            old_order = F.col("known")
            existing = _with_identity_key(existing).select(
                *TRADE_KEY, new_order.alias("known")
            )
            joined = _with_identity_key(incoming).join(existing, TRADE_KEY, "left")
            incoming = materialize(
                joined.filter(old_order.isNull() | (new_order < old_order))
            )
            self._remove(
                incoming.filter(old_order.isNotNull()).withColumn(
                    DAY, day_of("known.time_kst")
                )
            )
        self.trades.append(incoming)

    def _remove(self, superseded: DataFrame) -> None:
        if days := self.trades.partitions_of(superseded):
            remaining = _with_identity_key(self.trades.read(days)).join(
                superseded, TRADE_KEY, "anti"
            )
            stale_days = sorted(days | self._days_that_lost_trades())
            self.trades.replace(
                remaining, days, {"lost": stale_days, "lost_after": self.trades.version}
            )

    def _days_that_lost_trades(self) -> set[Partition]:
        """Return the partitions with deleted trades whose minutes have not been recomputed yet."""
        if self.trades.progress.get("lost_after", -1) < self.minutes.progress.get(
            "summed", 0
        ):
            return set()
        return set(map(tuple, self.trades.progress["lost"]))

    def _totals_by_step(self, days: set[Partition], first_step: date) -> DataFrame:
        """Return the days' cumulative minute volumes as of each ``step`` that changed them."""
        trades = self.trades.read(days).withColumn("arrived_on", kst_day("polled_at"))
        step = F.greatest("arrived_on", F.lit(first_step)).alias("step")
        window = Window.partitionBy(*MINUTE_KEY).orderBy("arrived_on")
        totals = aggregate_by_minute(trades, [*POLLED_MARKET_KEY, "arrived_on"]).select(
            *MINUTE_KEY,
            *(F.sum(name).over(window).alias(name) for name in VOLUMES),
            F.col("arrived_on").alias("changed_on"),
            F.lead("arrived_on").over(window).alias("changed_next"),
            step,
        )
        return with_day(totals.filter("changed_next IS NULL OR changed_next > step"))


def _filter_by_poll_days(polled: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows polled on ``days``, which must be sorted, with the trade day added."""
    start = kst_midnight(days[0])
    end = kst_midnight(days[-1] + timedelta(days=1))
    in_range = (F.col("polled_at") >= start) & (F.col("polled_at") < end)
    filtered = polled.filter(in_range & kst_day("polled_at").isin(*days))
    return filtered.withColumn(DAY, day_of("time_kst"))


def _with_identity_key(trades: DataFrame) -> DataFrame:
    """Add the ``identity`` struct, a null-safe join key."""
    return trades.withColumn("identity", F.struct(*DEDUP_KEY))


def _with_coarse_key(trades: DataFrame) -> DataFrame:
    """Add a coarse join key shared by all duplicates of a trade."""
    return trades.withColumn(
        "neighbourhood", F.coalesce(id_block("trade_id"), F.unix_date(DAY))
    )
