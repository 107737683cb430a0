"""Sessionization of polls: the periods in which each market was polled continuously.

Spark's session windows can't emit a session that is still open, nor reopen a closed one for a late
poll. Sessions are therefore stored in a table, and each batch merges its polls into the sessions
that they may affect. The table is partitioned by session end date and has one row per session and
run, which gives exact run counts without storing a list of run ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerflow.functions.clock import MINUTE, kst_day, kst_period
from takerflow.functions.numbers import floor_div
from takerflow.schemas import MARKET_KEY
from takerflow.sources.committed import CommittedTable, Progress
from takerflow.streaming.ledger import IS_NEW, start_dedup_stream
from takerflow.streaming.runner import LAST_BATCH, StreamJob

MERGED_BATCH = "merged_batch"
MAX_SESSION_GAP = 5 * MINUTE
SESSION_COLUMNS = (*MARKET_KEY, "first_polled_at", "last_polled_at")
SESSION_RUNS_SCHEMA = (
    "exchange_name string, symbol string, first_polled_at timestamp, last_polled_at timestamp,"
    " run_id bigint, polls bigint, ends_on date"
)


def track_sessions(
    payloads: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each market's polling sessions in ``sessions``, split at gaps over five minutes."""
    minute = kst_period("polled_at", MINUTE).alias("minute_kst")
    polls = payloads.select("poll_id", "run_id", *MARKET_KEY, "polled_at", minute)
    table = CommittedTable.open_or_create(
        payloads.sparkSession,
        f"{folder}/sessions",
        StructType.fromDDL(SESSION_RUNS_SCHEMA),
        ["ends_on"],
    )

    def merge_batch(df: DataFrame, progress: Progress) -> None:
        polled_at = F.col("polled_at")
        lookback_start = F.timestamp_micros(
            F.unix_micros(F.min(polled_at)) - MAX_SESSION_GAP
        )
        (first_day,) = df.filter(IS_NEW).select(kst_day(lookback_start)).first()
        if (
            first_day is None
            or table.progress.get(MERGED_BATCH) == progress[LAST_BATCH]
        ):
            return
        new_intervals = df.filter(IS_NEW).select(
            *MARKET_KEY, polled_at, polled_at, "run_id", F.lit(1)
        )
        affected_days = {
            (day,) for (day,) in table.partitions() if day >= first_day.isoformat()
        }
        merged = _merge_polling_intervals(
            table.read(affected_days).drop("ends_on").union(new_intervals)
        )
        with_end_date = merged.withColumn("ends_on", kst_day("last_polled_at"))
        table.replace(
            with_end_date, affected_days, {MERGED_BATCH: progress[LAST_BATCH]}
        )

    def read_sessions() -> DataFrame:
        totals = (F.sum("polls").alias("polls"), F.count("*").alias("runs"))
        return table.read().groupBy(*SESSION_COLUMNS).agg(*totals)

    return StreamJob(
        start_dedup_stream(
            polls, f"{folder}/seen", every, MARKET_KEY, merge_batch
        ).queries,
        read_sessions,
    )


def _merge_polling_intervals(intervals: DataFrame) -> DataFrame:
    """Merge polling intervals that overlap or are at most ``MAX_SESSION_GAP`` apart.

    Intervals that start in the same five-minute slot always belong to the same session, so only one
    row per slot has to be sorted, however many polls and runs a market has.
    """
    with_slot = intervals.withColumn(
        "slot", floor_div(F.unix_micros("first_polled_at"), MAX_SESSION_GAP)
    )
    slot_bounds = with_slot.groupBy(*MARKET_KEY, "slot").agg(
        F.min("first_polled_at").alias("first"), F.max("last_polled_at").alias("last")
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("slot")
    previous_end = F.max("last").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("first") - F.unix_micros(previous_end) <= MAX_SESSION_GAP
    )
    sessions = (
        slot_bounds.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("first_polled_at", F.max("opens_at").over(market_window))
        .withColumn(
            "last_polled_at",
            F.max("last").over(Window.partitionBy(*MARKET_KEY, "first_polled_at")),
        )
    )
    poll_counts = with_slot.groupBy(*MARKET_KEY, "slot", "run_id").agg(
        F.sum("polls").alias("polls")
    )
    sessionized = poll_counts.join(sessions, [*MARKET_KEY, "slot"])
    return sessionized.groupBy(*SESSION_COLUMNS, "run_id").agg(
        F.sum("polls").alias("polls")
    )
