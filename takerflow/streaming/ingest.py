"""Streaming ingestion of the collector's output: raw responses and polled trades.

Each function takes a streaming DataFrame and an output folder, and starts the job. See ``runner``
for the trigger interval ``every``, and ``ledger`` for how rows are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import (
    MINUTE,
    from_kst,
    kst_period,
    period_start,
    seconds_between,
)
from takerflow.functions.numbers import sum_where
from takerflow.functions.sides import has_side, is_buy, is_sell
from takerflow.operators.bars import stamp_created_at
from takerflow.operators.decode import (
    RECORD_KEY,
    REJECT_COLUMNS,
    decode_records,
    with_reject,
)
from takerflow.operators.trades import FINGERPRINT_COLUMNS, filter_valid_deliveries
from takerflow.schemas import (
    BAR_KEY,
    BUY_VOLUME,
    DAY,
    MARKET_KEY,
    POLLED_MARKET_KEY,
    SELL_VOLUME,
)
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import CommittedTable, Progress
from takerflow.streaming.flow import (
    changed_sums,
    start_upsert_stream,
    build_upsert_table,
)
from takerflow.streaming.ledger import (
    IS_NEW,
    append_and_compact,
    start_dedup_stream,
    read_touched,
)
from takerflow.streaming.runner import (
    StreamJob,
    start_append_stream,
    start_batch_writer,
)

DECODED_COLUMNS = (*RECORD_KEY, *MARKET_KEY, "trade_id", "time_kst", "side", "qty")
POLLED_TRADE_KEY = (
    *POLLED_MARKET_KEY,
    "trade_id",
    *FINGERPRINT_COLUMNS,
    "qty",
    "minute_kst",
)
LATE_THRESHOLD_S = 600


def decode_pages(
    payloads: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Decode every page and append its records to ``records``, without deduplication.

    Valid trades go to the partition ``kind=trades`` and rejected records to ``kind=quarantine``, so
    both are written in one commit and each response body is parsed once.
    """
    kind = (
        F.when(F.col("reason").isNull(), "trades").otherwise("quarantine").alias("kind")
    )
    records = decode_records(payloads).select(
        *DECODED_COLUMNS, "reason", "raw_text", kind
    )
    job = start_append_stream(records, f"{folder}/records", every, ["kind"])
    return StreamJob(
        job.queries,
        lambda: job.read().filter("kind = 'trades'").select(*DECODED_COLUMNS),
        lambda: job.read().filter("kind = 'quarantine'").select(*REJECT_COLUMNS),
    )


def decode_responses(
    payloads: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Decode responses like ``decode_pages``, but deduplicate them by ``poll_id``.

    The output table also serves as the deduplication ledger: polls with records in it are skipped.
    """

    def with_poll_minute(df: DataFrame) -> DataFrame:
        return with_day(df.withColumn("minute_kst", kst_period("polled_at", MINUTE)))

    def decode_polls(polls: DataFrame) -> DataFrame:
        columns = (*DECODED_COLUMNS, "reason", "raw_text", "minute_kst", DAY)
        return with_poll_minute(decode_records(polls)).select(*columns)

    spark = payloads.sparkSession
    schema = decode_polls(payloads).schema
    records = CommittedTable.open_or_create(spark, f"{folder}/records", schema, [DAY])

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        seen_ids = (
            read_touched(records, with_poll_minute(batch), MARKET_KEY)
            .select("poll_id")
            .distinct()
        )
        new_polls = batch.dropDuplicates(["poll_id"]).join(
            seen_ids, "poll_id", "left_anti"
        )
        append_and_compact(records, decode_polls(new_polls), progress)

    return StreamJob(
        [start_batch_writer(payloads, records, write_batch, every)],
        lambda: records.read().filter("reason IS NULL").select(*DECODED_COLUMNS),
        lambda: records.read().filter("reason IS NOT NULL").select(*REJECT_COLUMNS),
    )


def ingest_responses(
    payloads: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert each market's minute totals into ``minutes``, and rejects into ``quarantine``.

    Rejected records go through the same pipeline as trades, with the poll time as event time, so
    each response body is parsed once. Each total has its batch's timestamp as ``created_at``, and
    can be served as a bar.
    """
    is_rejected = F.col("reject").isNotNull()
    event_time = F.when(is_rejected, F.col("polled_at")).otherwise(F.col("time_utc"))
    minute = kst_period(event_time, MINUTE).alias("minute_kst")
    records = with_reject(decode_records(payloads)).filter(is_rejected | has_side())
    deliveries = records.select(
        *MARKET_KEY, "trade_id", *FINGERPRINT_COLUMNS, "qty", "reject", minute
    )

    def build_updated_bars(df: DataFrame) -> DataFrame:
        return stamp_created_at(changed_sums(df.filter(~is_rejected)))

    def select_new_rejects(df: DataFrame) -> DataFrame:
        return df.filter(is_rejected & F.col(IS_NEW)).select("reject.*", DAY)

    minutes = build_upsert_table(
        deliveries, build_updated_bars, f"{folder}/minutes", BAR_KEY
    )
    quarantine = build_upsert_table(
        deliveries, select_new_rejects, f"{folder}/quarantine", RECORD_KEY
    )

    def upsert_batch(df: DataFrame, _: Progress) -> None:
        quarantine.upsert(select_new_rejects(df))
        minutes.upsert(build_updated_bars(df))

    dedup_job = start_dedup_stream(
        deliveries, f"{folder}/seen", every, MARKET_KEY, upsert_batch
    )
    return StreamJob(
        dedup_job.queries, lambda: minutes.read().drop("created_at"), quarantine.read
    )


def dedup_polls(polled: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Deduplicate polled trades across all runs, appending first occurrences to ``trades``."""
    deliveries = (
        _normalize_trade_keys(polled)
        .select(*POLLED_TRADE_KEY)
        .withColumnRenamed("side", "taker_side")
    )
    dedup_job = start_dedup_stream(
        deliveries, f"{folder}/trades", every, POLLED_MARKET_KEY
    )
    return StreamJob(dedup_job.queries, lambda: dedup_job.read().drop("qty_text"))


def sum_punctual_trades(
    polled: DataFrame,
    folder: str,
    every: str | None = None,
    late_after_s: int = LATE_THRESHOLD_S,
) -> StreamJob:
    """Upsert on-time trade volumes into ``minutes``, and append late rows to ``late_rows``.

    A trade is late only if all its rows are, and an on-time row may arrive after a late one. The
    ledger therefore stores a trade's late and on-time deliveries as two separate rows.
    """
    is_late = seconds_between(from_kst("time_kst"), "polled_at") > late_after_s
    deliveries = (
        _normalize_trade_keys(polled)
        .filter(has_side())
        .select(*POLLED_TRADE_KEY, is_late.alias("late"))
    )
    keys = [*POLLED_MARKET_KEY, "minute_kst"]
    late = F.col("late")
    any_new = F.bool_or(IS_NEW).alias(IS_NEW)

    def aggregate_changed_minutes(df: DataFrame) -> DataFrame:
        trades = df.groupBy(*POLLED_TRADE_KEY).agg(
            F.bool_and(late).alias("late"), any_new
        )
        totals = trades.groupBy(*keys).agg(
            sum_where(~late & is_buy(), "qty").alias(BUY_VOLUME),
            sum_where(~late & is_sell(), "qty").alias(SELL_VOLUME),
            F.count_if(late).alias("late_trades"),
            sum_where(late, "qty").alias("late_volume"),
            any_new,
        )
        return with_day(totals.filter(IS_NEW).drop(IS_NEW))

    minutes_job = start_upsert_stream(
        deliveries, folder, "minutes", keys, aggregate_changed_minutes, every
    )
    late_job = start_append_stream(polled.filter(is_late), f"{folder}/late_rows", every)
    return StreamJob(
        [*minutes_job.queries, *late_job.queries], minutes_job.read, late_job.read
    )


def _normalize_trade_keys(polled: DataFrame) -> DataFrame:
    """Return valid rows, normalized so duplicates share ``POLLED_TRADE_KEY`` in any arrival order.

    With a trade id, ``100`` and ``100.0`` are the same quantity. Without one, the raw quantity text
    distinguishes trades.
    """
    qty_text = F.when(F.col("trade_id").isNull(), F.col("qty_text"))
    minute = period_start("time_kst", MINUTE)
    return filter_valid_deliveries(polled).withColumns(
        {"qty_text": qty_text, "minute_kst": minute}
    )
