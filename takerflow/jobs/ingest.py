"""Jobs that ingest the collector's polled data into the bar store."""

from collections.abc import Callable
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import (
    ALL_EXCHANGES,
    resolve_exchange_names,
    exchange_name_from_code,
)
from takerflow.functions.sides import BUY
from takerflow.jobs.maintenance import compact
from takerflow.operators.bars import (
    align_by_position,
    align_by_time,
    aggregate_by_minute,
    aggregate_runs_by_minute,
    stamp_created_at,
    with_last_poll_time,
)
from takerflow.operators.constraints import with_exchange_name
from takerflow.operators.decode import (
    RECORD_KEY,
    filter_accepted_trades,
    decode_records,
    with_reject,
)
from takerflow.operators.trades import (
    dedup_by_id,
    dedup_by_row,
    dedup_polled,
    filter_invalid_deliveries,
)
from takerflow.schemas import MARKET_KEY, POLLED_MARKET_KEY, POLLED_RUN_KEY
from takerflow.sources.bar_store import BarStore, compute_load_sizes
from takerflow.sources.committed import insert_missing_rows, overwrite_table
from takerflow.workspace import materialize

DedupStrategy = Literal["id", "row"]
AlignStrategy = Literal["time", "position"]

DEDUP_RULES = {"id": dedup_by_id, "row": dedup_by_row}
ALIGN_RULES = {"time": align_by_time, "position": align_by_position}
RUN_KEY = ("run_id", *MARKET_KEY)
POLL_KEY = ("run_id", "poll_no")


class RejectedInputError(ValueError):
    """Raised when ingestion in strict mode encounters an invalid response body or trade."""


def ingest_payloads(
    payloads: DataFrame,
    store: BarStore,
    quarantine_path: str,
    exchange: str = ALL_EXCHANGES,
    dedup: DedupStrategy = "id",
    align: AlignStrategy = "time",
    strict: bool = False,
    created_at: datetime | None = None,
) -> DataFrame:
    """Aggregate each run's raw responses into bars, append them in one commit, and return them.

    A previously loaded run is skipped unless it has new polls, in which case its bars are rebuilt
    from all its polls and appended as a newer version.

    Args:
        payloads: Raw responses with the schema of the ``payloads`` table.
        store: The destination bar store.
        quarantine_path: Path of the table for rejected bodies and trades, with rejection reasons.
        exchange: An exchange name or ``all_exchange``. Other values raise ``ValueError``.
        dedup: Deduplicate by trade ``id``, or by ``row`` as the legacy collector does.
        align: Pair buy and sell minutes by ``time``, or by ``position`` (legacy behaviour).
        strict: Fail on rejected input before writing anything, instead of quarantining it.
        created_at: The load time for all bars. Defaults to the current time.
    """
    exchange_names = resolve_exchange_names(exchange)
    if dedup not in DEDUP_RULES or align not in ALIGN_RULES:
        raise ValueError(
            f"choose dedup from {[*DEDUP_RULES]} and align from {[*ALIGN_RULES]}"
        )
    if exchange != ALL_EXCHANGES:
        payloads = payloads.filter(F.col("exchange_name").isin(*exchange_names))

    poll_count = F.count_distinct("poll_id")
    pending = store.not_yet_loaded(
        payloads, "run_id", compute_load_sizes(payloads, "run_id", poll_count)
    )

    # Parsing dominates the cost. To parse only once, each reject goes through deduplication and
    # aggregation as its own group, with a placeholder side so that it is not filtered out.
    is_rejected = F.col("reject").isNotNull()
    group_key = [*RUN_KEY, "reject"]
    records = with_reject(decode_records(pending))
    records = records.withColumn(
        "side", F.when(is_rejected, BUY).otherwise(F.col("side"))
    )
    aggregated = materialize(
        aggregate_by_minute(DEDUP_RULES[dedup](records, group_key), group_key)
    )
    rejects = aggregated.filter(is_rejected).select("reject.*")
    if not strict:
        insert_missing_rows(rejects, quarantine_path, RECORD_KEY)
    elif reject := rejects.first():
        raise RejectedInputError(
            f"poll {reject.poll_id}, record {reject.record_no}: {reject.reason}"
        )

    bars = ALIGN_RULES[align](aggregated.filter(~is_rejected).drop("reject"), RUN_KEY)
    bars = stamp_created_at(materialize(bars), created_at)
    store.append_loads(
        bars, "run_id", compute_load_sizes(pending, "run_id", poll_count)
    )
    return bars


def ingest_polled_trades(
    polled: DataFrame, store: BarStore, quarantine_path: str
) -> None:
    """Append each run's bars, then compact the store to the latest version of each minute.

    A run's load time is the time of its last poll, so reruns select the same versions.
    """
    append_polled_runs(
        polled, store, quarantine_path, lambda bars: with_last_poll_time(bars, polled)
    )
    compact(store)


def append_polled_runs(
    polled: DataFrame,
    store: BarStore,
    quarantine_path: str,
    add_load_time: Callable[[DataFrame], DataFrame],
) -> None:
    """Append bars for runs that are new or have new rows, timestamped by ``add_load_time``.

    Rows with an unknown exchange code or a malformed quantity go to ``quarantine_path``.
    """
    exchange_name = exchange_name_from_code(F.col("exch_id"))
    row_count = F.count("*")
    enriched = polled.withColumn("exchange_name", exchange_name)
    matched = enriched.filter(F.col("exchange_name").isNotNull())
    unmatched = enriched.filter(F.col("exchange_name").isNull())
    rejects = filter_invalid_deliveries(matched).unionByName(
        unmatched.withColumn("reason", F.lit("unknown_exchange"))
    )
    insert_missing_rows(rejects.drop("exchange_name"), quarantine_path, POLL_KEY)

    pending = store.not_yet_loaded(
        matched, "run_id", compute_load_sizes(matched, "run_id", row_count)
    )
    bars = add_load_time(
        align_by_time(aggregate_runs_by_minute(pending), POLLED_RUN_KEY)
    )
    bars = bars.withColumn("exchange_name", exchange_name)
    store.append_loads(bars, "run_id", compute_load_sizes(pending, "run_id", row_count))


def write_decoded_trades(payloads: DataFrame, path: str) -> DataFrame:
    """Write every poll's valid trades in a common schema for all exchanges, and read them back."""
    trades = filter_accepted_trades(decode_records(payloads.distinct())).select(
        "poll_id",
        "record_no",
        "exchange_name",
        "exch_id",
        "symbol",
        "trade_id",
        "time_utc",
        "time_kst",
        "side",
        "price",
        "qty",
        "quote_qty",
    )
    return overwrite_table(trades, path)


def write_clean_trades(
    polled: DataFrame, exchange_dim: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate polled trades across polls and runs, write them, and read them back."""
    insert_missing_rows(filter_invalid_deliveries(polled), quarantine_path, POLL_KEY)
    trades = with_exchange_name(
        dedup_polled(polled, POLLED_MARKET_KEY), exchange_dim
    ).select(
        "exch_id",
        *MARKET_KEY,
        "trade_id",
        "time_kst",
        F.col("side").alias("taker_side"),
        "qty",
        "deliveries",
        F.col("polled_at").alias("first_polled_at"),
    )
    return overwrite_table(trades, path)
