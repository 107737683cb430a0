"""Streaming deduplication that handles arbitrarily late data without unbounded executor state.

Spark's built-in deduplication must either retain every key or drop rows behind the watermark. This
module instead stores previously seen rows in a *ledger*: a table partitioned by event date. Each
batch reads back only the minutes that it affects, so duplicates are detected and trades are counted
even a week late, while the executors hold no state between batches.

Each batch is shuffled once, by time range. This co-locates duplicates, lets a task aggregate whole
minutes, and leaves the new rows in the layout that the ledger's files need.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import (
    MINUTES_PER_DAY,
    day_of,
    minute_number,
    minute_start,
)
from takerflow.functions.numbers import floor_div
from takerflow.operators.joins import BROADCAST_ROWS, lookup_join
from takerflow.operators.sizing import aggregate_with_skew_handling
from takerflow.schemas import DAY
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import CommittedTable, Progress
from takerflow.streaming.runner import StreamJob, start_batch_writer
from takerflow.workspace import cached

IS_NEW = "new"
MOST_COMMITS_PER_DAY = 64
# A day's slots must fit into a 64-bit bitmask.
SLOT_MINUTES = 30
SLOTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES


def start_dedup_stream(
    stream: DataFrame,
    path: str,
    every: str | None,
    market: Sequence[str],
    on_batch: Callable[[DataFrame, Progress], None] | None = None,
    reach: int = 0,
) -> StreamJob:
    """Deduplicate a stream with a ``minute_kst`` column into the ledger at ``path``.

    Before each append, ``on_batch`` receives all rows so far for the ``market`` keys and minutes in
    the batch, plus ``reach`` minutes on either side, with ``new`` true for previously unseen rows.
    After a restart it may receive the same rows again.
    """
    dated_stream = with_day(stream)
    ledger = CommittedTable.open_or_create(
        stream.sparkSession, path, dated_stream.schema, [DAY]
    )

    time_first_key = [
        "minute_kst",
        *(name for name in stream.columns if name != "minute_kst"),
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*stream.columns).agg(F.bool_and(IS_NEW).alias(IS_NEW))

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        with ExitStack() as stack:

            def cache(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            incoming = cache(batch.drop(DAY))
            affected = cache(
                read_touched(ledger, incoming, market, reach, cache).drop(DAY)
            )
            existing = affected.withColumn(IS_NEW, F.lit(False))
            combined = incoming.withColumn(IS_NEW, F.lit(True)).unionByName(existing)
            deduped = with_day(
                aggregate_with_skew_handling(
                    combined, time_first_key, deduplicate, in_order=True
                )
            )
            if on_batch:
                on_batch(cache(deduped), progress)
            append_and_compact(
                ledger, deduped.filter(IS_NEW), progress, rebalance=False
            )

    query = start_batch_writer(dated_stream, ledger, write_batch, every)
    return StreamJob([query], lambda: ledger.read().drop("minute_kst", DAY))


def read_touched(
    ledger: CommittedTable,
    batch: DataFrame,
    market: Sequence[str],
    reach: int = 0,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the ledger rows within ``reach`` minutes of a batch row in the same market.

    The batch's time coverage is summarized in one row per market and day, so the join need not
    shuffle the ledger. As a result, whole minutes that lie between two affected minutes, and share
    a half-hour slot with one, are read as well. The summary is used first to prune files and then
    to filter rows, so the batch is aggregated twice unless ``keep`` caches the summary.
    """
    if not ledger.version:
        return ledger.read()
    minute_no = minute_number("minute_kst")
    low, high = minute_no - reach, minute_no + reach
    slots = F.sequence(floor_div(low, SLOT_MINUTES), floor_div(high, SLOT_MINUTES))
    batch_slots = batch.select(*market, "minute_kst", F.explode(slots).alias("slot"))
    day = day_of(minute_start(F.col("slot") * SLOT_MINUTES)).alias(DAY)
    coverage = batch_slots.groupBy(*market, day).agg(
        F.min(low).alias("first"),
        F.max(high).alias("last"),
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod(slot, {SLOTS_PER_DAY})))")).alias(
            "slots"
        ),
    )
    coverage = keep(coverage)
    stats = coverage.agg(
        F.count("*"), F.collect_set(DAY), F.min("first"), F.max("last")
    )
    row_count, days, first_minute, last_minute = stats.first()
    # Prune partitions by day; the range filter lets Parquet skip the files of earlier batches.
    bounds = (
        minute_start(F.lit(n).cast("bigint")) for n in (first_minute, last_minute)
    )
    candidates = ledger.read({(str(day),) for day in days}).filter(
        F.col("minute_kst").between(*bounds)
    )
    slot = F.pmod(floor_div(minute_no, SLOT_MINUTES), F.lit(SLOTS_PER_DAY)).cast("int")
    is_covered = minute_no.between(F.col("first"), F.col("last")) & (
        F.bit_get("slots", slot) == 1
    )
    # Broadcast directly where possible: ``lookup_join`` would leave a checkpoint behind per batch.
    if row_count <= BROADCAST_ROWS:
        matched = candidates.join(F.broadcast(coverage), [*market, DAY])
    else:
        matched = lookup_join(candidates, coverage, [*market, DAY])
    return matched.filter(is_covered).select(*candidates.columns)


def append_and_compact(
    ledger: CommittedTable, df: DataFrame, progress: Progress, rebalance: bool = True
) -> None:
    """Append the rows, then compact the small files of day partitions with too many commits."""
    ledger.append(df, progress, rebalance)
    commits = ledger.partitions()
    if fragmented_days := {
        day for day in commits if len(commits[day]) > MOST_COMMITS_PER_DAY
    }:
        ledger.replace(ledger.read(fragmented_days), fragmented_days)
