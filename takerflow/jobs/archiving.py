"""Incremental updates of the trade archive from raw responses.

Every step is idempotent, and a poll is marked as applied only after the final step, so an
interrupted job can simply be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import MILLISECOND
from takerflow.operators.decode import RECORD_KEY, decode_records, with_reject
from takerflow.operators.joins import lookup_join
from takerflow.schemas import DAY, MARKET_KEY, TRADE_KEY, TRADE_VALUES
from takerflow.sources.committed import CommittedTable, insert_missing_rows
from takerflow.sources.trade_store import FIRST_POLL, with_trade_date
from takerflow.workspace import materialize


def update_archive(
    payloads: DataFrame, archive: CommittedTable, quarantine_path: str
) -> None:
    """Upsert trades into the archive, keeping each trade's values from its earliest poll.

    Only unapplied polls are decoded, and the result is independent of their arrival order. Rejected
    bodies and trades, including trades without an ID, go to the table at ``quarantine_path``.
    """
    polls = payloads.select("poll_id").distinct()
    applied_polls = CommittedTable.open_or_create(
        archive.spark, f"{archive.path}/polls", polls.schema
    )
    if applied_polls.version:
        polls = materialize(polls.join(applied_polls.read(), "poll_id", "left_anti"))
        if polls.isEmpty():
            return
        payloads = lookup_join(payloads, polls, ["poll_id"], "left_semi")

    records = materialize(_decode_first_deliveries(payloads))
    is_rejected = F.col("reject").isNotNull()
    insert_missing_rows(
        records.filter(is_rejected).select("reject.*"), quarantine_path, RECORD_KEY
    )
    upserts = materialize(
        _find_trades_to_upsert(
            records.filter(~is_rejected).drop("reject"), archive.read()
        )
    )
    _replace_trades(archive, upserts.filter(F.isnotnull("archived_day")))
    archive.append(upserts.filter(F.isnull("archived_day")))
    applied_polls.append(polls)


def _decode_first_deliveries(payloads: DataFrame) -> DataFrame:
    """Decode payloads in one pass, returning each trade's first valid delivery and all rejects."""
    records = with_reject(
        decode_records(payloads, resolution=MILLISECOND, require_id=True)
    )
    first_delivery = F.min(
        F.struct(F.col("poll_id").alias(FIRST_POLL), "record_no", *TRADE_VALUES)
    )
    trades = records.groupBy("trade_id", *MARKET_KEY, "reject").agg(
        first_delivery.alias("first")
    )
    return with_trade_date(
        trades.select(*TRADE_KEY, "first.*", "reject").drop("record_no")
    )


def _find_trades_to_upsert(trades: DataFrame, archived: DataFrame) -> DataFrame:
    """Return new trades, plus those archived from a later poll (with ``archived_day`` set).

    Trade IDs are sequential, so only the few archived trades within each market's incoming ID range
    are shuffled. Both sides have one row per join key, so there is no key skew.
    """
    id_ranges = trades.groupBy(*MARKET_KEY).agg(
        F.min("trade_id").alias("lowest"), F.max("trade_id").alias("highest")
    )
    existing = (
        lookup_join(archived, id_ranges, MARKET_KEY)
        .filter(F.col("trade_id").between(F.col("lowest"), F.col("highest")))
        .select(*TRADE_KEY, FIRST_POLL, DAY)
        .withColumnsRenamed({FIRST_POLL: "archived_poll", DAY: "archived_day"})
    )
    joined = trades.join(existing.hint("merge"), ["trade_id", *MARKET_KEY], "left")
    return joined.filter(
        F.isnull("archived_day") | (F.col(FIRST_POLL) < F.col("archived_poll"))
    )


def _replace_trades(archive: CommittedTable, updates: DataFrame) -> None:
    """Rewrite the day partitions affected by a trade's earlier poll arriving out of order."""
    days = archive.partitions_of(
        updates.select(F.explode(F.array(DAY, "archived_day")).alias(DAY))
    )
    if days:
        unchanged = lookup_join(
            archive.read(days), updates.select(*TRADE_KEY), TRADE_KEY, "left_anti"
        )
        archive.replace(unchanged.unionByName(updates.select(*unchanged.columns)), days)
