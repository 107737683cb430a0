"""Compaction, cleanup and consolidation of the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.operators.constraints import with_exchange_id
from takerflow.operators.versions import get_distinct_versions, keep_latest, mark_stale
from takerflow.schemas import VOLUMES
from takerflow.sources.bar_store import BarStore, with_day
from takerflow.sources.committed import insert_missing_rows, overwrite_table
from takerflow.workspace import materialize


def compact(store: BarStore) -> None:
    """Keep the latest row per minute, reading only the days written since the last compaction."""
    _, uncompacted = store.split_compact()
    store.replace_compacted(keep_latest(uncompacted))


def compact_and_report(store: BarStore) -> DataFrame:
    """Compact the store and return its rows with a ``removed_rows`` count per minute."""
    compacted, uncompacted = store.split_compact()
    latest = materialize(keep_latest(uncompacted, removed_rows=F.count("*") - 1))
    store.replace_compacted(latest)
    return latest.unionByName(compacted.withColumn("removed_rows", F.lit(0)))


def delete_stale(store: BarStore, audit_path: str) -> None:
    """Delete versions superseded by a later load, keeping ties.

    They are written to the table at ``audit_path`` first, so every deletion has an audit record.
    """
    _, uncompacted = store.split_compact()
    flagged = materialize(mark_stale(uncompacted))
    stale_versions = materialize(get_distinct_versions(flagged.filter("stale")))
    insert_missing_rows(stale_versions, audit_path, stale_versions.columns)
    store.rewrite_changed_days(flagged.filter("NOT stale"), stale_versions)


def consolidate(bars: DataFrame, exchange_dim: DataFrame, path: str) -> DataFrame:
    """Write the distinct stored rows as one fact table keyed by exchange ID, and read it back."""
    facts = with_day(with_exchange_id(bars.distinct(), exchange_dim)).select(
        "exchange_id", "symbol", "day_kst", "minute_kst", *VOLUMES, "created_at"
    )
    return overwrite_table(facts, path, ["exchange_id", "day_kst"])
