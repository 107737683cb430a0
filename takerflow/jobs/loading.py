"""Jobs that load staged bars into the store. One invalid row rejects its entire load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.operators.constraints import filter_accepted_bars, find_rejected_loads
from takerflow.operators.joins import lookup_join
from takerflow.operators.versions import upsert_latest
from takerflow.sources.bar_store import BarStore
from takerflow.sources.committed import insert_missing_rows
from takerflow.workspace import materialize

log = logging.getLogger(__name__)

FAILURES_LOGGED = 5


def append_staged_loads(
    loads: DataFrame, exchange_dim: DataFrame, store: BarStore, quarantine_path: str
) -> DataFrame:
    """Append valid loads that are not yet in the store, and return the rejected loads."""
    rejected = _quarantine_rejected(loads, exchange_dim, quarantine_path)
    store.append_loads(
        store.not_yet_loaded(filter_accepted_bars(loads, rejected), "load_id"),
        "load_id",
    )
    return rejected


def merge_staged_loads(
    loads: DataFrame, exchange_dim: DataFrame, store: BarStore, quarantine_path: str
) -> DataFrame:
    """Upsert valid loads into the store, keeping only the latest version of each minute.

    Returns every minute with its ``outcome``. Compacted days with no incoming rows are excluded
    from the merge, and merging the same loads again writes no bars.
    """
    incoming = filter_accepted_bars(
        loads, _quarantine_rejected(loads, exchange_dim, quarantine_path)
    )
    unaffected, affected = store.split_compact(incoming)
    merged = materialize(upsert_latest(affected, incoming))
    if not merged.filter("outcome != 'kept' OR stored_rows > 1").isEmpty():
        store.replace_compacted(merged)
    return merged.drop("stored_rows").unionByName(
        unaffected.withColumn("outcome", F.lit("kept"))
    )


def _quarantine_rejected(
    loads: DataFrame, exchange_dim: DataFrame, quarantine_path: str
) -> DataFrame:
    rejected = materialize(find_rejected_loads(loads, exchange_dim))
    insert_missing_rows(
        lookup_join(loads, rejected, ["load_id"]), quarantine_path, ["load_id"]
    )
    if num_rejected := rejected.count():
        sample = [
            row.asDict() for row in rejected.orderBy("load_id").take(FAILURES_LOGGED)
        ]
        log.warning(
            "%d loads failed and are set aside in %s: %s",
            num_rejected,
            quarantine_path,
            sample,
        )
    return rejected
