"""Backfill, repair and sort jobs that read from the trade archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.operators.bars import (
    build_bars_from_archive,
    aggregate_archive_by_minute,
    stamp_created_at,
)
from takerflow.operators.numbering import number_rows
from takerflow.operators.sizing import estimate_num_tasks
from takerflow.operators.trades import dedup_trades
from takerflow.operators.versions import MINUTE_FIRST_KEY, keep_latest, upsert_overwrite
from takerflow.schemas import BAR_KEY, BUY_VOLUME, MARKET_KEY, SELL_VOLUME, VOLUMES
from takerflow.sources.bar_store import BarStore
from takerflow.sources.committed import overwrite_table
from takerflow.workspace import materialize

REPAIR_TOLERANCE = 1e-6


def backfill(
    archive: DataFrame, store: BarStore, created_at: datetime | None = None
) -> None:
    """Rebuild every market's bars and overwrite the corresponding days in the store."""
    store.replace_days(stamp_created_at(build_bars_from_archive(archive), created_at))


def publish_rebuilt_bars(
    archive: DataFrame, store: BarStore, created_at: datetime
) -> None:
    """Replace all versions of each rebuilt minute, and keep the latest version of other minutes.

    The write is one atomic commit, so readers see all exchanges either before or after the update.
    """
    rebuilt = stamp_created_at(
        materialize(build_bars_from_archive(archive)), created_at
    )
    _, stored = store.split_compact(rebuilt)
    store.replace_compacted(upsert_overwrite(stored, rebuilt), rebalance=False)


def repair(archive: DataFrame, store: BarStore) -> DataFrame:
    """Reconcile the store with the archive, appending bars for missing or incorrect minutes.

    Returns each traded minute with its stored volumes and an ``outcome``: ``inserted``,
    ``confirmed`` or ``corrected``.
    """
    stored = keep_latest(store.read()).withColumnsRenamed(
        {BUY_VOLUME: "stored_buy", SELL_VOLUME: "stored_sell"}
    )
    outcome = (
        F.when(F.col("created_at").isNull(), "inserted")
        .when(
            _volumes_match(BUY_VOLUME, "stored_buy")
            & _volumes_match(SELL_VOLUME, "stored_sell"),
            "confirmed",
        )
        .otherwise("corrected")
    )
    joined = aggregate_archive_by_minute(archive).join(
        stored.hint("merge"), list(MINUTE_FIRST_KEY), "left"
    )
    report = materialize(
        joined.select(
            *BAR_KEY,
            *VOLUMES,
            "stored_buy",
            "stored_sell",
            outcome.alias("outcome"),
            "created_at"
        )
    )
    # A correction must supersede the stored row even if clock skew gave it a future timestamp.
    min_load_time = F.timestamp_micros(F.unix_micros("created_at") + 1)
    load_time = F.greatest(F.lit(datetime.now(UTC)), min_load_time)
    store.append(
        report.filter("outcome != 'confirmed'").withColumn("created_at", load_time)
    )
    return report.drop("created_at")


def number_newest_first(archive: DataFrame) -> DataFrame:
    """Deduplicate trades, sort by market and assign ``row_no`` within each market, newest first."""
    value_cols = ("time_utc", "side", "price", "qty")
    order_by = [F.desc("time_utc"), F.desc("trade_id")]
    trades = dedup_trades(archive, *value_cols)
    num_tasks = estimate_num_tasks(archive.sparkSession, archive.count())
    numbered = number_rows(trades, ["symbol", "exchange_name"], order_by, num_tasks)
    return numbered.select(*MARKET_KEY, "trade_id", "row_no", *value_cols)


def write_newest_first(archive: DataFrame, path: str) -> DataFrame:
    """Write trades sorted newest first within each market, across files in file name order."""
    return overwrite_table(number_newest_first(archive), path)


def _volumes_match(expected_col: str, stored_col: str) -> Column:
    is_close = F.abs(F.col(expected_col) - F.col(stored_col)) <= REPAIR_TOLERANCE
    return ~F.isnan(stored_col) & (
        is_close | (F.col(expected_col) == F.col(stored_col))
    )
