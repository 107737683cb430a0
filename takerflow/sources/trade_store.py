"""The trade archive, and the writable copy that jobs maintain in ``<folder>/trade_archive``.

The copy has one row per trade and is partitioned by KST day. ``first_poll_id`` identifies a
trade's source poll, and is null for trades from the initial load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.functions.clock import kst_day
from takerflow.operators.trades import dedup_trades
from takerflow.schemas import DAY, TRADE_VALUES
from takerflow.sources.committed import CommittedTable
from takerflow.sources.tables import read_table

TRADES_FOLDER = "trade_archive"
FIRST_POLL = "first_poll_id"


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``day_kst``, the KST date of ``time_utc``."""
    return trades.withColumn(DAY, kst_day("time_utc"))


def open_writable_archive(
    spark: SparkSession, data_dir: str, folder: str
) -> CommittedTable:
    """Open the archive in a job's output folder, seeding it from ``data_dir`` on first use."""
    if archive := _find_committed_archive(spark, folder):
        return archive
    trades = dedup_trades(read_trades(spark, data_dir), *TRADE_VALUES)
    trades = with_trade_date(trades.withColumn(FIRST_POLL, F.lit(None).cast("bigint")))
    path = f"{folder}/{TRADES_FOLDER}"
    archive = CommittedTable.open_or_create(spark, path, trades.schema, [DAY])
    archive.append(trades)
    return archive


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades from the committed archive in ``data_dir``, falling back to the input table."""
    return read_dated_trades(spark, data_dir).drop(DAY)


def read_dated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_trades``, but include ``day_kst`` for pruning a committed archive's partitions."""
    if archive := _find_committed_archive(spark, data_dir):
        return archive.read().drop(FIRST_POLL)
    return with_trade_date(read_table(spark, data_dir, "trades"))


def _find_committed_archive(spark: SparkSession, folder: str) -> CommittedTable | None:
    """Return the folder's archive, or None if its initial load has not been committed."""
    path = f"{folder}/{TRADES_FOLDER}"
    if (
        CommittedTable.exists(spark, path)
        and (archive := CommittedTable(spark, path)).version
    ):
        return archive
    return None
