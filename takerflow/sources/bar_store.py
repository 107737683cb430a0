"""Readers for stored bars, and the writable store that jobs maintain in ``<folder>/bars``."""

import uuid
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerflow.exchanges import EXCHANGES
from takerflow.functions.clock import day_of
from takerflow.operators.joins import lookup_join
from takerflow.schemas import DAY, STORED_BARS_SCHEMA, STORED_COLUMNS
from takerflow.sources.committed import CommittedTable
from takerflow.sources.files import FileStore
from takerflow.sources.tables import has_table, read_bar_tables, union_all
from takerflow.sources.upserts import UpsertTable

STORE_FOLDER = "bars"
BACKFILL_FOLDER = "backfilled_bars"
STREAMED_FOLDER = "ingest_responses/minutes"
PARTITION_COLUMNS = ("exchange_name", DAY)
MOST_RECEIPT_FOLDERS = 16


def with_day(bars: DataFrame) -> DataFrame:
    """Add ``day_kst``, the date of ``minute_kst``."""
    return bars.withColumn(DAY, day_of("minute_kst"))


class BarStore:
    """A table of bar versions, partitioned by exchange and KST day.

    All exchanges share one commit log, so a load that spans several of them is still atomic.
    A partition is *compacted* from the time it is rewritten with one row per minute until the next
    write to it. Compaction skips such partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(f"{STORED_BARS_SCHEMA}, {DAY} date")
        self.table = CommittedTable.open_or_create(
            spark, path, schema, PARTITION_COLUMNS
        )

    @property
    def is_seeded(self) -> bool:
        """Whether the store has been initialized with the pre-existing bars."""
        return "seeded" in self.table.progress

    def seed(self, existing_bars: DataFrame) -> Self:
        """Initialize the store with a copy of existing bars, unless it is already seeded."""
        if not self.is_seeded:
            self.table.append(with_day(existing_bars), {"seeded": True})
        return self

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.read_with_day().select(*STORED_COLUMNS)

    def read_with_day(self) -> DataFrame:
        """Read all stored rows, including ``day_kst`` for partition pruning."""
        return self.table.read()

    def append(self, bars: DataFrame) -> None:
        """Append the bars as additional versions of their minutes."""
        self.table.append(with_day(bars))

    def replace_days(self, bars: DataFrame) -> None:
        """Overwrite each (exchange, day) partition present in ``bars``."""
        self.table.replace(with_day(bars), partitions=())

    def rewrite_changed_days(self, bars: DataFrame, changes: DataFrame) -> None:
        """Like ``replace_days``, but only for the days present in ``changes``."""
        if days := {day for _, day in self.table.partitions_of(with_day(changes))}:
            self.replace_days(
                with_day(bars).filter(F.col(DAY).isin(*map(date.fromisoformat, days)))
            )

    def split_compact(
        self, incoming: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into compacted partitions unaffected by ``incoming``, and all other rows."""
        partitions = self.table.partitions()
        compacted_version = self.table.progress.get("compacted", 0)
        compacted = {
            partition
            for partition, commits in partitions.items()
            if max(commits) <= compacted_version
        }
        if compacted and incoming is not None:
            compacted -= self.table.partitions_of(with_day(incoming))
        return self.table.read(compacted).drop(DAY), self.table.read(
            partitions.keys() - compacted
        ).drop(DAY)

    def replace_compacted(self, bars: DataFrame, rebalance: bool = True) -> None:
        """Replace the second result of ``split_compact`` with bars that have one row per minute.

        ``rebalance`` is unnecessary if each task holds only a few exchanges and days.
        """
        self.table.replace(
            with_day(bars), (), {"compacted": self.table.version + 1}, rebalance
        )

    def not_yet_loaded(
        self, df: DataFrame, load_key: str, sizes: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose (``load_key``, exchange) has not been recorded by ``append_loads``.

        If the current load ``sizes`` are given, also return all rows of loads that have grown since.
        """
        join_keys = [load_key, "exchange_name"]
        receipts = self._receipts(load_key)
        if receipts is None:
            return df
        if sizes is not None:
            joined_sizes = sizes.join(
                receipts.withColumnRenamed("size", "loaded"), join_keys
            )
            receipts = joined_sizes.filter("size <= loaded")
        return lookup_join(df, receipts.select(*join_keys), join_keys, "left_anti")

    def append_loads(
        self, bars: DataFrame, load_key: str, sizes: DataFrame | None = None
    ) -> None:
        """Atomically append bars and a receipt marking each of their loads as processed.

        ``load_key`` is the bigint column that identifies a load, such as ``run_id``. Receipts are
        stored separately, so a load stays recorded even after all its bars are superseded.
        For loads that may still grow, pass the ``compute_load_sizes`` result for the bars' input.
        """
        receipts = (
            bars.withColumn("size", F.lit(None).cast("bigint"))
            if sizes is None
            else sizes
        )
        receipts = receipts.select(load_key, "exchange_name", "size")
        folders = self.table.progress.get(f"receipts/{load_key}", [])
        if len(folders) >= MOST_RECEIPT_FOLDERS:
            receipts = receipts.unionByName(self._receipts(load_key))
            folders = []
        folder = f"receipts/{load_key}/{uuid.uuid4().hex}"
        receipts.distinct().write.parquet(f"{self.table.path}/{folder}")
        self.table.append(with_day(bars), {f"receipts/{load_key}": [*folders, folder]})

    def _receipts(self, load_key: str) -> DataFrame | None:
        folders = self.table.progress.get(f"receipts/{load_key}")
        if not folders:
            return None
        schema = f"{load_key} bigint, exchange_name string, size bigint"
        paths = (f"{self.table.path}/{folder}" for folder in folders)
        return self.table.spark.read.schema(schema).parquet(*paths)


def compute_load_sizes(df: DataFrame, load_key: str, size: Column) -> DataFrame:
    """Compute each load's size. The ``size`` aggregate must increase whenever a load gains input."""
    return df.groupBy(load_key, "exchange_name").agg(size.alias("size"))


def open_store(spark: SparkSession, folder: str) -> BarStore:
    """Open the store in a job's output folder, creating an empty one if needed."""
    return BarStore(spark, f"{folder}/{STORE_FOLDER}")


def open_working_copy(spark: SparkSession, data_dir: str, folder: str) -> BarStore:
    """Open the store in a job's output folder, seeding it from ``data_dir`` on first use."""
    store = open_store(spark, folder)
    if FileStore(spark, data_dir).uri != FileStore(spark, folder).uri:
        return store.seed(read_stored_bars(spark, data_dir))
    if _has_bar_tables(spark, data_dir):
        return store.seed(read_bar_tables(spark, data_dir))
    return store


def read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bars stored in ``data_dir``, including duplicates and superseded versions.

    Unions the input tables with the store that jobs have written there. Once seeded, the store
    replaces the input tables. Backfilled bars and the traded minutes from streaming ingestion are
    included as additional versions.
    """
    return read_dated_bars(spark, data_dir).drop(DAY)


def read_dated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_stored_bars``, but include ``day_kst`` for pruning the store's partitions."""
    dfs, is_seeded = [], False
    for folder in (STORE_FOLDER, BACKFILL_FOLDER):
        if CommittedTable.exists(spark, f"{data_dir}/{folder}"):
            store = BarStore(spark, f"{data_dir}/{folder}")
            dfs.append(store.read_with_day())
            is_seeded |= store.is_seeded
    if CommittedTable.exists(spark, f"{data_dir}/{STREAMED_FOLDER}"):
        dfs.append(read_streamed_bars(spark, data_dir))
    if not dfs or (not is_seeded and _has_bar_tables(spark, data_dir)):
        dfs.append(with_day(read_bar_tables(spark, data_dir)))
    return union_all(dfs)


def read_streamed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest row, with ``day_kst``, for each minute written by streaming ingestion."""
    minutes_table = UpsertTable(spark, f"{folder}/{STREAMED_FOLDER}")
    return minutes_table.read_with_day().select(*STORED_COLUMNS, DAY)


def _has_bar_tables(spark: SparkSession, data_dir: str) -> bool:
    return any(has_table(spark, data_dir, exchange.table) for exchange in EXCHANGES)
