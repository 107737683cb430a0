"""Readers for the input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

import math
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from takerflow.exchanges import EXCHANGES
from takerflow.schemas import TABLE_SCHEMAS
from takerflow.sources.files import FileStore

REPLAY_BATCHES = 3
REPLAY_FILES_PER_BATCH = 4
MAX_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether an input table exists."""
    return FileStore(spark, data_dir).exists(f"{name}.parquet")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the input bar tables of all exchanges."""
    return union_all(
        read_table(spark, data_dir, exchange.table) for exchange in EXCHANGES
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, using the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str, live: bool = False
) -> DataFrame:
    """Read an input table as a stream.

    A folder is streamed in place, so files that arrive later are picked up. A ``live`` stream
    processes them as they arrive; otherwise the backlog is spread over several micro-batches.
    A micro-batch can't be smaller than a file, so a single-file table is first split into files
    under ``output_dir``, which are reused on restart.
    """
    folder = table_path(data_dir, name)
    if FileStore(spark, folder).is_file():
        folder = _split_into_files(
            read_table(spark, data_dir, name), f"{output_dir}/landing/{name}"
        )
    if live:
        return read_parquet_stream(spark, folder, name)
    num_files = len(spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder).inputFiles())
    files_per_batch = max(math.ceil(num_files / REPLAY_BATCHES), 1)
    return read_parquet_stream(
        spark, folder, name, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def stream_stored_bars(
    spark: SparkSession, data_dir: str, output_dir: str, live: bool = False
) -> DataFrame:
    """Read the bar tables of all exchanges as one stream."""
    return union_all(
        stream_table(spark, data_dir, exchange.table, output_dir, live)
        for exchange in EXCHANGES
    )


def _split_into_files(df: DataFrame, landing_dir: str) -> str:
    """Write ``df`` as several files, unless already written, and return their folder."""
    files = FileStore(df.sparkSession, landing_dir)
    if not files.exists("complete"):
        attempt_id = uuid.uuid4().hex
        records_per_file = math.ceil(
            df.count() / (REPLAY_BATCHES * REPLAY_FILES_PER_BATCH)
        )
        df.write.option("maxRecordsPerFile", records_per_file).parquet(
            f"{landing_dir}/{attempt_id}"
        )
        files.publish_text("complete", attempt_id)
    return f"{landing_dir}/{files.read_text('complete')}"
