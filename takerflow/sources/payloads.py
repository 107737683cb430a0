"""Storage for raw exchange responses: the input table, a collector's landed files and the archive."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.sources.committed import CommittedTable, insert_missing_rows
from takerflow.sources.tables import read_table

PayloadSource = Literal["table", "files", "archive"]
LANDED_FOLDER = "landed"
ARCHIVE_FOLDER = "payload_archive"

PARTITION_SOURCE_COLUMNS = {
    "exchange_folder": "exchange_name",
    "symbol_folder": "symbol",
}
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"


def read_payloads(
    spark: SparkSession, data_dir: str, source: PayloadSource = "table"
) -> DataFrame:
    """Read the raw responses in ``data_dir`` for parsing.

    JSON compresses so well that an input too small to split can still be expensive to parse. Such
    inputs are repartitioned across all cores; larger ones keep their partitioning.
    """
    if source == "table":
        payloads = read_table(spark, data_dir, "payloads")
    elif source == "files":
        payloads = scan_landed_bodies(spark, f"{data_dir}/{LANDED_FOLDER}")
    elif source == "archive":
        payloads = scan_archive(spark, f"{data_dir}/{ARCHIVE_FOLDER}")
    else:
        raise ValueError(
            f"unknown source {source!r}: choose from {get_args(PayloadSource)}"
        )
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = payloads.rdd.getNumPartitions() <= parallelism // 2
    return payloads.repartition(parallelism) if needs_repartition else payloads


def _safe_folder_name(name: Column) -> Column:
    """Hash names that are unsafe in file paths. The original name is kept in the data files."""
    return F.when(name.rlike(SAFE_NAME_PATTERN), name).otherwise(F.md5(name))


def archive_polls(payloads: DataFrame, path: str) -> None:
    """Deduplicate polls and append the new ones to the archive, partitioned by exchange and symbol.

    Response bodies are stored in Parquet, which preserves them byte for byte and distinguishes
    null from empty. One file per poll would produce billions of files.
    """
    partition_cols = {
        partition_col: _safe_folder_name(F.col(source_col))
        for partition_col, source_col in PARTITION_SOURCE_COLUMNS.items()
    }
    insert_missing_rows(
        payloads.distinct().withColumns(partition_cols),
        path,
        ["poll_id"],
        list(PARTITION_SOURCE_COLUMNS),
    )


def scan_archive(
    spark: SparkSession,
    path: str,
    exchange: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Read the archived polls, pruning partitions by exchange and symbol when given."""
    polls = CommittedTable(spark, path).read()
    for (partition_col, source_col), value in zip(
        PARTITION_SOURCE_COLUMNS.items(), (exchange, symbol), strict=True
    ):
        if value is not None:
            partition_filter = F.col(partition_col) == _safe_folder_name(F.lit(value))
            polls = polls.filter(partition_filter & (F.col(source_col) == value))
    return polls.drop(*PARTITION_SOURCE_COLUMNS)


def scan_landed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved one per file, using the schema of the ``payloads`` table.

    The expected layout is ``exchange_name=<name>/symbol=<symbol>/run_id=<id>/<poll id>.json``.
    Each file's modification time is used as its poll timestamp.
    """
    schema = (
        "path string, modificationTime timestamp, length bigint, content binary,"
        " exchange_name string, symbol string, run_id bigint"
    )
    files = (
        spark.read.format("binaryFile")
        .schema(schema)
        .load(folder, pathGlobFilter="*.json")
    )
    return files.select(
        F.regexp_extract("path", r"/(\d+)\.json\z", 1).cast("bigint").alias("poll_id"),
        "run_id",
        "exchange_name",
        "symbol",
        F.col("modificationTime").alias("polled_at"),
        F.col("content").cast("string").alias("payload"),
    )
