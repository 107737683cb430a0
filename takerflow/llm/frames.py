"""Shared DataFrame helpers for document keys, output columns and scratch tables."""

from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.workspace import is_local, resolve_output_folder, setting

# Key columns that identify and sort documents: the id, then a hash of the text.
DOC_KEY = ["doc", "digest"]
# Documents with a null id sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def pack_rows(table: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions, and add helper columns."""
    helper_columns = (column.alias(name) for name, column in columns.items())
    return table.select(F.struct("*").alias("row"), *helper_columns)


def pack_with_doc_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack documents with ``pack_rows`` and add the non-null ``DOC_KEY`` columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return pack_rows(docs, doc=doc_id, digest=F.xxhash64("text"), **columns)


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the given columns, replacing any with the same name."""
    row = F.col("row")
    for name, column in ({name: F.col(name) for name in names} | columns).items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in the shared folder, to be deleted when the application exits."""
    scratch_dir = resolve_output_folder(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, so they survive executor loss.

    Unlike a checkpoint, the table is columnar and has size statistics for join planning. Adaptive
    query execution can also split skewed keys in a join with it, which it can't do when one side
    comes directly from an aggregation. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_lists(rows: DataFrame) -> DataFrame:
    """Materialize per-document lists with ``stored``, adding a merge hint to prevent broadcasting.

    Position lists compress so well that the table's size on disk is a poor estimate of memory use.
    """
    return stored(rows).hint("merge")


def ship_library_to_workers(spark: SparkSession) -> None:
    """Make this library importable by Python workers in local mode. Clusters need ``--py-files``."""
    sc = spark.sparkContext
    if is_local(spark) and sc not in _contexts_with_library:
        sc.addFile(str(Path(__file__).parents[1]), recursive=True)
        _contexts_with_library.add(sc)
