"""Readers for the corpus tables, stored at ``<data_dir>/<name>.parquet`` as a file or directory."""

from pyspark.sql import DataFrame, SparkSession

from takerflow.sources.tables import table_path
from takerflow.workspace import repartition_for_expansion

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return _repartition_if_single_file(
        _read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return _repartition_if_single_file(
        _read_table(spark, data_dir, "pages", PAGES_SCHEMA), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return _read_table(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _repartition_if_single_file(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a single-file table, which might otherwise be processed by a single task."""
    return (
        repartition_for_expansion(df, partition_key)
        if len(df.inputFiles()) == 1
        else df
    )
