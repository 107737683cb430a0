"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

    spark-submit --py-files takerflow.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet for the next stage to read. Rerunning with the same output
directory resumes after the last completed stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.decontamination import drop_contaminated
from takerflow.llm.expressions import WORD_PATTERN
from takerflow.llm.frames import create_scratch_dir
from takerflow.llm.line_dedup import dedup_lines
from takerflow.llm.quality import apply_quality_rules
from takerflow.llm.queries import training_sequences
from takerflow.llm.simhash import drop_near_duplicates
from takerflow.llm.tables import read_benchmark, read_documents
from takerflow.sources.files import FileStore
from takerflow.workspace import new_run_name

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop low-quality documents, including null and empty ones."""
    filtered_docs = apply_quality_rules(docs.select(COLUMNS)).filter("kept")
    return _recompute_n_chars(filtered_docs, changed=F.col("n_boilerplate_lines") > 0)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents emptied as a result."""
    changed = F.col("n_exact_lines") + F.col("n_near_lines") > 0
    deduped_docs = dedup_lines(docs.select(COLUMNS)).filter(
        ~changed | F.col("text").rlike(WORD_PATTERN)
    )
    return _recompute_n_chars(deduped_docs, changed)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    return drop_contaminated(docs.select(COLUMNS), read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into sequences whose lengths are powers of two."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences.

    Each stage ignores extra columns, inherits its operator's handling of nulls, ties and duplicates,
    and returns no rows for empty input. Without ``output_dir``, results are deleted on application exit.
    """
    store = FileStore(spark, output_dir or create_scratch_dir(spark))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not store.exists(f"{name}/complete"):
            attempt_id = new_run_name()
            stage(spark, docs, sf_dir).write.parquet(f"{store.uri}/{name}/{attempt_id}")
            store.publish_text(f"{name}/complete", attempt_id)
        docs = spark.read.parquet(
            f"{store.uri}/{name}/{store.read_text(f'{name}/complete')}"
        )
    return docs


def _recompute_n_chars(docs: DataFrame, changed: Column) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text changed and select the document columns."""
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="where the stages' results are kept")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir, options.output_dir).groupBy("length").count().show()
