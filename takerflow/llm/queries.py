"""Queries that run the corpus operators with production settings on a data directory's tables."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.decontamination import find_contamination
from takerflow.llm.expressions import or_empty
from takerflow.llm.frames import create_scratch_dir
from takerflow.llm.lattice import load_vocabulary
from takerflow.llm.line_dedup import dedup_lines
from takerflow.llm.lm_scoring import score_documents
from takerflow.llm.packing import split_into_sequences
from takerflow.llm.pii import pseudonymise
from takerflow.llm.quality import STATISTICS, apply_quality_rules
from takerflow.llm.secret_scan import ENTROPY, RULES, scan_secrets
from takerflow.llm.simhash import cluster_by_simhash
from takerflow.llm.suffix_dedup import remove_repeated_spans
from takerflow.llm.tables import read_benchmark, read_documents, read_pages
from takerflow.llm.warc import read_archive, write_archive

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 10
# Spark redacts config values from logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.takerflow.pseudonym.secret"
DEMO_KEY = "a public key for trial runs"

_log = logging.getLogger(__name__)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching pair of document and benchmark item, with evidence of the overlap."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a retained-bytes hash."""
    n_bytes = F.octet_length(or_empty("text")).cast("bigint")
    return remove_repeated_spans(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on nine of ten folds."""
    vocabulary = load_vocabulary(_get_tokenizer_path(tokenizer_dir, SUBWORD_MODEL_FILE))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return score_documents(read_documents(spark, data_dir), vocabulary, fold != 0)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document using the key configured in ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    if key == DEMO_KEY:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return pseudonymise(
        read_documents(spark, data_dir).select("doc_id", "text"), key.encode()
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and quality filter flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata.

    The archive is temporary unless ``output_dir`` is given.
    """
    archive_dir = output_dir or create_scratch_dir(spark)
    write_archive(read_pages(spark, data_dir), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster.

    Clusters are the connected components of fingerprints within a Hamming distance of 2.
    """
    clusters = cluster_by_simhash(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return training sequence metadata, with a checksum in place of the token ids."""
    return training_sequences(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into training sequences of up to 2,048 token ids.

    Each sequence holds a single document chunk, so ``offset`` is always 0.
    """
    return split_into_sequences(
        docs, _get_tokenizer_path(tokenizer_dir, TOKENIZER_FILE), end_id=EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "batch_no",
        "ids",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans and counts of secrets in each document, without the secret values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, rule_kinds),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(ENTROPY),
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder of {filename}, or name it in TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)
