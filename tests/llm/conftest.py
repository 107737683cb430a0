"""Shared tokenizer, session and intermediate-result fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from takerflow.llm import frames, line_dedup, quality


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tiny_batches(spark: SparkSession) -> SparkSession:
    """A session with very small Arrow batches and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture
def steps(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every intermediate DataFrame stored by the quality rules and line deduplication."""
    captured = []
    for module in (quality, line_dedup):
        monkeypatch.setattr(
            module, "stored", lambda df: captured.append(df) or frames.stored(df)
        )
    return captured
