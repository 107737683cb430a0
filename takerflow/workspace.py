"""Shared scratch space, and intermediate results that survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

_materialized: WeakSet[DataFrame] = WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="takerflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_name() -> str:
    """Generate a unique run folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a new path under the shared folder."""
    return folder or f"{get_shared_folder(spark)}/takerflow-{new_run_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and truncate its lineage, unless already done."""
    if rows not in _materialized:
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_SETTING))


def repartition_for_expansion(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition ahead of an operation that greatly increases the row count.

    The partition count is explicit because adaptive query execution sees only the small input, and
    would coalesce it into a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)
