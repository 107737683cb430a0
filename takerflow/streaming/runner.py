"""Helpers for starting streaming queries and writing each micro-batch exactly once.

``every`` is the trigger interval, such as ``"2 seconds"``. Without it, a query processes the
available input and stops. The checkpoint is stored inside the output table, as neither is usable
without the other.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from takerflow.sources.committed import CommittedTable, Progress
from takerflow.workspace import (
    SHUFFLE_SETTING,
    is_local,
    setting,
    get_shuffle_partitions,
)

LAST_BATCH = "last_batch"

# Prevents streams started from different threads from restoring each other's config values.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """The running queries of one job.

    Attributes:
        read: Reads the job's output so far.
        read_set_aside: Reads the rejected or late rows, if the job stores any.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    read_set_aside: Callable[[], DataFrame] | None = None

    def wait(self) -> DataFrame:
        """Wait for all queries to finish and return the result. If one fails, stop all and raise."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same folder resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def start_append_stream(
    stream: DataFrame, path: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append the stream to a Parquet folder, committing each batch atomically."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )

    def read_output() -> DataFrame:
        return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)

    return StreamJob([_start_query(spark, writer, path, every)], read_output)


def start_batch_writer(
    stream: DataFrame,
    table: CommittedTable,
    write_batch: Callable[[DataFrame, Progress], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each batch not yet committed to the table.

    ``write_batch`` must record the progress that it receives in the same commit as the rows.
    """

    def write_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress.get(LAST_BATCH, -1):
            write_batch(batch, {LAST_BATCH: batch_id})

    writer = stream.writeStream.foreachBatch(write_once)
    return _start_query(stream.sparkSession, writer, table.path, every)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        # Each partition of a cached batch costs one task per job, however few rows it has.
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    # A query copies the session config at startup, so the override is only needed until then.
    with _start_lock, setting(spark, SHUFFLE_SETTING, str(num_partitions)):
        return writer.option("checkpointLocation", f"{path}/_checkpoint").start()
