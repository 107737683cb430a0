"""Streaming jobs over stored bars. Each job's only state is its output table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.limits import BAR_LIMIT
from takerflow.operators.ordering import top_k_per_group
from takerflow.operators.versions import MINUTE_FIRST_KEY, keep_latest
from takerflow.schemas import MARKET_KEY, VOLUMES
from takerflow.sources.bar_store import with_day
from takerflow.sources.committed import CommittedTable, Progress
from takerflow.sources.upserts import UpsertTable
from takerflow.streaming.runner import StreamJob, start_batch_writer


def follow_latest(
    stored: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert each minute bar's latest version into ``latest``, along with its first load time."""
    bars = with_day(stored.withColumn("first_created_at", F.col("created_at")))
    table = UpsertTable.like(bars, f"{folder}/latest", MINUTE_FIRST_KEY)

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        versions = batch.unionByName(table.read_matching(batch, MINUTE_FIRST_KEY))
        latest = keep_latest(versions, first_created_at=F.min("first_created_at"))
        table.upsert(with_day(latest), progress)

    return StreamJob([start_batch_writer(bars, table, merge_batch, every)], table.read)


def follow_newest(
    stored: DataFrame,
    folder: str,
    every: str | None = None,
    count: int = BAR_LIMIT.most,
) -> StreamJob:
    """Maintain the latest version of each market's ``count`` most recent bars in ``newest``.

    An evicted minute can never re-enter the top ``count``, so each update needs only the current
    table and the batch.
    """

    def select_recent_bars(bars: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            keep_latest(bars), MARKET_KEY, [F.desc("minute_kst")], count
        )
        return ranked.select(
            *MARKET_KEY, "row_no", "minute_kst", *VOLUMES, "created_at"
        )

    spark = stored.sparkSession
    table = CommittedTable.open_or_create(
        spark, f"{folder}/newest", select_recent_bars(stored).schema
    )

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        table.replace(
            select_recent_bars(batch.unionByName(table.read().drop("row_no"))),
            progress=progress,
        )

    return StreamJob(
        [start_batch_writer(stored, table, merge_batch, every)], table.read
    )
