"""Size shuffles by row count, so that more input produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, and trades and bars compress so well that a task can receive
millions of rows. With high-cardinality keys, its hash table or sort then holds nearly all of them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.workspace import get_shuffle_partitions

ROWS_PER_TASK = 250_000
# Fewer rows than this do not justify the overhead of a task, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000
SAMPLES_PER_TASK = 250
BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


def estimate_num_tasks(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to process ``row_count`` rows.

    Above the bypass merge threshold, a shuffle map task buffers all its rows to sort them. The
    result is therefore capped at the larger of that threshold and the session's shuffle partitions.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, int(row_count / MIN_ROWS_PER_TASK)
    )
    target_tasks = max(math.ceil(row_count / ROWS_PER_TASK), usable_cores, 1)
    bypass_threshold = int(spark.conf.get(BYPASS_MERGE_THRESHOLD_KEY, "200"))
    return min(target_tasks, max(bypass_threshold, get_shuffle_partitions(spark)))


def is_skewed(row_count: Column) -> Column:
    """Return whether ``row_count`` exceeds half the target number of rows per task."""
    return row_count > ROWS_PER_TASK / 2


def aggregate_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    in_order: bool = False,
) -> DataFrame:
    """Apply ``agg_fn`` to ``rows``, scaling the number of tasks with the row count.

    Rows are repartitioned by key and then aggregated. Only skewed keys are partially aggregated on
    the map side, before the shuffle. A sample is used to detect these keys and estimate the row
    count. It affects only work distribution, never the result.

    Args:
        rows: The input. It is read more than once, so it should be cached or cheap to compute.
        keys: Columns included in every grouping in ``agg_fn``.
        agg_fn: An aggregation that processes each key's rows independently.
        in_order: Use range partitioning instead of hash partitioning.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    estimated_count = F.col("count") / fraction
    sample_counts = rows.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    row_count, skewed_keys = sample_counts.agg(
        F.coalesce(F.sum(estimated_count), F.lit(0.0)),
        F.collect_list(F.when(estimated_count > ROWS_PER_TASK / 2, F.col("key"))),
    ).first()
    if row_count <= ROWS_PER_TASK and not in_order:
        return agg_fn(rows)

    def repartition(df: DataFrame) -> DataFrame:
        repartition_fn = df.repartitionByRange if in_order else df.repartition
        return repartition_fn(estimate_num_tasks(rows.sparkSession, row_count), *keys)

    if not skewed_keys:
        return agg_fn(repartition(rows))
    is_skewed_key = key_hash.isin(skewed_keys)
    return agg_fn(repartition(rows.filter(~is_skewed_key))).unionByName(
        agg_fn(rows.filter(is_skewed_key))
    )


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows. Intended for use as an aggregation function."""
    return rows.distinct()
