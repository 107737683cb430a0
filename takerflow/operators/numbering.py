"""Ordered row numbering for groups of any size.

A ranking window sorts each group in a single task. A global sort instead produces evenly sized
range partitions, splitting groups where necessary. Each row number is then derived from the row's
index in its partition and the sizes of the preceding partitions. The sorted rows are materialized
first, so a retried task sees the same rows in the same order.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName
from takerflow.operators.joins import fits_broadcast
from takerflow.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores a row's index in its partition.
ROW_INDEX_BITS = 33


def sort_evenly(
    rows: DataFrame, order: Sequence[ColumnOrName], keep: Sequence[str], tasks: int = 1
) -> DataFrame:
    """Sort rows and materialize the ``keep`` columns, allowing ties to span partitions.

    ``tasks`` sets the number of partitions if greater than 1; otherwise Spark chooses.
    """
    tagged = rows.withColumn("origin", F.spark_partition_id())
    order = [*order, "origin"]
    if tasks > 1:
        sorted_df = tagged.repartitionByRange(tasks, *order).sortWithinPartitions(
            *order
        )
    else:
        sorted_df = tagged.orderBy(*order)
    return materialize(sorted_df.select(*keep))


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_INDEX_BITS - 1)


def compute_partition_offset(sorted_df: DataFrame) -> Column:
    """Count rows per partition and return a column with the total for all preceding partitions."""
    sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_ids = range(max(sizes, default=-1) + 1)
    offsets = list(accumulate((sizes.get(pid, 0) for pid in partition_ids), initial=0))
    offset_array = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
    return F.coalesce(F.get(offset_array, F.spark_partition_id()), F.lit(offsets[-1]))


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], tasks: int = 1
) -> DataFrame:
    """Sort rows by ``keys`` and ``order``, and add a 1-based ``row_no`` within each group.

    See ``sort_evenly`` for ``tasks``.
    """
    segment_keys = [*keys, "partition"]
    indexed = sort_evenly(rows, [*keys, *order], rows.columns, tasks).withColumns(
        {"partition": F.spark_partition_id(), "place": row_index_in_partition()}
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy("partition")
    )
    offset = (running_count - F.max("place")).alias("shift")
    offsets = materialize(indexed.groupBy(*segment_keys).agg(offset))
    columns = [*rows.columns, (F.col("place") + F.col("shift")).alias("row_no")]
    if fits_broadcast(offsets):
        return indexed.join(F.broadcast(offsets), segment_keys).select(*columns)
    return (
        indexed.join(offsets.hint("merge"), segment_keys)
        .select(*columns)
        .orderBy(*keys, "row_no")
    )
