"""Joins that handle skewed keys.

A plain shuffle join sends all rows for a key to one task, and adaptive query execution does not
split that task when the other side comes directly from an aggregation. So the other side, which
must have few rows per key, is either broadcast after a size check or replicated across the salts of
each skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.workspace import materialize, get_shuffle_partitions

BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 50_000
# Keys beyond this limit hold too small a share of the rows to need salting and are joined unsalted.
MAX_SALTED_KEYS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Count a narrow, materialized DataFrame and return whether it is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast if it is small and a salted join if not."""
    if not _is_small_file_scan(lookup_df):
        lookup_df = materialize(lookup_df)
        if not fits_broadcast(lookup_df):
            return salted_join(df, lookup_df, keys, how)
    return df.join(F.broadcast(lookup_df), list(keys), how)


def _is_small_file_scan(df: DataFrame) -> bool:
    """Return whether the plan only reads files small enough to broadcast, even at 1 bit per key."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Aggregate"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and 8 * plan.stats().sizeInBytes() <= BROADCAST_ROWS
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate of itself that includes each key's ``row_count``.

    Works like ``lookup_join``, but reuses the counts to skip the skew detection pass. To join only
    some keys, pass ``where`` instead of filtering the summary: a skewed key with no match still
    needs salting.
    """
    row_count = F.col("row_count")
    flagged = summary.withColumn("wanted", F.lit(True) if where is None else where)
    summary = materialize(flagged.filter(F.col("wanted") | (row_count > ROWS_PER_SALT)))
    lookup_df = summary.filter("wanted").drop("wanted")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(
        df, lookup_df, keys, how, sizes=summary.select(*keys, row_count.alias("count"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Shuffle join two DataFrames, salting skewed keys to spread their rows across tasks.

    The salt is derived from a row's input partition id, so a retried task assigns the same salt.

    Args:
        left: The side that may have skewed keys.
        right: The side that is replicated for each salt.
        keys: Join key columns.
        how: Join type: inner, left, left semi or left anti.
        sizes: The ``count`` of ``left`` rows per key, if already computed.
        fan_out: Maximum number of ``right`` rows per key.
    """
    keys = list(keys)
    sizes = left.groupBy(*keys).count() if sizes is None else sizes
    required_salts = F.ceil(F.col("count") * fan_out / ROWS_PER_SALT)
    capped_salts = F.least(
        required_salts, F.lit(get_shuffle_partitions(left.sparkSession))
    ).cast("int")
    top_keys = (
        sizes.filter(required_salts > 1).orderBy(F.desc("count")).limit(MAX_SALTED_KEYS)
    )
    skewed_keys = materialize(top_keys.select(*keys, capped_salts.alias("salts")))
    if skewed_keys.isEmpty():
        return left.join(right.hint("merge"), keys, how)

    num_salts = F.coalesce("salts", F.lit(1))
    left, right = (
        side.join(F.broadcast(skewed_keys), keys, "left") for side in (left, right)
    )
    left = left.withColumn("salt", F.spark_partition_id() % num_salts).drop("salts")
    right = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("salts")
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")
