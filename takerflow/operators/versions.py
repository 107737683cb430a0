"""Deduplicate and upsert versioned bars.

The stored tables are append-only, so a minute has a row from every load that covered it. The
*latest* row has the greatest ``created_at``, with ties broken by buy volume, then sell volume
(null lowest, NaN highest). Volumes are never summed across versions.

Latest rows are selected by aggregation rather than a ranking window, so a minute with many
versions is reduced map-side to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import day_of
from takerflow.functions.numbers import zero_if_missing
from takerflow.operators.joins import join_summary
from takerflow.operators.sizing import aggregate_with_skew_handling
from takerflow.schemas import BAR_KEY, DAY, STORED_COLUMNS, VOLUMES

# Sorting is fastest with the highest-cardinality column first.
MINUTE_FIRST_KEY = BAR_KEY[::-1]


def version() -> Column:
    """Return a struct of load time and volumes that sorts highest for the latest row."""
    return F.struct("created_at", *VOLUMES)


def keep_latest(stored: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row for each minute, plus ``aggregates`` computed over all its rows."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    latest_bars = stored.groupBy(*MINUTE_FIRST_KEY).agg(
        F.max(version()).alias("latest"), *agg_exprs
    )
    return latest_bars.select("*", "latest.*").select(*STORED_COLUMNS, *aggregates)


def get_current_bars(stored: DataFrame) -> DataFrame:
    """Return the latest bar per minute for analysis, with missing volumes filled with 0."""
    return keep_latest(stored).select(
        *BAR_KEY, *(zero_if_missing(name).alias(name) for name in VOLUMES)
    )


def dedup_per_load(stored: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the highest-volume row per minute and load, with the minute's ``extra_columns``."""
    max_volumes = F.max(F.struct(*VOLUMES)).alias("best")
    deduped = stored.groupBy(*MINUTE_FIRST_KEY, "created_at", *extra_columns).agg(
        max_volumes
    )
    return deduped.select("*", "best.*").select(*STORED_COLUMNS, *extra_columns)


def upsert_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars, returning each minute's latest row and its ``stored_rows`` count.

    ``outcome`` is ``inserted`` for a new minute, ``updated`` if an incoming row supersedes every
    stored row, and ``kept`` otherwise.
    """
    is_stored = F.col("is_stored")
    combined = stored.select(
        *STORED_COLUMNS, F.lit(True).alias("is_stored")
    ).unionByName(incoming.select(*STORED_COLUMNS, F.lit(False).alias("is_stored")))
    merged = keep_latest(
        combined,
        stored_rows=F.count_if(is_stored),
        was=F.max(F.when(is_stored, version())),
    )
    outcome = (
        F.when(F.col("stored_rows") == 0, "inserted")
        .when(version() > F.col("was"), "updated")
        .otherwise("kept")
    )
    return merged.select(*STORED_COLUMNS, outcome.alias("outcome"), "stored_rows")


def upsert_overwrite(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep each minute's incoming row regardless of load time, or else its latest stored row.

    The result is range-partitioned by exchange and day, so it can be written without a shuffle.
    """
    combined = stored.select(
        *STORED_COLUMNS, F.lit(False).alias("is_incoming")
    ).unionByName(incoming.select(*STORED_COLUMNS, F.lit(True).alias("is_incoming")))
    preferred_version = F.max(F.struct("is_incoming", "created_at", *VOLUMES)).alias(
        "winner"
    )
    partition_keys = ["exchange_name", DAY, "symbol", "minute_kst"]
    merged = aggregate_with_skew_handling(
        combined.withColumn(DAY, day_of("minute_kst")),
        partition_keys,
        lambda df: df.groupBy(*partition_keys).agg(preferred_version),
        in_order=True,
    )
    return merged.select("*", "winner.*").select(*STORED_COLUMNS)


def count_loads_per_minute(stored: DataFrame) -> DataFrame:
    """Return the row count, version count, and first and latest load times for each minute."""
    agg_exprs = (
        F.count("*").alias("row_count"),
        F.count_distinct("created_at").alias("version_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("latest_created_at"),
    )
    loads = stored.select(*BAR_KEY, "created_at")
    return aggregate_with_skew_handling(
        loads, BAR_KEY, lambda df: df.groupBy(*BAR_KEY).agg(*agg_exprs)
    )


def find_duplicate_minutes(stored: DataFrame) -> DataFrame:
    """Return ``count_loads_per_minute`` for minutes with more than one row."""
    return count_loads_per_minute(stored).filter(F.col("row_count") > 1)


def find_duplicate_rows(stored: DataFrame) -> DataFrame:
    """Return all rows with a duplicate bar key, each with its minute's ``row_count``."""
    row_counts = count_loads_per_minute(stored).select(*BAR_KEY, "row_count")
    duplicates = join_summary(
        stored, row_counts, MINUTE_FIRST_KEY, where=F.col("row_count") > 1
    )
    return duplicates.select(*stored.columns, "row_count")


def get_latest_load_times(stored: DataFrame) -> DataFrame:
    """Return ``latest_created_at`` for each minute with more than one row."""
    return find_duplicate_minutes(stored).select(*BAR_KEY, "latest_created_at")


def mark_stale(stored: DataFrame) -> DataFrame:
    """Add a ``stale`` flag marking rows superseded by a later load of the same minute.

    All rows in a load share one ``created_at``, but staleness is evaluated per minute because
    other minutes in that load may have no newer version.
    """
    latest_created_at = F.col("latest_created_at")
    load_stats = count_loads_per_minute(stored).drop("version_count")
    is_reloaded = F.col("first_created_at") < latest_created_at
    joined = join_summary(
        stored, load_stats, MINUTE_FIRST_KEY, where=is_reloaded, how="left"
    )
    is_stale = F.coalesce(F.col("created_at") < latest_created_at, F.lit(False))
    return joined.select(*stored.columns, is_stale.alias("stale"))


def get_distinct_versions(stored: DataFrame) -> DataFrame:
    """Return the distinct combinations of bar key and load time."""
    return stored.select(*BAR_KEY, "created_at").distinct()


def drop_null_bars(stored: DataFrame) -> DataFrame:
    """Drop rows where either volume is null or NaN."""
    return stored.dropna(subset=list(VOLUMES))
