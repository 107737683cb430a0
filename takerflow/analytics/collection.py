"""Collector health reports: failed polls, incomplete runs and potentially missed trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import EXCHANGE_NAMES
from takerflow.functions.clock import HOUR, kst_period
from takerflow.functions.limits import PAGE_LIMIT
from takerflow.functions.numbers import has_multiple_values
from takerflow.operators.components import connected_components
from takerflow.operators.decode import with_page_size
from takerflow.operators.gaps import find_gaps
from takerflow.operators.joins import join_summary, lookup_join
from takerflow.operators.ordering import BLOCK, id_block, with_running_sums
from takerflow.operators.trades import DEDUP_KEY, with_fingerprint, with_taker_side
from takerflow.schemas import MARKET_KEY, POLLED_MARKET_KEY, POLLED_RUN_KEY
from takerflow.workspace import materialize


def compute_feed_health(payloads: DataFrame) -> DataFrame:
    """Summarize failed polls, empty polls and page sizes per exchange and hour."""
    parsed = with_page_size(
        payloads.filter(F.col("exchange_name").isin(*EXCHANGE_NAMES))
    )
    # Deduplicate after parsing to shuffle page sizes instead of full response bodies.
    hour = kst_period("polled_at", HOUR).alias("hour_kst")
    page_size = F.col("page_size")
    polls = parsed.select("poll_id", "exchange_name", hour, page_size).distinct()
    return polls.groupBy("exchange_name", "hour_kst").agg(
        F.count("*").alias("polls"),
        F.count_if(page_size.isNull()).alias("failed_polls"),
        F.count_if(page_size == 0).alias("empty_polls"),
        F.sum(F.coalesce(page_size, F.lit(0))).alias("records"),
        F.max(F.coalesce(page_size, F.lit(0))).alias("largest_page"),
    )


def check_run_status(runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Validate each run's arguments and compare its requested and landed poll counts."""
    landed_counts = payloads.groupBy("run_id").agg(
        F.count_distinct("poll_id").alias("landed")
    )
    landed_polls = F.coalesce("landed", F.lit(0))
    requested_polls = F.coalesce("n_polls", F.lit(0))
    is_known_exchange = F.coalesce(
        F.col("exchange_name").isin(*EXCHANGE_NAMES), F.lit(False)
    )
    status = (
        F.when(~is_known_exchange, "bad_exchange")
        .when(requested_polls < 1, "bad_poll_count")
        .when(landed_polls == 0, "not_started")
        .when(landed_polls < requested_polls, "stopped_early")
        .otherwise("complete")
    )
    limit = F.when(
        F.col("page_limit").rlike(r"\A\d+\z"), F.col("page_limit").try_cast("int")
    )
    is_incomplete = status.isin("not_started", "stopped_early")
    return runs.join(landed_counts, "run_id", "left").select(
        "run_id",
        status.alias("status"),
        F.when(PAGE_LIMIT.accepts(limit), limit).alias("accepted_limit"),
        landed_polls.alias("landed_polls"),
        F.when(is_incomplete, requested_polls - landed_polls)
        .otherwise(0)
        .alias("polls_left"),
    )


def compute_poll_progress(polled: DataFrame) -> DataFrame:
    """Count the new trades in each poll, with a running total per run.

    ``no_overlap`` flags a page that shares no trades with earlier pages, meaning that trades may
    have been missed between polls.
    """
    poll_key = ["run_id", "poll_no"]
    trade_key = [*DEDUP_KEY, *POLLED_RUN_KEY]
    deliveries = (
        with_fingerprint(with_taker_side(polled)).groupBy(*trade_key, "poll_no").count()
    )
    page_stats = deliveries.groupBy(*poll_key).agg(
        F.sum("count").alias("delivered_rows"), F.count("*").alias("page_trades")
    )
    new_counts = (
        deliveries.groupBy(*trade_key)
        .agg(F.min("poll_no").alias("poll_no"))
        .groupBy(*poll_key)
        .count()
    )
    polls = page_stats.join(new_counts, poll_key, "left").withColumns(
        {"new_trades": F.coalesce("count", F.lit(0)), BLOCK: id_block("poll_no")}
    )
    sum_exprs = {"total_trades": F.col("new_trades"), "polls_so_far": F.lit(1)}
    no_overlap = (F.col("polls_so_far") > 1) & (
        F.col("new_trades") == F.col("page_trades")
    )
    return with_running_sums(
        materialize(polls), ["run_id"], ["poll_no"], sum_exprs
    ).select(
        *poll_key,
        "delivered_rows",
        "new_trades",
        "total_trades",
        no_overlap.alias("no_overlap"),
    )


def find_trade_id_gaps(archive: DataFrame) -> DataFrame:
    """Find missing trade ID ranges per market, with the timestamps of the adjacent trades."""
    trade_ids = archive.select(
        *MARKET_KEY, F.col("trade_id").alias("number"), "time_utc"
    )
    return find_gaps(trade_ids, MARKET_KEY).select(
        *MARKET_KEY,
        F.col("first").alias("first_missing_id"),
        F.col("last").alias("last_missing_id"),
        (F.col("last") - F.col("first") + 1).alias("missing_ids"),
        F.col("before.time_utc").alias("time_before"),
        F.col("after.time_utc").alias("time_after"),
    )


def group_overlapping_runs(polled: DataFrame) -> DataFrame:
    """Group runs that share trades, directly or transitively.

    For each trade, every run containing it gets an edge only to the smallest run ID containing it.
    This yields the same connected components as linking every pair of those runs.
    """
    trade_key = ["trade_id", *POLLED_MARKET_KEY]
    trade_runs = polled.filter(F.col("trade_id").isNotNull()).select(
        *trade_key, "run_id"
    )
    trade_stats = trade_runs.groupBy(*trade_key).agg(
        F.min("run_id").alias("least"),
        has_multiple_values("run_id").alias("shared"),
        F.count("*").alias("row_count"),
    )
    edges = join_summary(
        trade_runs, trade_stats, trade_key, where=F.col("shared")
    ).select("run_id", "least")
    components = connected_components(edges).withColumnRenamed("node", "run_id")

    runs = materialize(
        polled.groupBy("run_id")
        .agg(F.min("time_kst").alias("first"), F.max("time_kst").alias("last"))
        .join(components, "run_id", "left")
        .withColumn("group_id", F.coalesce("component", "run_id"))
    )
    groups = runs.groupBy("group_id").agg(
        F.count("*").alias("group_runs"),
        F.min("first").alias("first_time_kst"),
        F.max("last").alias("last_time_kst"),
    )
    return lookup_join(runs, groups, ["group_id"]).select("run_id", *groups.columns)
