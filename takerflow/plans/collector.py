"""Data quality checks for the collector: fetch gaps and data lost to its processing rules."""

from pyspark.sql import DataFrame, SparkSession

from takerflow.analytics import collection, drift, legacy, sketches
from takerflow.sources.payloads import read_payloads
from takerflow.sources.tables import read_table
from takerflow.sources.trade_store import read_trades


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls, empty polls and page sizes per exchange and hour."""
    return collection.compute_feed_health(read_payloads(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift per exchange: trade fields and types present, added or removed."""
    return drift.compute_field_drift(read_payloads(spark, data_dir))


def validate_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that had invalid arguments or need a restart, with the number of polls needed."""
    runs = read_table(spark, data_dir, "ingest_runs")
    return collection.check_run_status(runs, read_table(spark, data_dir, "payloads"))


def poll_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative trade counts per poll and flag pages that don't overlap earlier ones."""
    return collection.compute_poll_progress(
        read_table(spark, data_dir, "polled_trades")
    )


def missed_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade id ranges that polling missed, so they can be refetched."""
    return collection.find_trade_id_gaps(read_trades(spark, data_dir))


def linked_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs that share trades and must therefore be recomputed together."""
    return collection.group_overlapping_runs(
        read_table(spark, data_dir, "polled_trades")
    )


def trimmed_edge_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded minutes that each run drops outside the overlap of its buy and sell series."""
    return legacy.find_trimmed_minutes(read_table(spark, data_dir, "polled_trades"))


def position_alignment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where the legacy collector takes the sell volume from the wrong minute."""
    return legacy.find_alignment_errors(read_table(spark, data_dir, "polled_trades"))


def row_dedup_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trades and volume that the legacy collector incorrectly drops as duplicates."""
    return legacy.compute_row_dedup_loss(read_trades(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade arrival delays, which show how long a minute can still receive late data."""
    return sketches.estimate_arrival_delays(
        read_table(spark, data_dir, "polled_trades")
    )
