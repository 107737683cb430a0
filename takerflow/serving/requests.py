"""Validate bar requests and resolve their exchanges, time range and row limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import ALL_EXCHANGES, EXCHANGE_NAMES
from takerflow.functions import ColumnOrName
from takerflow.functions.clock import from_epoch_seconds, kst_day, minute_bounds
from takerflow.functions.limits import BAR_LIMIT


def has_valid_exchange() -> Column:
    """Check whether ``exchange_name`` exactly matches a known exchange or ``all_exchange``."""
    return F.col("exchange_name").isin(*EXCHANGE_NAMES, ALL_EXCHANGES)


def to_minute_range(from_s: ColumnOrName, to_s: ColumnOrName) -> tuple[Column, Column]:
    """Return the numbers of the first and last minutes that start in a range of epoch seconds."""
    return minute_bounds(from_epoch_seconds(from_s), from_epoch_seconds(to_s))


def filter_accepted_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid exchange (``scope``), adding minute range and limit (``take``)."""
    first_minute, last_minute = to_minute_range("from_s", "to_s")
    return requests.filter(has_valid_exchange()).select(
        "request_id",
        "requested_at",
        F.col("exchange_name").alias("scope"),
        "symbol",
        first_minute.alias("first"),
        last_minute.alias("last"),
        BAR_LIMIT.granted("row_limit").alias("take"),
    )


def explode_requested_exchanges(accepted_requests: DataFrame) -> DataFrame:
    """Explode each accepted request into one row per ``exchange_name`` in its scope."""
    exchange_names = F.when(
        F.col("scope") == ALL_EXCHANGES, F.lit(list(EXCHANGE_NAMES))
    )
    return accepted_requests.withColumn(
        "exchange_name", F.explode(exchange_names.otherwise(F.array("scope")))
    )


def build_validation_report(requests: DataFrame) -> DataFrame:
    """Count rejected requests, reset limits and reversed ranges by day and requested exchange."""
    exchange_choice = F.when(has_valid_exchange(), F.col("exchange_name")).otherwise(
        "refused"
    )
    return requests.groupBy(
        kst_day("requested_at").alias("day_kst"),
        exchange_choice.alias("exchange_choice"),
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("row_limit").isNull()).alias("default_limits"),
        F.count_if(~BAR_LIMIT.accepts("row_limit")).alias("reset_limits"),
        F.count_if(F.col("from_s") > F.col("to_s")).alias("reversed_ranges"),
        F.count_distinct("symbol").alias("symbol_count"),
    )
