"""Compute total volume over each request's full time range.

Bars are pre-aggregated into aligned spans of 1, 64, 64**2, ... minutes. Any range decomposes into
at most 126 spans of each width, all children of the spans containing its two endpoints. This bounds
the work per request and avoids the precision loss of subtracting running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import minute_number
from takerflow.operators.joins import salted_join
from takerflow.operators.versions import get_current_bars
from takerflow.schemas import MARKET_KEY, VOLUMES
from takerflow.serving.requests import (
    filter_accepted_requests,
    explode_requested_exchanges,
)
from takerflow.workspace import materialize, repartition_for_expansion

FAN_OUT_BITS = 6
# The widest span's parent covers 2**36 minutes, which exceeds the supported date range.
SPAN_BITS = list(range(0, 36, FAN_OUT_BITS))
TOTAL_COLUMNS = ("bar_count", *VOLUMES)


def _span_id(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)


def _in_range(span: Column, bits: Column) -> Column:
    """Check whether a span is fully contained in the minutes ``first`` through ``last``."""
    return (span > _span_id(F.col("first") - 1, bits)) & (
        span < _span_id(F.col("last") + 1, bits)
    )


def compute_range_totals(requests: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count the current bars in range and sum their volumes, per request and requested exchange."""
    exchange_requests = explode_requested_exchanges(filter_accepted_requests(requests))
    boundary_parents = materialize(
        _find_partially_covered_parents(
            repartition_for_expansion(exchange_requests, "request_id")
        )
    )
    candidates = salted_join(
        boundary_parents,
        _compute_span_totals(stored_bars),
        ["parent", "bits", *MARKET_KEY],
        fan_out=2**FAN_OUT_BITS,
    )
    group_keys = ["request_id", "exchange_name"]
    return (
        candidates.filter(_in_range(F.col("span"), F.col("bits")))
        .select(*group_keys, *TOTAL_COLUMNS)
        .unionByName(exchange_requests.select(*group_keys), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTAL_COLUMNS))
    )


def _compute_span_totals(stored_bars: DataFrame) -> DataFrame:
    """Compute totals for each non-empty ``span``, with its log2 width (``bits``) and ``parent``."""
    bars = (
        get_current_bars(stored_bars)
        .withColumn("span", minute_number("minute_kst"))
        .drop("minute_kst")
    )
    minute_totals = materialize(bars).withColumns(
        {"bits": F.lit(0), "bar_count": F.lit(1)}
    )
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    parent = F.shiftright("span", FAN_OUT_BITS).alias("parent")
    ancestor = _span_id(F.col("parent"), F.col("bits") - FAN_OUT_BITS).alias("span")
    rollups = (
        minute_totals.groupBy(*MARKET_KEY, parent)
        .agg(*sum_exprs)
        .withColumn("bits", F.explode(F.lit(SPAN_BITS[1:])))
        .groupBy(*MARKET_KEY, "bits", ancestor)
        .agg(*sum_exprs)
    )
    return minute_totals.unionByName(rollups).select("*", parent)


def _find_partially_covered_parents(requests: DataFrame) -> DataFrame:
    """Find the parent spans that each request's range partially covers, at most two per width."""
    first_minute = F.col("first")
    last_minute = F.col("last")
    parent_bits = F.col("bits") + FAN_OUT_BITS
    endpoint_parents = F.array(
        _span_id(first_minute, parent_bits), _span_id(last_minute, parent_bits)
    )
    return (
        requests.select("request_id", *MARKET_KEY, first_minute, last_minute)
        .withColumn("bits", F.explode(F.lit(SPAN_BITS)))
        .filter(_span_id(last_minute - first_minute + 1, F.col("bits")) > 0)
        .withColumn("parent", F.explode(F.array_distinct(endpoint_parents)))
        .filter(~_in_range(F.col("parent"), parent_bits))
    )
