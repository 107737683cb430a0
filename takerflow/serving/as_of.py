"""Point-in-time queries that return bars as of each request's timestamp.

Each request sees a different snapshot, containing only the bars loaded by its request time, so
row positions can't be shared between requests. Instead, each request searches a tree of time
spans, from weeks through hours to single minutes, pruning spans that were not yet loaded or that
fall beyond its row limit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.clock import minute_number, minute_start
from takerflow.functions.limits import BAR_LIMIT
from takerflow.operators.joins import lookup_join, salted_join
from takerflow.operators.ordering import (
    top_k_per_group,
    id_block,
    with_running_maxima,
    with_quantile_blocks,
)
from takerflow.operators.versions import (
    MINUTE_FIRST_KEY,
    keep_latest,
    dedup_per_load,
    version,
)
from takerflow.schemas import BAR_KEY, MARKET_KEY, VOLUMES
from takerflow.serving.newest import ANSWER_COLUMNS
from takerflow.serving.requests import (
    filter_accepted_requests,
    explode_requested_exchanges,
)
from takerflow.workspace import materialize, repartition_for_expansion

# Each span has 32 children, giving widths of about 23 days, 17 hours and 32 minutes.
FAN_OUT_BITS = 5
SPAN_LEVELS = 3
PARENT_KEY = ("parent", *MARKET_KEY)
SEARCH_COLUMNS = ("request_id", "requested_at", *MARKET_KEY, "first", "last", "take")


def answer_as_of_request(requests: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return each request's newest bars, using the latest version loaded by ``requested_at``."""
    latest_versions = keep_latest(stored_bars, loaded_at=F.min("created_at"))
    minute_bars = latest_versions.withColumn(
        "number", minute_number("minute_kst")
    ).drop("minute_kst")
    selected_bars = materialize(
        _find_newest_loaded_minutes(requests, materialize(minute_bars))
    )
    updated_after_request = F.col("created_at") > F.col("requested_at")
    earlier_versions = _as_of_join_versions(
        selected_bars.filter(updated_after_request), stored_bars
    )
    return (
        selected_bars.filter(~updated_after_request)
        .select(*ANSWER_COLUMNS)
        .unionByName(earlier_versions)
    )


def _find_newest_loaded_minutes(
    requests: DataFrame, minute_bars: DataFrame
) -> DataFrame:
    """Select and rank the newest bars loaded by each request's timestamp.

    Bars are returned in their latest version, which may have been loaded after the request.
    """
    searches = explode_requested_exchanges(filter_accepted_requests(requests)).filter(
        "first <= last"
    )
    searches = repartition_for_expansion(
        searches.withColumn("parent", F.lit(0)), "request_id"
    )
    leaves = minute_bars.withColumn("parent", F.shiftright("number", FAN_OUT_BITS))
    for spans in _build_span_levels(leaves):
        searches = materialize(_prune_spans(searches, spans))

    visible_bars = salted_join(
        searches, leaves, PARENT_KEY, fan_out=2**FAN_OUT_BITS
    ).filter("number BETWEEN first AND last AND loaded_at <= requested_at")
    sort_order = [F.desc("number"), "exchange_name"]
    newest_bars = top_k_per_group(
        visible_bars, ["request_id"], sort_order, BAR_LIMIT.most
    ).filter("row_no <= take")
    timestamped_bars = newest_bars.withColumn("minute_kst", minute_start("number"))
    return timestamped_bars.select(*ANSWER_COLUMNS, "requested_at")


def _build_span_levels(leaves: DataFrame) -> list[DataFrame]:
    """Compute each span's bar count, minute range and load time range, widest level first.

    Top-level spans have ``parent`` set to 0.
    """
    children = leaves.withColumns(
        {
            "minutes": F.lit(1),
            **dict.fromkeys(("oldest", "newest"), F.col("number")),
            **dict.fromkeys(("first_loaded_at", "all_loaded_at"), F.col("loaded_at")),
        }
    )
    levels = []
    for level in range(1, SPAN_LEVELS + 1):
        spans = children.groupBy(*MARKET_KEY, F.col("parent").alias("span")).agg(
            F.sum("minutes").alias("minutes"),
            *(F.min(name).alias(name) for name in ("oldest", "first_loaded_at")),
            *(F.max(name).alias(name) for name in ("newest", "all_loaded_at")),
        )
        parent = F.shiftright("span", FAN_OUT_BITS) if level < SPAN_LEVELS else F.lit(0)
        children = materialize(spans.withColumn("parent", parent))
        levels.insert(0, children)
    return levels


def _prune_spans(searches: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep each request's newest spans until they are guaranteed to cover its row limit."""
    candidates = lookup_join(searches, spans, PARENT_KEY).filter(
        "newest >= first AND oldest <= last AND first_loaded_at <= requested_at"
    )
    min_visible_count = (
        F.when(F.expr("oldest < first OR newest > last"), 0)
        .when(F.col("all_loaded_at") <= F.col("requested_at"), F.col("minutes"))
        .otherwise(1)
    )
    newer_spans_window = (
        Window.partitionBy("request_id")
        .orderBy(F.desc("span"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    min_preceding_count = F.coalesce(
        F.sum(min_visible_count).over(newer_spans_window), F.lit(0)
    )
    required_spans = candidates.withColumn("found", min_preceding_count).filter(
        "found < take"
    )
    return required_spans.select(*SEARCH_COLUMNS, F.col("span").alias("parent"))


def _as_of_join_versions(selected_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """As-of join each selected bar to the latest version loaded at or before its request time.

    Union the lookups with each bar's version history, then forward-fill versions in time order.
    """
    lookups = materialize(
        selected_bars.drop("created_at", *VOLUMES).withColumnRenamed(
            "requested_at", "at"
        )
    )
    history = lookup_join(
        stored_bars, lookups.select(*BAR_KEY).distinct(), MINUTE_FIRST_KEY, "left_semi"
    )
    versions = dedup_per_load(history).select(
        *BAR_KEY, F.col("created_at").alias("at"), version().alias("version")
    )
    timeline = with_quantile_blocks(
        materialize(versions.unionByName(lookups, allowMissingColumns=True)),
        F.unix_micros("at"),
        tie=id_block("request_id"),
    )
    sort_order = ["at", F.asc_nulls_first("request_id")]
    filled_timeline = with_running_maxima(
        timeline, BAR_KEY, sort_order, {"in_force": F.col("version")}
    )
    results = filled_timeline.filter(F.col("request_id").isNotNull()).select(
        "*", "in_force.*"
    )
    return results.select(*ANSWER_COLUMNS)
