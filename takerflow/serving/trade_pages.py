"""Serve the exchanges' trade endpoints from the archive, as of each request's timestamp."""

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import ALL_EXCHANGES, resolve_exchange_names, exchange_has
from takerflow.functions.clock import DAY, MINUTE, kst_day
from takerflow.functions.limits import PAGE_LIMIT
from takerflow.functions.numbers import floor_div
from takerflow.operators.ordering import top_k_per_group, filter_top_k_values
from takerflow.operators.paging import MOST_SLOTS_PER_DAY, fetch_pages
from takerflow.operators.trades import dedup_trades
from takerflow.schemas import MARKET_KEY

FIXED_FIELDS = ("request_id", "row_no", "trade_id", "time_utc")
OPTIONAL_FIELDS = ("side", "price", "qty")
ANY_SIDE = "any"


def answer_page_query(
    archive: DataFrame,
    exchange: str,
    symbol: str | None = None,
    side: str | None = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    newest_first: bool = False,
    start_row: int = 0,
    limit: int | None = None,
    fields: Sequence[str] = OPTIONAL_FIELDS,
) -> DataFrame:
    """Return one page of trades using a filtered scan and top-k. Filters set to None are ignored.

    If ``day_kst`` is present, the time range is also applied to it for partition pruning.
    """
    if unknown_fields := set(fields) - set(OPTIONAL_FIELDS):
        raise ValueError(
            f"unknown fields {sorted(unknown_fields)}: choose from {OPTIONAL_FIELDS}"
        )
    trades = archive.filter(
        F.col("exchange_name").isin(*resolve_exchange_names(exchange))
    )
    for column, compare, value in (
        ("symbol", operator.eq, symbol),
        ("side", operator.eq, side),
        ("time_utc", operator.ge, start_time),
        ("time_utc", operator.le, end_time),
    ):
        if value is not None:
            trades = trades.filter(compare(F.col(column), value))
            if column == "time_utc" and "day_kst" in trades.columns:
                trades = trades.filter(compare(F.col("day_kst"), kst_day(F.lit(value))))
    offset = max(start_row, 0)
    page_size = PAGE_LIMIT.grant(limit)
    minute = floor_div(F.unix_micros("time_utc"), MINUTE)
    trades = filter_top_k_values(
        trades, minute, offset + page_size, descending=newest_first
    )
    direction = F.desc if newest_first else F.asc
    return (
        dedup_trades(trades, "time_utc", *fields)
        .orderBy(direction("time_utc"), direction("trade_id"), *MARKET_KEY)
        .offset(offset)
        .limit(page_size)
    )


def fetch_latest_pages(
    archive: DataFrame,
    exchange: str = ALL_EXCHANGES,
    symbol: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest trades for each selected market, ranked newest first in ``row_no``."""
    if exchange != ALL_EXCHANGES:
        archive = archive.filter(
            F.col("exchange_name").isin(*resolve_exchange_names(exchange))
        )
    if symbol is not None:
        archive = archive.filter(F.col("symbol") == symbol)
    trades = dedup_trades(archive, "time_utc", *OPTIONAL_FIELDS)
    order = [F.desc("time_utc"), F.desc("trade_id")]
    return top_k_per_group(trades, MARKET_KEY, order, PAGE_LIMIT.grant(limit))


def fetch_recent_pages(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each request's latest trades, newest first, for exchanges that only accept a limit."""
    is_limit_only = exchange_has(lambda exchange: not exchange.range_queries)
    pages = requests.filter(is_limit_only).select(
        "request_id",
        *MARKET_KEY,
        F.lit(None).cast("bigint").alias("first"),
        F.unix_micros("requested_at").alias("last"),
        F.lit(0).alias("skip"),
        PAGE_LIMIT.granted("page_limit").alias("take"),
        F.lit(True).alias("newest_first"),
    )
    return _fetch_trade_pages(archive.filter(is_limit_only), pages).select(
        *FIXED_FIELDS, *OPTIONAL_FIELDS
    )


def fetch_query_pages(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return pages using each request's side, time range, sort order, offset, limit and fields."""
    supports_range = exchange_has(lambda exchange: exchange.range_queries)
    pages = requests.filter(supports_range).select(
        "request_id",
        *MARKET_KEY,
        _side_key("side_filter").alias("lane"),
        F.unix_micros("start_time").alias("first"),
        F.unix_micros(F.least("end_time", "requested_at")).alias("last"),
        F.greatest("start_row", F.lit(0)).alias("skip"),
        PAGE_LIMIT.granted("page_limit").alias("take"),
        F.coalesce("newest_first", F.lit(False)).alias("newest_first"),
        *(_is_field_requested(name).alias(f"wants_{name}") for name in OPTIONAL_FIELDS),
    )
    trades = archive.filter(supports_range)
    # Rank each trade twice: once among all trades and once among trades on the same side.
    side_keys = F.explode(F.array_distinct(F.array(F.lit(ANY_SIDE), _side_key("side"))))
    masked_cols = (
        F.when(F.col(f"wants_{name}"), F.col(name)).alias(name)
        for name in OPTIONAL_FIELDS
    )
    return _fetch_trade_pages(
        trades.withColumn("lane", side_keys), pages, "lane"
    ).select(*FIXED_FIELDS, *masked_cols)


def _side_key(side: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), side), F.lit(ANY_SIDE))


def _is_field_requested(field: str) -> Column:
    """Check whether a request selects the field. A null or empty list selects all fields."""
    has_field_list = F.array_size("wanted_fields") > 0
    return F.when(has_field_list, F.array_contains("wanted_fields", field)).otherwise(
        True
    )


def _fetch_trade_pages(
    trades: DataFrame, pages: DataFrame, *extra_keys: str
) -> DataFrame:
    timestamped = trades.withColumn("at", F.unix_micros("time_utc")).drop("time_utc")
    join_keys = ["symbol", "exchange_name", *extra_keys]
    page_rows = fetch_pages(
        timestamped,
        pages,
        join_keys,
        ["trade_id"],
        DAY,
        lambda df: df.distinct(),
        MOST_SLOTS_PER_DAY,
    )
    return page_rows.withColumn("time_utc", F.timestamp_micros("at"))
