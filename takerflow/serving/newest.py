"""Query the newest bars in a time range, for one exchange or across all exchanges."""

from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import ALL_EXCHANGES, resolve_exchange_names
from takerflow.functions.clock import (
    FIRST_SECOND,
    LAST_SECOND,
    MINUTES_PER_DAY,
    day_of,
    from_epoch_seconds,
    minute_number,
    to_kst,
)
from takerflow.functions.limits import BAR_LIMIT
from takerflow.operators.bars import (
    aggregate_archive_by_minute,
    zero_fill_spans,
    get_overlapping_spans,
)
from takerflow.operators.ordering import top_k_per_group, filter_top_k_values
from takerflow.operators.paging import MOST_SLOTS_PER_DAY, fetch_pages
from takerflow.operators.versions import keep_latest
from takerflow.schemas import MARKET_KEY, STORED_COLUMNS, VOLUMES
from takerflow.serving.requests import filter_accepted_requests, to_minute_range
from takerflow.workspace import materialize

# Which exchanges the time filter of an all_exchange request applies to. The legacy service filters
# only Bybit, and returns the other exchanges' newest bars regardless of the range.
RangeScope = Literal["all", "bybit_only"]
LEGACY_RANGED_EXCHANGE = "bybit"

ANSWER_COLUMNS = ("request_id", "row_no", *STORED_COLUMNS)


def newest_first() -> list[Column]:
    """Return the newest-first sort order, with tiebreakers that make limits deterministic."""
    return [
        F.desc("minute_kst"),
        *map(F.asc, MARKET_KEY),
        *map(F.desc, ("created_at", *VOLUMES)),
    ]


def select_exchange(stored_bars: DataFrame, exchange: str) -> DataFrame:
    """Return one exchange's rows, or the distinct rows of every exchange for ``all_exchange``."""
    rows = stored_bars.filter(_matches_exchange(exchange))
    return rows.distinct() if exchange == ALL_EXCHANGES else rows


def in_time_range(bars: DataFrame, from_s: int | None, to_s: int | None) -> Column:
    """Build a predicate for bars that start within an inclusive range of epoch seconds.

    A bound of None leaves that end open. Spark does not infer the day from the minute, so the
    predicate also filters on ``day_kst``, when present, to enable partition pruning.
    """
    start_kst, end_kst = (
        to_kst(from_epoch_seconds(bound))
        for bound in _resolve_range_bounds(from_s, to_s)
    )
    predicate = F.col("minute_kst").between(start_kst, end_kst)
    if "day_kst" in bars.columns:
        predicate &= F.col("day_kst").between(day_of(start_kst), day_of(end_kst))
    return predicate


def answer_request(
    stored_bars: DataFrame,
    exchange: str,
    symbol: str | None,
    from_s: int | None,
    to_s: int | None,
    limit: int | None = None,
    range_scope: RangeScope = "all",
    latest: bool = False,
) -> DataFrame:
    """Serve one request with a filtered scan and a top-k. Unknown exchange names are rejected.

    If ``symbol`` is None, include all symbols. If ``latest`` is set, return only the latest
    version of each bar.
    """
    predicate = in_time_range(stored_bars, from_s, to_s)
    if _is_legacy(range_scope) and exchange == ALL_EXCHANGES:
        predicate |= F.col("exchange_name") != LEGACY_RANGED_EXCHANGE
    if symbol is not None:
        predicate &= F.col("symbol") == symbol
    rows = stored_bars.filter(predicate & _matches_exchange(exchange)).select(
        *STORED_COLUMNS
    )
    effective_limit = BAR_LIMIT.grant(limit)
    if latest or exchange == ALL_EXCHANGES:
        rows = filter_top_k_values(
            rows, F.col("minute_kst"), effective_limit, descending=True
        )
        rows = keep_latest(rows) if latest else rows.distinct()
    return rows.orderBy(*newest_first()).limit(effective_limit)


def answer_exchange_requests(requests: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Serve every single-exchange request, including all versions and duplicate rows."""
    asked = filter_accepted_requests(requests).filter(F.col("scope") != ALL_EXCHANGES)
    rows = stored_bars.withColumn("scope", F.col("exchange_name"))
    return _fetch_newest_in_scope(rows, asked, merge_copies=None).select(
        *ANSWER_COLUMNS
    )


def answer_all_exchange_requests(
    requests: DataFrame, stored_bars: DataFrame, range_scope: RangeScope = "all"
) -> DataFrame:
    """Serve every ``all_exchange`` request with distinct rows and one limit across exchanges."""
    asked = filter_accepted_requests(requests).filter(F.col("scope") == ALL_EXCHANGES)
    fetch_newest = (
        _fetch_newest_legacy if _is_legacy(range_scope) else _fetch_newest_in_scope
    )
    rows = stored_bars.filter(_matches_exchange(ALL_EXCHANGES)).withColumn(
        "scope", F.lit(ALL_EXCHANGES)
    )
    return fetch_newest(rows, asked).select(*ANSWER_COLUMNS)


def answer_requests(requests: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Serve single-exchange and ``all_exchange`` requests in one pass."""

    def cap_duplicates(df: DataFrame) -> DataFrame:
        """Cap identical rows at the maximum row limit, or at one for ``all_exchange``."""
        copy_index = F.explode(F.sequence(F.lit(1), F.least("count", "most_copies")))
        return (
            df.groupBy(*df.columns).count().select("*", copy_index).select(*df.columns)
        )

    rows = _explode_scopes(stored_bars)
    asked = filter_accepted_requests(requests)
    max_copies = (
        F.when(F.col("scope") == ALL_EXCHANGES, 1)
        .otherwise(BAR_LIMIT.most)
        .alias("most_copies")
    )
    return _fetch_newest_in_scope(rows, asked, cap_duplicates, [max_copies]).select(
        *ANSWER_COLUMNS
    )


def answer_from_compact(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Like ``answer_requests``, but for compacted bars (one row per key), so skip deduplication."""
    rows = _explode_scopes(bars)
    asked = filter_accepted_requests(requests)
    return _fetch_newest_in_scope(rows, asked, merge_copies=None).select(
        *ANSWER_COLUMNS
    )


def newest_bars_of_archive(
    archive: DataFrame, from_s: int | None, to_s: int | None, limit: int | None = None
) -> DataFrame:
    """Build each symbol's newest bars in a range, across exchanges, directly from the trades.

    All trades are used to determine which minutes have bars, but only the last ``limit`` minutes
    of each market are zero-filled, since no others can appear in the result.
    """
    effective_limit = BAR_LIMIT.grant(limit)
    first_minute, last_minute = to_minute_range(*_resolve_range_bounds(from_s, to_s))
    minute_totals = materialize(aggregate_archive_by_minute(archive))
    spans = (
        get_overlapping_spans(minute_totals, MARKET_KEY)
        .withColumn("last", F.least("last", last_minute))
        .withColumn(
            "first",
            F.greatest("first", first_minute, F.col("last") - effective_limit + 1),
        )
    )
    sort_order = [F.desc("minute_kst"), "exchange_name"]
    newest_bars = top_k_per_group(
        zero_fill_spans(minute_totals, spans, MARKET_KEY),
        ["symbol"],
        sort_order,
        effective_limit,
    )
    return newest_bars.select(
        "symbol", "row_no", "exchange_name", "minute_kst", *VOLUMES
    )


def _matches_exchange(exchange: str) -> Column:
    return F.col("exchange_name").isin(*resolve_exchange_names(exchange))


def _explode_scopes(stored_bars: DataFrame) -> DataFrame:
    """Explode each row into two, with ``scope`` set to its exchange and to ``all_exchange``."""
    scopes = F.explode(F.array("exchange_name", F.lit(ALL_EXCHANGES)))
    return stored_bars.filter(_matches_exchange(ALL_EXCHANGES)).withColumn(
        "scope", scopes
    )


def _is_legacy(range_scope: RangeScope) -> bool:
    if range_scope not in get_args(RangeScope):
        raise ValueError(
            f"unknown range scope {range_scope!r}: choose from {get_args(RangeScope)}"
        )
    return range_scope == "bybit_only"


def _resolve_range_bounds(
    from_s: int | None, to_s: int | None
) -> tuple[Column, Column]:
    lower_bound = FIRST_SECOND if from_s is None else from_s
    return F.lit(lower_bound), F.lit(LAST_SECOND if to_s is None else to_s)


def _fetch_newest_in_scope(
    rows: DataFrame,
    asked: DataFrame,
    merge_copies: Callable[[DataFrame], DataFrame] | None = lambda df: df.distinct(),
    merge_by: Sequence[Column] = (),
) -> DataFrame:
    """Fetch the newest rows matching the ``scope`` and symbol of each request in ``asked``.

    ``merge_by`` lists extra columns for ``merge_copies`` to use when deduplicating.
    """
    return fetch_pages(
        rows.select(
            "scope", *STORED_COLUMNS, *merge_by, minute_number("minute_kst").alias("at")
        ),
        asked.withColumns({"skip": F.lit(0), "newest_first": F.lit(True)}),
        keys=["symbol", "scope"],
        tie_order=[F.desc("exchange_name"), "created_at", *VOLUMES],
        day_length=MINUTES_PER_DAY,
        merge_copies=merge_copies,
        slots_per_day=MOST_SLOTS_PER_DAY,
    )


def _fetch_newest_legacy(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """Query Bybit with the time filter and other exchanges without, then keep the newest rows."""
    has_time_filter = F.col("scope")
    subrequests = asked.withColumn(
        "scope", F.explode(F.lit([True, False]))
    ).withColumns(
        {bound: F.when(has_time_filter, F.col(bound)) for bound in ("first", "last")}
    )
    rows = rows.withColumn("scope", F.col("exchange_name") == LEGACY_RANGED_EXCHANGE)
    candidates = _fetch_newest_in_scope(rows, subrequests)
    newest_bars = top_k_per_group(
        candidates, ["request_id"], newest_first(), BAR_LIMIT.most
    )
    return newest_bars.filter(F.col("row_no") <= F.col("take"))
