"""Serve API requests for bars and paginated trades."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.exchanges import ALL_EXCHANGES, EXCHANGE_NAMES
from takerflow.jobs.backfill import publish_rebuilt_bars
from takerflow.serving import as_of, newest, responses, totals, trade_pages
from takerflow.serving.requests import build_validation_report
from takerflow.sources.bar_store import (
    read_dated_bars,
    read_stored_bars,
    open_working_copy,
)
from takerflow.sources.tables import read_table
from takerflow.sources.trade_store import read_dated_trades, read_trades
from takerflow.workspace import new_run_name, resolve_output_folder

# The default range of ``newest_bars_from_trades``: 2024-02-26 00:00 through 2024-03-01 00:05 KST.
REPORT_FROM_S = 1708873200
REPORT_TO_S = 1709219100


def query_exchange(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "binance",
    symbol: str | None = None,
    from_s: int | None = None,
    to_s: int | None = None,
    limit: int | None = None,
    latest: bool = False,
    as_json: bool = False,
) -> DataFrame:
    """Return one exchange's most recent bars in a time range.

    An unknown exchange raises an error, or returns a rejection response if ``as_json`` is set.
    """
    if as_json and exchange not in (*EXCHANGE_NAMES, ALL_EXCHANGES):
        return responses.build_rejection_response(spark)
    stored = read_dated_bars(spark, data_dir)
    results = newest.answer_request(
        stored, exchange, symbol, from_s, to_s, limit, latest=latest
    )
    return responses.encode_response(results) if as_json else results


def query_all_exchanges(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    from_s: int | None = None,
    to_s: int | None = None,
    limit: int | None = None,
    range_scope: newest.RangeScope = "all",
    latest: bool = False,
    as_json: bool = False,
) -> DataFrame:
    """Return the most recent bars across all exchanges in a time range."""
    stored = read_dated_bars(spark, data_dir)
    results = newest.answer_request(
        stored, ALL_EXCHANGES, symbol, from_s, to_s, limit, range_scope, latest
    )
    return responses.encode_response(results) if as_json else results


def serve_exchange_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each single-exchange request with the most recent stored bars in its time range."""
    return newest.answer_exchange_requests(*_read_bar_inputs(spark, data_dir))


def serve_all_exchange_requests(
    spark: SparkSession, data_dir: str, range_scope: newest.RangeScope = "all"
) -> DataFrame:
    """Serve each ``all_exchange`` request with the most recent bars across all exchanges."""
    return newest.answer_all_exchange_requests(
        *_read_bar_inputs(spark, data_dir), range_scope
    )


def serve_all_exchange_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve ``all_exchange`` requests in legacy mode: the time filter applies only to bybit."""
    return serve_all_exchange_requests(spark, data_dir, range_scope="bybit_only")


def serve_latest_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request with the latest bar versions as of the request time."""
    return as_of.answer_as_of_request(*_read_bar_inputs(spark, data_dir))


def request_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum taker volumes over each request's full time range, ignoring its row limit."""
    return totals.compute_range_totals(*_read_bar_inputs(spark, data_dir))


def request_validation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day that were rejected, had their limit reset, or had a reversed range."""
    return build_validation_report(read_table(spark, data_dir, "api_requests"))


def export_json_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all JSON responses to a new directory under ``responses`` and read them back."""
    folder = f"{resolve_output_folder(spark, output_dir)}/responses/{new_run_name()}"
    requests, stored = _read_bar_inputs(spark, data_dir)
    results = newest.answer_requests(requests, stored)
    responses.write_responses(responses.encode_responses(requests, results), folder)
    return responses.read_responses(spark, folder)


def backfill_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bars rebuilt from the trade archive into the store, then serve every request."""
    store = open_working_copy(spark, data_dir, resolve_output_folder(spark, output_dir))
    load_time = datetime.now(UTC)
    publish_rebuilt_bars(read_trades(spark, data_dir), store, load_time)
    results = newest.answer_from_compact(
        read_table(spark, data_dir, "api_requests"), store.read()
    )
    return results.withColumn("rebuilt", F.col("created_at") == load_time).drop(
        "created_at"
    )


def newest_bars_from_trades(
    spark: SparkSession,
    data_dir: str,
    from_s: int | None = REPORT_FROM_S,
    to_s: int | None = REPORT_TO_S,
    limit: int = 100,
) -> DataFrame:
    """Compute each symbol's most recent bars across all exchanges directly from trades."""
    return newest.newest_bars_of_archive(
        read_trades(spark, data_dir), from_s, to_s, limit
    )


def recent_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request for a symbol's most recent trades as of the request time."""
    return trade_pages.fetch_recent_pages(*_read_trade_inputs(spark, data_dir))


def query_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each paginated trade query using its filter, range, sort order, offset and fields."""
    return trade_pages.fetch_query_pages(*_read_trade_inputs(spark, data_dir))


def recent_trades_page(
    spark: SparkSession,
    data_dir: str,
    exchange: str = ALL_EXCHANGES,
    symbol: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of the most recent trades for one market or for every market."""
    return trade_pages.fetch_latest_pages(
        read_trades(spark, data_dir), exchange, symbol, limit
    )


def trades_page_query(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "bitmex",
    symbol: str | None = None,
    side: str | None = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    newest_first: bool = False,
    start_row: int = 0,
    limit: int | None = None,
    fields: Sequence[str] = trade_pages.OPTIONAL_FIELDS,
) -> DataFrame:
    """Run a single paginated query against an exchange's trades."""
    return trade_pages.answer_page_query(
        read_dated_trades(spark, data_dir),
        exchange,
        symbol=symbol,
        side=side,
        start_time=start_time,
        end_time=end_time,
        newest_first=newest_first,
        start_row=start_row,
        limit=limit,
        fields=fields,
    )


def _read_bar_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_requests"), read_stored_bars(
        spark, data_dir
    )


def _read_trade_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_requests"), read_trades(spark, data_dir)
