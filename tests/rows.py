"""Helpers for building small test tables and collecting results as Python rows."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from takerflow.exchanges import EXCHANGES
from takerflow.functions.clock import KST
from takerflow.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# Midnight at the end of a leap day (also a month boundary), in KST and in epoch seconds.
MIDNIGHT = datetime(2024, 3, 1)
MIDNIGHT_S = 1709218800


def kst_time(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the naive KST datetime at the given offset from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def utc_time(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timezone-aware UTC datetime at the given offset from ``MIDNIGHT``."""
    return kst_time(minutes, seconds).replace(tzinfo=KST).astimezone(UTC)


def make_trade(
    trade_id: int | None, time: datetime, side: str | None, qty: object, **overrides
) -> dict:
    """Build a trade archive row."""
    defaults = {"exchange_name": "bybit", "symbol": "BTCUSD", "price": 100.0}
    return (
        defaults
        | {"trade_id": trade_id, "time_utc": time, "side": side, "qty": qty}
        | overrides
    )


def make_polled_trade(
    trade_id: int | None, time: datetime, side: str | None, qty: object, **overrides
) -> dict:
    """Build a polled trade row, with ``polled_at`` one second after the trade's KST time."""
    poll = {
        "run_id": 1,
        "poll_no": 1,
        "polled_at": time.replace(tzinfo=KST) + timedelta(seconds=1),
    }
    values = {"trade_id": trade_id, "time_kst": time, "side": side, "qty": qty}
    return poll | {"exch_id": "03", "symbol": "BTCUSD"} | values | overrides


def make_bar(
    minute: int,
    buy_volume: float | None,
    sell_volume: float | None,
    loaded: float = 0,
    **overrides,
) -> dict:
    """Build a stored bar row. ``minute`` and ``loaded`` are offsets in minutes from ``MIDNIGHT``."""
    key = {"exchange_name": "bybit", "symbol": "BTCUSD", "minute_kst": kst_time(minute)}
    values = {
        "taker_buy_volume": buy_volume,
        "taker_sell_volume": sell_volume,
        "created_at": utc_time(loaded),
    }
    return key | values | overrides


def make_bar_request(request_id: int, exchange: str) -> dict:
    """Build an API request for the bars starting at ``MIDNIGHT`` or one minute earlier."""
    params = {"symbol": "BTCUSD", "from_s": MIDNIGHT_S - 60, "to_s": MIDNIGHT_S}
    return params | {
        "request_id": request_id,
        "requested_at": utc_time(),
        "exchange_name": exchange,
    }


def make_poll(poll_id: int, exchange: str, payload: str | None, **overrides) -> dict:
    """Build a row of the raw payloads table."""
    defaults = {
        "run_id": 1,
        "exchange_name": exchange,
        "symbol": "BTCUSD",
        "polled_at": utc_time(),
    }
    return defaults | {"poll_id": poll_id, "payload": payload} | overrides


def make_payload_record(exchange: str, trade: Mapping) -> dict:
    """Convert an archived trade to the exchange's API record format."""
    common_fields = {"id": trade["trade_id"], "price": trade["price"]}
    if exchange == "binance":
        epoch_ms = round(trade["time_utc"].timestamp() * 1000)
        is_buyer_maker = {"Buy": False, "Sell": True}.get(trade["side"])
        return common_fields | {
            "qty": trade["qty"],
            "time": epoch_ms,
            "isBuyerMaker": is_buyer_maker,
        }
    iso_time = trade["time_utc"].isoformat().replace("+00:00", "Z")
    if exchange == "bitmex":
        return common_fields | {
            "size": trade["qty"],
            "timestamp": iso_time,
            "side": trade["side"],
        }
    return common_fields | {
        "qty": trade["qty"],
        "time": iso_time,
        "side": trade["side"],
    }


def response(exchange: str, elements: Sequence, indent: int | None = None) -> str:
    """Serialize elements as a JSON response body in the exchange's format."""
    body = {"ret_code": 0, "result": elements} if exchange == "bybit" else elements
    return json.dumps(body, indent=indent)


def make_payload(exchange: str, trades: Iterable[Mapping]) -> str:
    """Serialize archived trades as a JSON response body in the exchange's format."""
    return response(exchange, [make_payload_record(exchange, row) for row in trades])


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Create an Arrow table with an input table's schema. Missing fields are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_stored_bars_df(spark: SparkSession, bars: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame of stored bars."""
    return create_input_df(spark, EXCHANGES[0].table, bars)


def group_by_exchange_table(bars: Sequence[Mapping]) -> dict[str, list[Mapping]]:
    """Group stored bars by their exchange's table name."""
    return {
        e.table: [row for row in bars if row["exchange_name"] == e.name]
        for e in EXCHANGES
    }


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with timestamps in UTC and NaN as a string so it compares equal."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *([_normalize_value(value) for value in c.to_pylist()] for c in table),
            strict=True,
        )
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df, *columns))


def _normalize_value(value: object) -> object:
    return "NaN" if value != value else value
