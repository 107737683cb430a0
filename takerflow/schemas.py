"""Input table schemas and column groups shared across the library.

A *market* is an exchange and symbol pair. A *bar* is a market's taker buy and sell volume in one
minute. Columns ending in ``_kst`` hold local time at UTC+9; ``timestamp`` columns hold instants.
"""

BUY_VOLUME = "taker_buy_volume"
SELL_VOLUME = "taker_sell_volume"
VOLUMES = (BUY_VOLUME, SELL_VOLUME)

MARKET_KEY = ("exchange_name", "symbol")
POLLED_MARKET_KEY = ("exch_id", "symbol")
POLLED_RUN_KEY = ("run_id", *POLLED_MARKET_KEY)
TRADE_KEY = (*MARKET_KEY, "trade_id")
TRADE_VALUES = ("time_utc", "side", "price", "qty")
BAR_KEY = (*MARKET_KEY, "minute_kst")
STORED_COLUMNS = (*BAR_KEY, *VOLUMES, "created_at")
# Partition column for output tables.
DAY = "day_kst"

STORED_BARS_SCHEMA = (
    "exchange_name string, symbol string, minute_kst timestamp_ntz,"
    " taker_buy_volume double, taker_sell_volume double, created_at timestamp"
)

TABLE_SCHEMAS = {
    "trades": (
        "trade_id bigint, exchange_name string, symbol string, time_utc timestamp,"
        " side string, price double, qty double"
    ),
    "ingest_runs": (
        "run_id bigint, exchange_name string, symbol string, n_polls int, page_limit string,"
        " started_at timestamp"
    ),
    "payloads": (
        "poll_id bigint, run_id bigint, exchange_name string, symbol string,"
        " polled_at timestamp, payload string"
    ),
    "polled_trades": (
        "run_id bigint, poll_no int, polled_at timestamp, exch_id string, symbol string,"
        " trade_id bigint, time_kst timestamp_ntz, side string, is_buyer_maker boolean, qty string"
    ),
    "binance_taker_volume": STORED_BARS_SCHEMA,
    "bitmex_taker_volume": STORED_BARS_SCHEMA,
    "bybit_taker_volume": STORED_BARS_SCHEMA,
    "bar_loads": (
        "load_id bigint, exchange_name string, symbol string, minute_text string,"
        " taker_buy_volume double, taker_sell_volume double, loaded_at timestamp"
    ),
    "dim_exch": "exchange_id bigint, exchange_name string",
    "api_requests": (
        "request_id bigint, requested_at timestamp, exchange_name string, symbol string,"
        " from_s bigint, to_s bigint, row_limit int"
    ),
    "page_requests": (
        "request_id bigint, requested_at timestamp, exchange_name string, symbol string,"
        " page_limit int, start_row int, newest_first boolean, start_time timestamp,"
        " end_time timestamp, side_filter string, wanted_fields array<string>"
    ),
}
