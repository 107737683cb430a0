"""Small edge-case tables that satisfy only the schemas' minimal guarantees.

All data is synthetic, including the malformed responses. Quantities are multiples of 1/8, so
floating-point sums are exact in any order and tied values compare equal.
"""

import math
from itertools import product
from random import Random

from takerflow.exchanges import EXCHANGE_NAMES, EXCHANGES
from takerflow.functions.clock import KST
from tests.rows import (
    MIDNIGHT_S,
    make_bar,
    group_by_exchange_table,
    make_payload_record,
    utc_time,
    make_poll,
    make_polled_trade,
    response,
    make_trade,
    kst_time,
)

HOT_SYMBOL = "BUSYUSD"
SYMBOLS = (HOT_SYMBOL, "calm/€=1 ", "")
MARKETS = list(product(EXCHANGE_NAMES, SYMBOLS))
EDGE_CASE_EXCHANGE_NAMES = ("Binance", "bybit ", "")
EDGE_CASE_SIDES = (None, "", "buy", "SELL", " Buy")
EDGE_CASE_NUMBERS = (None, math.nan, 0.0, -1.0)
EDGE_CASE_QUANTITIES = (
    None,
    "NaN",
    "",
    "n/a",
    "1,250",
    " 2 ",
    "+.5",
    "1e1",
    "2.",
    "1d",
    "Infinity",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-29T15:00:00+09:00",
    "2024-02-30T15:00:00Z",
    "1.5",
)
EDGE_CASE_PAYLOADS = (
    None,
    "",
    " ",
    "<html>",
    "[{",
    "[]",
    "null",
    "7",
    '{"result":null}',
    "[] []",
)
EDGE_CASE_MINUTES = (
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-03-01 00:00:30",
    "2024-3-1 00:00:00",
)
# Minute offsets that fall days or months away from the rest of the data.
OUTLIER_MINUTE_OFFSETS = (-70_000, -3_000, -1_441, 1_440, 4_000)


class RandomDataGenerator(Random):
    """Seeded generator of random test values."""

    def mostly(self, default: object, edge_cases: tuple) -> object:
        """Return a random edge case with probability 1/8, otherwise ``default``."""
        return self.choice(edge_cases) if self.random() < 1 / 8 else default

    def amount(self) -> float:
        """Return a random quantity, with frequent ties and occasional large outliers."""
        return self.choice((0.125, 1, 1, 2, 2.5, 3)) * (
            64 if self.random() < 0.03 else 1.0
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, in random order."""
    rng = RandomDataGenerator(seed)
    tables = {
        "trades": _generate_trades(rng),
        "ingest_runs": [_generate_run(rng, run_id) for run_id in range(40)],
        "payloads": _generate_payloads(rng),
        "polled_trades": _generate_polled_trades(rng),
        "bar_loads": [
            row for load_id in range(40) for row in _generate_load(rng, load_id)
        ],
        "dim_exch": [
            {"exchange_id": int(e.code), "exchange_name": e.name} for e in EXCHANGES
        ],
        "api_requests": [
            _generate_api_request(rng, request_id) for request_id in range(-5, 150)
        ],
        "page_requests": [
            _generate_page_request(rng, request_id) for request_id in range(-5, 60)
        ],
        **group_by_exchange_table(_generate_stored_bars(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_market_trades(
    rng: RandomDataGenerator, count: int, first_id: int = 1
) -> list[dict]:
    """Generate a market's trades around midnight, with bursts, gaps, same-side runs and skipped ids."""
    trades = []
    seconds = rng.randint(-1500, -600)
    trade_id = first_id
    side = "Buy"
    for _ in range(count):
        seconds += rng.choices((0, 0.25, 1, 5, 180, 400), (20, 20, 30, 30, 1, 1))[0]
        trade_id += rng.choices((1, 2, 70), (97, 2, 1))[0]
        side = rng.mostly(side, ("Buy", "Sell"))
        values = (rng.mostly(side, EDGE_CASE_SIDES), rng.amount())
        price = 100 + rng.randint(-8, 8) / 4
        trades.append(
            make_trade(trade_id, utc_time(seconds=seconds), *values, price=price)
        )
    return trades


def _generate_trades(rng: RandomDataGenerator) -> list[dict]:
    rows = [
        row
        | {"exchange_name": exchange, "symbol": symbol}
        | {name: rng.mostly(row[name], EDGE_CASE_NUMBERS) for name in ("price", "qty")}
        for exchange, symbol in MARKETS
        for row in _generate_market_trades(
            rng, 1200 if symbol == HOT_SYMBOL else 250, rng.choice((-100, 65_400))
        )
    ]
    hot_market = {"exchange_name": "bitmex", "symbol": HOT_SYMBOL}
    return [
        *rows,
        *rng.sample(rows, 400),
        *[rows[0]] * 1500,
        *(
            make_trade(10**12 + n * 500, utc_time(), "Sell", 1.0, **hot_market)
            for n in range(1500)
        ),
        make_trade(1, utc_time(), "Buy", 1.0, symbol="BUYS ONLY"),
        make_trade(1, utc_time(), "Buy", 1.0, symbol="APART"),
        make_trade(2, utc_time(5), "Sell", math.inf, symbol="APART", price=math.inf),
        *(
            make_trade(-n, utc_time(minute), side, 2.0, symbol="SLOW")
            for n, (minute, side) in enumerate(
                product((-1_500, 1_500), ("Buy", "Sell"))
            )
        ),
    ]


def _generate_run(rng: RandomDataGenerator, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "exchange_name": rng.mostly(
            rng.choice(EXCHANGE_NAMES), (None, *EDGE_CASE_EXCHANGE_NAMES)
        ),
        "symbol": HOT_SYMBOL,
        "n_polls": rng.choice((None, -1, 0, 3, 6, 6, 9)),
        "page_limit": rng.choice(
            (None, "", "0500", "1000", "1001", " 600", "６００", "9" * 30)
        ),
        "started_at": utc_time(),
    }


def _generate_pages(
    rng: RandomDataGenerator, num_runs: int
) -> list[tuple[int, int, str, str, list[dict]]]:
    """Generate overlapping pages of overlapping runs as (run_id, poll_no, exchange, symbol, trades)."""
    trades_by_market = {market: _generate_market_trades(rng, 300) for market in MARKETS}
    pages = []
    for run_id in range(num_runs):
        market, start = rng.choice(MARKETS), rng.randrange(150)
        for poll_no in range(1, 7):
            start += rng.choice((0, 8, 12, 20))
            pages.append(
                (run_id, poll_no, *market, trades_by_market[market][start : start + 16])
            )
    return pages


def _generate_payloads(rng: RandomDataGenerator) -> list[dict]:
    rows = []
    for poll_id, (run_id, _, exchange, symbol, trades) in enumerate(
        _generate_pages(rng, 30)
    ):
        records = [_generate_payload_record(rng, exchange, row) for row in trades]
        body = response(exchange, records, rng.choice((None, 1)))
        body = rng.mostly(
            body, (*EDGE_CASE_PAYLOADS, *[body[: rng.randrange(len(body))]] * 4)
        )
        polled_at = utc_time(
            rng.choice((0, 5, 10, 20, 24, -5, -10)), rng.choice((0, 0, 0.001))
        )
        name = rng.mostly(exchange, (exchange, *EDGE_CASE_EXCHANGE_NAMES))
        rows.append(
            make_poll(
                poll_id, name, body, run_id=run_id, symbol=symbol, polled_at=polled_at
            )
        )
    return [*rows, *rng.sample(rows, 30), *[rows[0]] * 60]


def _generate_payload_record(
    rng: RandomDataGenerator, exchange: str, row: dict
) -> object:
    qty = rng.mostly(rng.choice((row["qty"], str(row["qty"]))), EDGE_CASE_QUANTITIES)
    trade_id = rng.mostly(row["trade_id"], (None, None, "x", str(row["trade_id"])))
    record = make_payload_record(exchange, row | {"qty": qty, "trade_id": trade_id})
    time_key = "timestamp" if exchange == "bitmex" else "time"
    record |= {
        time_key: rng.mostly(record[time_key], EDGE_CASE_TIMESTAMPS),
        "quoteQty": "2.5",
        "note": {"qty": [1]},
    }
    return record if rng.random() < 0.99 else rng.choice((None, 7, "text", [], {}))


def _generate_polled_trades(rng: RandomDataGenerator) -> list[dict]:
    exchange_codes = {exchange.name: exchange.code for exchange in EXCHANGES}
    rows = []
    for run_id, poll_no, exchange, symbol, trades in _generate_pages(rng, 30):
        polled_at = utc_time(rng.mostly(rng.randint(-15, 10), (1_500, 3_000)))
        poll_values = {"run_id": run_id, "poll_no": poll_no, "polled_at": polled_at}
        for row in trades:
            time_kst = (
                row["time_utc"].astimezone(KST).replace(tzinfo=None, microsecond=0)
            )
            qty = rng.mostly(
                rng.choice(("{:g}", "{:.3f}")).format(row["qty"]), EDGE_CASE_QUANTITIES
            )
            rows.append(
                make_polled_trade(
                    rng.mostly(row["trade_id"], (None,)),
                    time_kst,
                    row["side"],
                    qty,
                    **poll_values,
                )
                | {
                    "exch_id": exchange_codes[exchange] if run_id else "09",
                    "symbol": symbol,
                }
                | {"is_buyer_maker": rng.mostly(row["side"] == "Sell", (None,))}
            )
    return [*rows, *rng.sample(rows, 200), *[rows[-1]] * 1000]


def _generate_stored_bars(rng: RandomDataGenerator) -> list[dict]:
    def make_version(exchange: str, symbol: str, minute: int, delay: float) -> dict:
        buy, sell = (rng.mostly(rng.amount(), EDGE_CASE_NUMBERS) for _ in range(2))
        return make_bar(
            minute, buy, sell, minute + delay, exchange_name=exchange, symbol=symbol
        )

    rows = [
        make_version(
            exchange, symbol, minute, rng.choice((-0.5, 1, 1, 1.000001, 30, 2_000))
        )
        for (exchange, symbol), minute in product(
            MARKETS, (*range(-90, 90), *OUTLIER_MINUTE_OFFSETS)
        )
        for _ in range(rng.choices((0, 1, 2, 3), (1, 12, 3, 2))[0])
    ]
    return [
        *rows,
        *rng.sample(rows, 150),
        *[rows[100]] * 600,
        *(
            make_version("bybit", HOT_SYMBOL, 5, rng.randrange(400) / 4)
            for _ in range(600)
        ),
        *(make_bar(minute, 0.0, 0.0, symbol="STILL") for minute in range(-20, 20)),
        make_bar(0, math.inf, 1.0, symbol="ENDLESS"),
    ]


def _generate_load(rng: RandomDataGenerator, load_id: int) -> list[dict]:
    symbol = rng.choice(SYMBOLS)
    first_minute = rng.randint(-100, 100)
    loaded_at = utc_time(rng.choice((-200, first_minute + 1, 5_000)))
    rows = [
        make_bar(
            minute,
            rng.mostly(rng.amount(), EDGE_CASE_NUMBERS),
            rng.amount(),
            symbol=symbol,
        )
        | {"load_id": load_id, "exchange_name": rng.choice(EXCHANGE_NAMES)}
        | {"minute_text": str(kst_time(minute)), "loaded_at": loaded_at}
        for minute in range(first_minute, first_minute + 6)
    ]
    edge_cases = {
        "exchange_name": (None, *EDGE_CASE_EXCHANGE_NAMES),
        "minute_text": EDGE_CASE_MINUTES,
        "loaded_at": (None,),
    }
    rows[0] |= {
        name: rng.mostly(rows[0][name], values) for name, values in edge_cases.items()
    }
    return [*rows, *rows[:2]]


def _generate_api_request(rng: RandomDataGenerator, request_id: int) -> dict:
    start = MIDNIGHT_S + rng.randint(-100, 60) * 60 + rng.choice((0, 0, 1, 59))
    return {
        "request_id": request_id,
        "requested_at": utc_time(rng.choice((rng.randint(-100, 130), 6, 9_000))),
        "exchange_name": rng.mostly(
            rng.choice((*EXCHANGE_NAMES, "all_exchange")), EDGE_CASE_EXCHANGE_NAMES
        ),
        "symbol": rng.mostly(
            rng.choice((HOT_SYMBOL, *SYMBOLS)), ("busyusd", "ENDLESS")
        ),
        "from_s": rng.choice((start, start, start, 0, -1)),
        "to_s": rng.choice(
            (start - 60, start, start + 600, start + 7_230, 4_102_444_800)
        ),
        "row_limit": rng.choice((None, -1, 9, 10, 37, 100, 100, 101)),
    }


def _generate_page_request(rng: RandomDataGenerator, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": utc_time(rng.choice((-500, -5, 0, 40, 9_000, 9_000))),
        "exchange_name": rng.mostly(
            rng.choice((*EXCHANGE_NAMES, "bitmex")), EDGE_CASE_EXCHANGE_NAMES
        ),
        "symbol": rng.mostly(HOT_SYMBOL, (*SYMBOLS, "busyusd")),
        "page_limit": rng.choice((None, 499, 500, 777, 1001)),
        "start_row": rng.choice((None, None, -3, 0, 31, 600, 2**31 - 1)),
        "newest_first": rng.choice((None, False, True)),
        "start_time": rng.choice((None, None, utc_time(), utc_time(-10))),
        "end_time": rng.choice((None, None, utc_time(), utc_time(30))),
        "side_filter": rng.choice((None, None, "Buy", "Sell", "buy", "", "any")),
        "wanted_fields": rng.choice(
            (None, [], ["qty"], ["side", "price", "size"], [None])
        ),
    }
