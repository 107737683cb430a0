"""Supported exchanges and their trade response schemas.

Exchanges are declarative: ``EXCHANGES`` drives the decoders, stored tables and serving layer.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw trade fields are read as strings to accept both quoted and unquoted numbers.
RAW_TRADE_SCHEMA = "struct<id string, time string, side string, price string, qty string, quote string>"


@dataclass(frozen=True)
class Exchange:
    """Field mappings and format options for an exchange's trade responses.

    Attributes:
        code: The exchange's two-digit ID in the dimension table.
        epoch_time: Timestamps are epoch milliseconds rather than ISO 8601 strings.
        maker_flag: The side field is a buyer-is-maker flag rather than a side label.
        quote_field: The field with the trade's value in the quote currency, if provided.
        envelope: The field that holds the trade array, if the body is not the array itself.
        qty_in_coins: Quantities are coins rather than one-dollar contracts.
        legacy_keeps_id: The legacy collector retained the trade ID when deduplicating.
        range_queries: Trade queries support a range, offset, side and fields as well as a limit.
    """

    name: str
    code: str
    time_field: str
    qty_field: str
    side_field: str
    epoch_time: bool = False
    maker_flag: bool = False
    quote_field: str | None = None
    envelope: str | None = None
    qty_in_coins: bool = False
    legacy_keeps_id: bool = False
    range_queries: bool = False

    @property
    def table(self) -> str:
        """The name of the exchange's bar table."""
        return f"{self.name}_taker_volume"

    @property
    def trade_schema(self) -> str:
        """The schema of one trade: ``RAW_TRADE_SCHEMA`` with this exchange's field names."""
        quote = self.quote_field or "no_quote"
        names = ("id", self.time_field, self.side_field, "price", self.qty_field, quote)
        return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"

    def body_schema(self, element_type: str) -> str:
        """Return the response body schema, with each trade typed as ``element_type``."""
        array_type = f"array<{element_type}>"
        return (
            f"struct<`{self.envelope}`: {array_type}>" if self.envelope else array_type
        )


EXCHANGES = (
    Exchange(
        name="binance",
        code="01",
        time_field="time",
        qty_field="qty",
        side_field="isBuyerMaker",
        epoch_time=True,
        maker_flag=True,
        quote_field="quoteQty",
        qty_in_coins=True,
    ),
    Exchange(
        name="bitmex",
        code="02",
        time_field="timestamp",
        qty_field="size",
        side_field="side",
        range_queries=True,
    ),
    Exchange(
        name="bybit",
        code="03",
        time_field="time",
        qty_field="qty",
        side_field="side",
        envelope="result",
        legacy_keeps_id=True,
    ),
)
EXCHANGE_NAMES = tuple(exchange.name for exchange in EXCHANGES)
ALL_EXCHANGES = "all_exchange"


def resolve_exchange_names(name: str) -> tuple[str, ...]:
    """Resolve one name or ``all_exchange`` to exchange names; raise ``ValueError`` if unknown."""
    if name == ALL_EXCHANGES:
        return EXCHANGE_NAMES
    if name in EXCHANGE_NAMES:
        return (name,)
    raise ValueError(
        f"unknown exchange {name!r}: choose from {(*EXCHANGE_NAMES, ALL_EXCHANGES)}"
    )


def per_exchange(build_expr: Callable[[Exchange], Column]) -> Column:
    """Build a CASE on ``exchange_name`` with one ``build_expr`` branch each; null if unknown."""
    name = F.col("exchange_name")
    first, *others = EXCHANGES
    result = F.when(name == first.name, build_expr(first))
    for exchange in others:
        result = result.when(name == exchange.name, build_expr(exchange))
    return result


def exchange_has(predicate: Callable[[Exchange], bool]) -> Column:
    """Check whether the exchange in the row's ``exchange_name`` satisfies ``predicate``."""
    return F.col("exchange_name").isin(
        [exchange.name for exchange in EXCHANGES if predicate(exchange)]
    )


def exchange_code() -> Column:
    """Map the row's ``exchange_name`` to its two-digit code; null for unknown names."""
    return per_exchange(lambda exchange: F.lit(exchange.code))


def exchange_name_from_code(code: Column) -> Column:
    """Map a two-digit code to its exchange name; null for unknown codes."""
    return F.coalesce(
        *(F.when(code == exchange.code, exchange.name) for exchange in EXCHANGES)
    )
