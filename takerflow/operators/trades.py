"""Deduplicate trade deliveries. Overlapping polls deliver the same trade many times.

All deduplication here uses aggregation, so even a trade with a billion duplicates is reduced
map-side before the shuffle and does not skew a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import EXCHANGES, exchange_has
from takerflow.functions import ColumnOrName
from takerflow.functions.numbers import (
    is_malformed_number,
    is_positive_finite,
    zero_if_missing,
    parse_number,
)
from takerflow.functions.sides import has_side, side_from_flag, side_from_label
from takerflow.operators.sizing import aggregate_with_skew_handling, drop_copies
from takerflow.schemas import TRADE_KEY

FINGERPRINT_COLUMNS = ("time_kst", "side", "qty_text")
DEDUP_KEY = ("trade_id", "look")


def dedup_trades(
    archive: DataFrame,
    *columns: ColumnOrName,
    together: Sequence[str] = TRADE_KEY,
    in_order: bool = False,
) -> DataFrame:
    """Return one row per archived trade, with its market, trade id and the given columns.

    Rows with the same market and id are exact duplicates, so no tie-breaking is needed.
    A large archive is repartitioned by the ``together`` columns, which avoids a shuffle in a
    downstream aggregation. ``in_order`` selects range partitioning, so each task processes a few
    markets, or part of a large one, instead of holding aggregation state for every market.
    """
    return aggregate_with_skew_handling(
        archive.select(*TRADE_KEY, *columns), together, drop_copies, in_order
    )


def get_taker_trades(
    archive: DataFrame,
    *columns: ColumnOrName,
    together: Sequence[str] = TRADE_KEY,
    in_order: bool = False,
) -> DataFrame:
    """Return distinct trades that have a taker side, with time, side and ``qty`` (0 if missing)."""
    taker_trades = archive.filter(has_side())
    qty = zero_if_missing("qty").alias("qty")
    value_columns = ("time_utc", "side", qty, *columns)
    return dedup_trades(
        taker_trades, *value_columns, together=together, in_order=in_order
    )


def get_positive_qty_trades(archive: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return taker trades with a positive, finite quantity, with few markets per partition."""
    return get_taker_trades(
        archive.filter(is_positive_finite("qty")), *columns, in_order=True
    )


def with_taker_side(polled: DataFrame) -> DataFrame:
    """Normalize polled rows to the decoded schema: ``side``, ``qty_text`` and numeric ``qty``."""
    uses_maker_flag = F.col("exch_id").isin([e.code for e in EXCHANGES if e.maker_flag])
    side = F.when(uses_maker_flag, side_from_flag("is_buyer_maker")).otherwise(
        side_from_label("side")
    )
    columns = {"side": side, "qty_text": F.col("qty"), "qty": parse_number("qty")}
    return polled.withColumns(columns).drop("is_buyer_maker")


def filter_valid_deliveries(polled: DataFrame) -> DataFrame:
    """Keep polled rows with a numeric or missing quantity and apply ``with_taker_side``."""
    return with_taker_side(polled.filter(~is_malformed_number("qty")))


def filter_invalid_deliveries(polled: DataFrame) -> DataFrame:
    """Return the raw polled rows that ``filter_valid_deliveries`` drops, with a ``reason``."""
    return polled.filter(is_malformed_number("qty")).withColumn(
        "reason", F.lit("bad_quantity")
    )


def with_fingerprint(deliveries: DataFrame) -> DataFrame:
    """Add the fingerprint column ``look``, so duplicates within a market share a ``DEDUP_KEY``.

    Trades are identified by id or, without one, by timestamp (seconds), side and raw quantity text.
    """
    return deliveries.withColumn(
        "look", F.when(F.isnull("trade_id"), F.struct(*FINGERPRINT_COLUMNS))
    )


def keep_first_deliveries(
    deliveries: DataFrame, scope: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep each trade's first delivery per scope by ``order_by``, which must include ``qty_text``.

    The output contains the ``scope``, ``DEDUP_KEY`` and ``order_by`` columns, the numeric ``qty``
    and the ``deliveries`` count.
    """
    trades = (
        with_fingerprint(deliveries)
        .groupBy(*DEDUP_KEY, *scope)
        .agg(
            F.min(F.struct(*order_by)).alias("first"), F.count("*").alias("deliveries")
        )
    )
    return trades.select(
        *scope,
        *DEDUP_KEY,
        "first.*",
        parse_number("first.qty_text").alias("qty"),
        "deliveries",
    )


def poll_order() -> list[ColumnOrName]:
    """Return the sort keys that determine a trade's first polled delivery, with nulls last."""
    qty_is_null = F.isnull("qty_text").alias("no_qty")
    side_is_null = F.isnull("side").alias("no_side")
    return ["polled_at", "time_kst", qty_is_null, "qty_text", side_is_null, "side"]


def dedup_polled(polled: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate valid polled rows within each scope, keeping each trade's earliest delivery."""
    trades = keep_first_deliveries(filter_valid_deliveries(polled), scope, poll_order())
    return trades.drop("no_qty", "no_side")


def dedup_by_id(decoded: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate decoded trades within each scope, keeping the record from the earliest poll."""
    return keep_first_deliveries(
        decoded, scope, ["poll_id", "record_no", *FINGERPRINT_COLUMNS]
    )


def dedup_by_row(decoded: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate like the legacy collector: by fingerprint, ignoring the id on most exchanges.

    Distinct trades with the same second, side and quantity are merged, which undercounts volume.
    """
    trade_id = F.when(exchange_has(lambda e: e.legacy_keeps_id), F.col("trade_id"))
    return decoded.select(
        *scope, trade_id.alias("trade_id"), *FINGERPRINT_COLUMNS, "qty"
    ).distinct()
