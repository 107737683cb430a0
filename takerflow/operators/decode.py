"""Decode exchange response bodies into typed trades.

Each body is parsed in a single pass with its exchange's schema. If that fails, it is split into one
JSON string per element and these are parsed individually, so a malformed element does not affect
the others. Decoding needs no shuffle and also works on streaming DataFrames.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import (
    EXCHANGE_NAMES,
    EXCHANGES,
    RAW_TRADE_SCHEMA,
    Exchange,
    exchange_code,
    exchange_has,
    per_exchange,
)
from takerflow.functions.clock import (
    SECOND,
    parse_epoch_millis,
    parse_iso_instant,
    to_kst,
)
from takerflow.functions.json_text import (
    has_bare_infinity,
    extract_member_text,
    split_top_level,
)
from takerflow.functions.numbers import is_malformed_number, parse_number
from takerflow.functions.sides import side_from_flag, side_from_label

POLL_COLUMNS = ("poll_id", "run_id", "exchange_name", "symbol", "polled_at")
RECORD_KEY = ("poll_id", "record_no")
REJECT_COLUMNS = (*RECORD_KEY, "exchange_name", "symbol", "reason", "raw_text")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
JSON_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)"
# Last field of the JSON wrapper. The name is random so that no body can forge the wrapper's end.
END_MARKER_FIELD = f"closed_{uuid.uuid4().hex}"


def with_element_texts(payloads: DataFrame) -> DataFrame:
    """Add ``texts``, the body's elements as compact JSON; null if it has no trade array."""
    return _with_parsed_array(
        payloads, "texts", F.col("payload"), lambda _: "string", "string"
    )


def with_page_size(payloads: DataFrame) -> DataFrame:
    """Add ``page_size``, the number of elements in the body; null if it has no trade array."""
    parsed = with_element_texts(payloads)
    return parsed.select(*payloads.columns, F.array_size("texts").alias("page_size"))


def decode_records(
    payloads: DataFrame,
    whole_elements: bool = False,
    resolution: int = SECOND,
    require_id: bool = False,
) -> DataFrame:
    """Decode each body into one row per element, or one row with ``record_no`` 0 if it is invalid.

    ``time_text`` and ``qty_text`` hold the raw values. ``reason`` is null for a valid trade.
    Rejected rows include ``raw_text``: the body, or the element's known fields.

    Args:
        payloads: Responses with the schema of the ``payloads`` table.
        whole_elements: Also keep unknown fields in ``raw_text``, which is slower.
        resolution: Interval to which trade timestamps are truncated.
        require_id: Reject trades without a 64-bit id.
    """
    trade_id = F.col("sent.id").try_cast("bigint")
    parsed = _pushdown_barrier(
        sent=F.col("sent"), time_utc=_parse_trade_time(resolution)
    )
    elements = _explode_elements(payloads, whole_elements).select(
        *POLL_COLUMNS, "body_reason", "position", "text", parsed
    )
    reason = F.coalesce(
        "body_reason",
        F.when(F.col("time_utc").isNull(), "bad_time"),
        F.when(is_malformed_number("sent.qty"), "bad_quantity"),
        F.when(F.lit(require_id) & trade_id.isNull(), "bad_id"),
    )
    is_element = F.col("body_reason").isNull()
    raw_text = F.coalesce("text", F.to_json("sent"), F.when(is_element, "null"))
    return elements.select(
        *POLL_COLUMNS,
        F.when(is_element, F.col("position") + 1).otherwise(0).alias("record_no"),
        exchange_code().alias("exch_id"),
        trade_id.alias("trade_id"),
        F.col("sent.time").alias("time_text"),
        "time_utc",
        to_kst("time_utc").alias("time_kst"),
        _side().alias("side"),
        parse_number("sent.price").alias("price"),
        F.col("sent.qty").alias("qty_text"),
        parse_number("sent.qty").alias("qty"),
        parse_number("sent.quote").alias("quote_qty"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), raw_text).alias("raw_text"),
    )


def filter_accepted_trades(records: DataFrame) -> DataFrame:
    """Return the decoded records that are valid trades."""
    return records.filter(F.col("reason").isNull()).drop("reason", "raw_text")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected bodies and elements, deduplicated across repeated polls."""
    return (
        records.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct()
    )


def with_reject(records: DataFrame) -> DataFrame:
    """Add ``reject``, a struct of the ``REJECT_COLUMNS`` that is null for a valid trade.

    Including it in a grouping key keeps each reject as a separate row through trade aggregations.
    """
    return records.withColumn(
        "reject", F.when(F.isnotnull("reason"), F.struct(*REJECT_COLUMNS))
    )


def with_original_text(rejects: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace each rejected element's ``raw_text`` with its verbatim text from the body.

    Parsing normalizes numbers and whitespace, so the affected bodies are split again as raw text.
    """

    def extract_array_text(exchange: Exchange) -> Column:
        body = F.col("payload")
        return (
            extract_member_text(body, exchange.envelope) if exchange.envelope else body
        )

    is_element = F.col("record_no") > 0
    bodies = payloads.join(rejects.filter(is_element), "poll_id", "left_semi")
    originals = bodies.dropDuplicates(["poll_id"]).select(
        "poll_id",
        F.posexplode(split_top_level(per_exchange(extract_array_text))).alias(
            "position", "sent"
        ),
    )
    originals = originals.select(
        "poll_id", (F.col("position") + 1).alias("record_no"), "sent"
    )
    restored = rejects.join(originals, list(RECORD_KEY), "left")
    return restored.withColumn("raw_text", F.coalesce("sent", "raw_text")).drop("sent")


def _explode_elements(payloads: DataFrame, always_split: bool) -> DataFrame:
    """Emit ``position`` and ``sent`` per element, or ``text`` and ``body_reason`` per bad body."""
    body = per_exchange(_with_quoted_quantities)
    fast_path_body = F.when(F.lit(not always_split), body)
    bodies = _with_parsed_array(
        payloads, "trades", fast_path_body, lambda e: e.trade_schema, RAW_TRADE_SCHEMA
    )
    is_unparsed = F.col("trades").isNull()
    bodies = _with_parsed_array(
        bodies, "texts", F.when(is_unparsed, body), lambda _: "string", "string"
    )
    reason = (
        F.when(~is_unparsed | F.col("texts").isNotNull(), None)
        .when(~F.col("exchange_name").isin(*EXCHANGE_NAMES), "unknown_exchange")
        .when(F.col("payload").isNull() | (F.col("payload") == ""), "no_body")
        .when(
            _is_single_json_value(_parse_wrapped_json(F.col("payload"), "string")),
            "no_trade_array",
        )
        .otherwise("not_json")
    )
    pairs = F.arrays_zip(
        F.coalesce("trades", F.array()).alias("sent"),
        F.coalesce("texts", F.when(is_unparsed, F.array("payload")), F.array()).alias(
            "text"
        ),
    )
    poll_cols = [*POLL_COLUMNS, "body_reason"]
    fallback = per_exchange(
        lambda e: F.from_json("pair.text", e.trade_schema, STRICT_JSON_OPTIONS).cast(
            RAW_TRADE_SCHEMA
        )
    )
    return (
        bodies.withColumn("body_reason", reason)
        .select(*poll_cols, F.posexplode(pairs).alias("position", "pair"))
        .select(
            *poll_cols,
            "position",
            "pair.text",
            F.coalesce("pair.sent", fallback).alias("sent"),
        )
    )


def _with_parsed_array(
    payloads: DataFrame,
    output_col: str,
    body: Column,
    schema_fn: Callable[[Exchange], str],
    common_type: str,
) -> DataFrame:
    """Add the body's elements, parsed with each exchange's schema and cast to ``common_type``."""

    def parse_body(exchange: Exchange) -> Column:
        parsed = _parse_wrapped_json(
            F.col("body"), exchange.body_schema(schema_fn(exchange))
        )
        return F.when(F.col("exchange_name") == exchange.name, parsed).alias(
            exchange.name
        )

    def extract_array(exchange: Exchange) -> Column:
        value = F.get(F.col(exchange.name)["found"], 0)
        elements = value[exchange.envelope] if exchange.envelope else value
        return F.when(
            _is_single_json_value(F.col(exchange.name)),
            elements.cast(f"array<{common_type}>"),
        )

    parsed_bodies = payloads.withColumn("body", body).select(
        "*", *map(parse_body, EXCHANGES)
    )
    return parsed_bodies.select(
        *payloads.columns, per_exchange(extract_array).alias(output_col)
    )


def _with_quoted_quantities(exchange: Exchange) -> Column:
    """Quote float quantities, whose text identifies id-less trades; Spark rewrites 0.50 as 0.5."""
    field = f'"{exchange.qty_field}"'
    return F.regexp_replace(
        "payload", rf"{field}\s*:\s*({JSON_FLOAT_PATTERN})", f'{field}:"$1"'
    )


def _parse_wrapped_json(text: Column, schema: str) -> Column:
    """Parse JSON text inside a wrapper so ``_is_single_json_value`` can check it parsed in full.

    Without the wrapper, Spark ignores anything after the first value and returns partial results
    for malformed input.
    """
    wrapped = F.concat(
        F.lit('{"found":['), text, F.lit(f'],"{END_MARKER_FIELD}":true}}')
    )
    wrapper_schema = (
        f"found array<{schema}>, {END_MARKER_FIELD} boolean, unparsed string"
    )
    return F.from_json(
        F.when(~has_bare_infinity(text), wrapped), wrapper_schema, STRICT_JSON_OPTIONS
    )


def _is_single_json_value(wrapper: Column) -> Column:
    return (
        wrapper["unparsed"].isNull()
        & wrapper[END_MARKER_FIELD]
        & (F.array_size(wrapper["found"]) == 1)
    )


def _pushdown_barrier(**exprs: Column) -> Column:
    """Project expressions through a generator so downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projection's expressions, which
    would reparse the text for every reference. It cannot push such a filter through a generator.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )


def _parse_trade_time(resolution: int) -> Column:
    uses_millis = exchange_has(lambda exchange: exchange.epoch_time)
    from_millis = parse_epoch_millis("sent.time", resolution)
    return F.when(uses_millis, from_millis).otherwise(
        parse_iso_instant("sent.time", resolution)
    )


def _side() -> Column:
    uses_maker_flag = exchange_has(lambda exchange: exchange.maker_flag)
    raw_side = F.col("sent.side")
    flag = F.when(raw_side == "true", True).when(raw_side == "false", False)
    return F.when(uses_maker_flag, side_from_flag(flag)).otherwise(
        side_from_label(raw_side)
    )
