"""Serialize query results to JSON Lines files that a web front end can serve.

Each line is ``{"request_id": ..., "response": ...}``. A response is either an array of
``[exchange, minute, buy volume, sell volume, load time]`` arrays or a message. It is embedded as
nested JSON, not as a double-encoded string.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName
from takerflow.functions.clock import format_micros, to_kst
from takerflow.functions.numbers import finite_or_null
from takerflow.schemas import BUY_VOLUME, SELL_VOLUME, VOLUMES
from takerflow.serving.newest import newest_first
from takerflow.serving.requests import has_valid_exchange

REJECTION_MESSAGE = "Nothing to Return"
# Field names and types of a bar's JSON array, in positional order.
BAR_FIELDS = {
    "exchange_name": "string",
    "minute_text": "string",
    BUY_VOLUME: "double",
    SELL_VOLUME: "double",
    "created_text": "string",
}


def bar_as_json() -> Column:
    """Serialize a stored row as a JSON array, with KST times and null for non-finite volumes."""

    def encode_timestamp(local_time: ColumnOrName) -> Column:
        return F.concat(F.lit('"'), format_micros(local_time), F.lit('"'))

    # Spark arrays can't mix types, so use to_json only for the name, which may need escaping.
    json_prefix = F.rtrim(F.to_json(F.array("exchange_name")), F.lit("]"))
    volumes = (
        F.coalesce(finite_or_null(name).cast("string"), F.lit("null"))
        for name in VOLUMES
    )
    values = F.concat_ws(
        ",",
        json_prefix,
        encode_timestamp("minute_kst"),
        *volumes,
        encode_timestamp(to_kst("created_at")),
    )
    return F.concat(values, F.lit("]"))


def extract_bar_fields(variant_column: str) -> list[Column]:
    """Extract named, typed fields from a variant column containing a bar's JSON array."""
    return [
        F.variant_get(variant_column, f"$[{index}]", data_type).alias(name)
        for index, (name, data_type) in enumerate(BAR_FIELDS.items())
    ]


def encode_responses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Encode each request's ordered result rows, or its rejection, as a JSON ``response``."""
    bodies = results.groupBy("request_id").agg(_collect_sorted_bars().alias("bars"))
    response = F.when(has_valid_exchange(), _to_json_array("bars")).otherwise(
        f'"{REJECTION_MESSAGE}"'
    )
    requests_with_bars = requests.join(bodies, "request_id", "left")
    return requests_with_bars.select("request_id", response.alias("response"))


def encode_response(result: DataFrame) -> DataFrame:
    """Encode a single request's small result set as one row with a JSON ``response``."""
    numbered = result.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*newest_first()))
    )
    return numbered.agg(_to_json_array(_collect_sorted_bars()).alias("response"))


def build_rejection_response(spark: SparkSession) -> DataFrame:
    """One row with the JSON ``response`` to a single request for an unknown exchange."""
    return spark.range(1).select(F.lit(f'"{REJECTION_MESSAGE}"').alias("response"))


def _collect_sorted_bars() -> Column:
    return F.sort_array(
        F.collect_list(F.struct("row_no", bar_as_json().alias("json")))
    )["json"]


def _to_json_array(bars: ColumnOrName) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", bars), F.lit("]"))


def write_responses(responses: DataFrame, path: str) -> None:
    """Write one line per response to a new directory. A ``_SUCCESS`` marker signals completion."""
    line = F.concat(
        F.lit('{"request_id":'),
        "request_id",
        F.lit(',"response":'),
        "response",
        F.lit("}"),
    )
    responses.select(line).write.text(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses as one row per bar. A response without bars gets one row with ``row_no`` 0."""
    lines = spark.read.schema("request_id bigint, response variant").json(
        path, mode="FAILFAST"
    )
    bars = F.try_variant_get("response", "$", "array<variant>")
    rows = lines.select(
        "request_id",
        F.when(bars.isNull(), F.col("response").cast("string")).alias("message"),
        bars.alias("bars"),
    ).select(
        "request_id", "message", F.posexplode_outer("bars").alias("position", "bar")
    )
    return rows.select(
        "request_id",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("row_no"),
        "message",
        *extract_bar_fields("bar"),
    )
