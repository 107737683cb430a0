"""Schema drift detection for exchange responses.

Exchanges send many records in only a few formats, so each record is first reduced to its *shape*
(its JSON text with the values masked) and only the distinct shapes are parsed into fields.
This avoids shuffling response bodies or exploding them into one row per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.exchanges import EXCHANGE_NAMES
from takerflow.functions.clock import kst_day
from takerflow.functions.json_text import VALUE_MASK, mask_values
from takerflow.operators.decode import with_element_texts
from takerflow.operators.joins import lookup_join
from takerflow.schemas import DAY
from takerflow.workspace import materialize

FIELD_KEY = ("field_name", "json_type")


def compute_field_drift(payloads: DataFrame) -> DataFrame:
    """Count the records containing each top-level field and JSON type, per exchange and day.

    A record is any object in the trades array of a complete response. Duplicate polls count once.
    Once a (field, type) pair has appeared, it gets a row for every day on which the exchange has
    records, so ``first_day_kst`` identifies added fields and a zero count identifies removed ones.
    """
    shapes = materialize(count_record_shapes(payloads))
    total_records = F.sum("records").alias("records")
    daily_counts = F.collect_list(F.struct(DAY, "records"))
    exchange_totals = (
        shapes.groupBy("exchange_name", DAY)
        .agg(total_records)
        .groupBy("exchange_name")
        .agg(daily_counts.alias("calendar"))
    )
    field_counts = (
        _explode_fields(shapes)
        .groupBy("exchange_name", *FIELD_KEY, DAY)
        .agg(total_records)
        .groupBy("exchange_name", *FIELD_KEY)
        .agg(
            F.min(DAY).alias("first_day_kst"),
            F.map_from_entries(daily_counts).alias("counts"),
        )
    )
    record_count = F.coalesce(F.try_element_at("counts", F.col(DAY)), F.lit(0))
    return (
        lookup_join(field_counts, exchange_totals, ["exchange_name"])
        .select("*", F.inline("calendar"))
        .filter(F.col(DAY) >= F.col("first_day_kst"))
        .withColumns(
            {
                "record_count": record_count,
                "record_share": record_count / F.col("records"),
            }
        )
        .select(
            "exchange_name",
            DAY,
            *FIELD_KEY,
            "record_count",
            "record_share",
            "first_day_kst"
        )
    )


def count_record_shapes(payloads: DataFrame) -> DataFrame:
    """Count ``records`` per exchange, poll date and ``shape``."""

    def count_shape(shape: Column) -> Column:
        record_count = F.array_size("texts") - F.array_size(
            F.array_remove("texts", shape)
        )
        return F.struct(shape.alias("shape"), record_count.alias("records"))

    supported_payloads = payloads.filter(F.col("exchange_name").isin(*EXCHANGE_NAMES))
    pages = with_element_texts(
        supported_payloads.withColumn("payload", mask_values(F.col("payload")))
    )
    shapes = F.filter(F.array_distinct("texts"), lambda text: text.startswith("{"))
    day = kst_day("polled_at").alias(DAY)
    return (
        pages.select(
            "poll_id", "exchange_name", day, F.inline(F.transform(shapes, count_shape))
        )
        .distinct()
        .groupBy("exchange_name", DAY, "shape")
        .agg(F.sum("records").alias("records"))
    )


def _explode_fields(shapes: DataFrame) -> DataFrame:
    """Return one row per shape and field. Entries are reversed so duplicate keys use their last value."""
    fields = F.from_json("shape", "map<string, string>")
    reversed_entries = {
        "names": F.reverse(F.map_keys(fields)),
        "values": F.reverse(F.map_values(fields)),
    }
    position = F.array_position("names", F.col("field_name")).cast("int")
    return (
        shapes.withColumns(reversed_entries)
        .withColumn("field_name", F.explode(F.array_distinct("names")))
        .withColumn("json_type", _infer_json_type(F.element_at("values", position)))
    )


def _infer_json_type(masked_value: Column) -> Column:
    """Infer the JSON type of a masked value parsed as text. Only strings retain their whitespace."""
    return (
        F.when(masked_value.isNull(), "null")
        .when(masked_value == VALUE_MASK, "string")
        .when(masked_value.isin("true", "false"), "boolean")
        .when(masked_value.startswith("["), "array")
        .when(masked_value.startswith("{"), "object")
        .otherwise("number")
    )
