"""Exchange dimension lookups and checks for bar table constraints that Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import parse_minute
from takerflow.operators.joins import lookup_join
from takerflow.schemas import MARKET_KEY, VOLUMES


def with_exchange_name(df: DataFrame, exchange_dim: DataFrame) -> DataFrame:
    """Add ``exchange_name`` by looking up ``exch_id`` in the dimension; null if unmatched."""
    keyed = df.withColumn("exchange_id", F.col("exch_id").try_cast("bigint"))
    return lookup_join(keyed, exchange_dim, ["exchange_id"], "left").drop("exchange_id")


def with_exchange_id(df: DataFrame, exchange_dim: DataFrame) -> DataFrame:
    """Add the dimension's lowest ``exchange_id`` for each ``exchange_name``; null if unmatched."""
    ids = exchange_dim.groupBy("exchange_name").agg(
        F.min("exchange_id").alias("exchange_id")
    )
    return lookup_join(df, ids, ["exchange_name"], "left")


def find_constraint_violations(loads: DataFrame, exchange_dim: DataFrame) -> DataFrame:
    """Return staged rows that violate the foreign key or have a missing or invalid required value.

    ``violations`` is a comma-separated list of all the rules a row fails.
    """
    name = F.col("exchange_name")
    minute = F.col("minute_text")
    rules = {
        "null_exchange": name.isNull(),
        "unknown_exchange": name.isNotNull() & F.col("exchange_id").isNull(),
        "null_minute": minute.isNull(),
        "bad_minute": minute.isNotNull() & parse_minute(minute).isNull(),
        "null_load_time": F.col("loaded_at").isNull(),
    }
    violations = F.concat_ws(
        ",", *(F.when(failed, rule) for rule, failed in rules.items())
    )
    checked = with_exchange_id(loads, exchange_dim).withColumn("violations", violations)
    return checked.filter(F.col("violations") != "").select(
        *loads.columns, "violations"
    )


def find_rejected_loads(loads: DataFrame, exchange_dim: DataFrame) -> DataFrame:
    """Return each invalid load with its ``broken_rows`` count and failed rules as ``reason``."""
    failed_rules = F.array_distinct(
        F.flatten(F.collect_set(F.split("violations", ",")))
    )
    return (
        find_constraint_violations(loads, exchange_dim)
        .groupBy("load_id")
        .agg(
            F.count("*").alias("broken_rows"),
            F.array_join(F.array_sort(failed_rules), ",").alias("reason"),
        )
    )


def filter_accepted_bars(loads: DataFrame, rejected_loads: DataFrame) -> DataFrame:
    """Drop rejected loads and return the other rows in the stored bar schema, plus ``load_id``."""
    return lookup_join(
        loads, rejected_loads.select("load_id"), ["load_id"], "left_anti"
    ).select(
        "load_id",
        *MARKET_KEY,
        parse_minute("minute_text").alias("minute_kst"),
        *VOLUMES,
        F.col("loaded_at").alias("created_at"),
    )
