"""Cluster market hours into regimes by trading activity and buy share."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.functions.clock import HOUR, period_start
from takerflow.functions.numbers import finite_or_null, zero_if_missing
from takerflow.operators.joins import lookup_join
from takerflow.schemas import BUY_VOLUME, MARKET_KEY, SELL_VOLUME
from takerflow.workspace import materialize


def build_hourly_features(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Compute hourly ``buy_share`` and ``activity`` (volume per bar relative to the market mean).

    Hours with fewer than ``min_bars`` bars are dropped.
    """
    hour = period_start("minute_kst", HOUR).alias("hour_kst")
    hourly_totals = materialize(
        bars.groupBy(*MARKET_KEY, hour).agg(
            F.count("*").alias("bars"),
            F.sum(BUY_VOLUME).alias("buy"),
            F.sum(F.col(BUY_VOLUME) + F.col(SELL_VOLUME)).alias("volume"),
        )
    )
    market_means = hourly_totals.groupBy(*MARKET_KEY).agg(
        (F.sum("volume") / F.sum("bars")).alias("usual")
    )
    return (
        lookup_join(hourly_totals, market_means, MARKET_KEY)
        .filter(
            (F.col("bars") >= min_bars) & (F.col("volume") > 0) & (F.col("usual") > 0)
        )
        .select(
            *MARKET_KEY,
            "hour_kst",
            (F.col("buy") / F.col("volume")).alias("buy_share"),
            (F.col("volume") / F.col("bars") / F.col("usual")).alias("activity"),
        )
    )


def with_regimes(
    hourly_features: DataFrame, num_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``regime`` column by k-means clustering on standardized buy share and log activity."""
    points = materialize(
        hourly_features.withColumns(
            {
                "x": zero_if_missing(finite_or_null("buy_share")),
                "y": zero_if_missing(finite_or_null(F.log("activity"))),
            }
        )
    )
    if points.isEmpty():
        return hourly_features.withColumn("regime", F.lit(0))
    stages = [
        VectorAssembler(inputCols=["x", "y"], outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_regimes,
            seed=seed,
            maxIter=50,
            tol=5e-3,
            solver="row",
            predictionCol="regime",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(points)
        .transform(points)
        .select(*hourly_features.columns, "regime")
    )
