"""Anomaly scoring of bars to detect likely feed faults.

Three signals indicate a faulty feed: unusual volume, unusual taker imbalance, and divergence from
the same symbol on other exchanges. Each signal is standardized by the market's own median and
spread, which are robust to the faults themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerflow.functions.numbers import finite_or_null
from takerflow.functions.sides import imbalance
from takerflow.operators.joins import lookup_join
from takerflow.operators.versions import keep_latest
from takerflow.schemas import BAR_KEY, MARKET_KEY, VOLUMES
from takerflow.workspace import materialize

SIGNALS = ("volume", "imbalance", "disagreement")
# Distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
# Prevents small fluctuations in a near-constant market from being flagged as faults.
MIN_SPREAD = 0.05
QUANTILE_ACCURACY = 1000
INVALID_BAR_SCORE = 100.0


def compute_bar_signals(stored_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar with its signals, which are null where undefined.

    ``volume`` is log-scaled. ``disagreement`` is the difference in mean-centered log volume from
    another exchange in the same minute; centering cancels out differences in units. The exchange
    with the closest value is used, so two exchanges that agree are not flagged for a third's fault.
    """
    buy, sell = (F.when(F.col(name) >= 0, finite_or_null(name)) for name in VOLUMES)
    bars = materialize(
        keep_latest(stored_bars).select(
            *BAR_KEY,
            *VOLUMES,
            F.log1p(buy + sell).alias("volume"),
            imbalance(buy, sell).alias("imbalance"),
        )
    )
    market_means = bars.groupBy(*MARKET_KEY).agg(F.avg("volume").alias("level"))
    minute_window = Window.partitionBy("minute_kst", "symbol").orderBy("excess")
    lag_diff, lead_diff = (
        F.col("excess") - offset_fn("excess").over(minute_window)
        for offset_fn in (F.lag, F.lead)
    )
    nearest_diff = F.when(
        lag_diff.isNull() | (-lead_diff < lag_diff), lead_diff
    ).otherwise(lag_diff)
    centered = lookup_join(bars, market_means, MARKET_KEY).withColumn(
        "excess", F.col("volume") - F.col("level")
    )
    return centered.select(*bars.columns, nearest_diff.alias("disagreement"))


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute the ``median`` and ``spread`` of each signal per market."""

    def build_baseline(name: str) -> Column:
        deciles = F.percentile_approx(name, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
        spread = F.greatest(
            (deciles[2] - deciles[0]) / NORMAL_INTERDECILE_RANGE, F.lit(MIN_SPREAD)
        )
        return F.struct(deciles[1].alias("median"), spread.alias("spread"))

    return signals.groupBy(*MARKET_KEY).agg(
        *(build_baseline(name).alias(f"{name}_norm") for name in SIGNALS)
    )


def score_bars(
    signals: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each bar with a robust z-score per signal and their Euclidean norm as ``score``.

    For bars scoring above the threshold, ``likely_fault`` names the strongest signal. It is
    ``unreadable`` if a volume is missing, negative or non-finite.
    """
    z_scores = {
        name: (F.col(name) - F.col(f"{name}_norm.median"))
        / F.col(f"{name}_norm.spread")
        for name in SIGNALS
    }
    abs_z_scores = {
        name: F.coalesce(F.abs(value), F.lit(0.0)) for name, value in z_scores.items()
    }
    is_invalid = F.col("volume").isNull()
    l2_norm = F.sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores.values()))
    strongest = F.greatest(
        *(
            F.struct(abs_z.alias("size"), F.lit(name).alias("name"))
            for name, abs_z in abs_z_scores.items()
        )
    )
    fault = F.when(is_invalid, "unreadable").when(
        l2_norm > threshold, strongest["name"]
    )
    return lookup_join(signals, baselines, MARKET_KEY, "left").select(
        *BAR_KEY,
        *VOLUMES,
        *(value.alias(f"{name}_z") for name, value in z_scores.items()),
        F.when(is_invalid, INVALID_BAR_SCORE).otherwise(l2_norm).alias("score"),
        fault.alias("likely_fault"),
    )
