"""Next-minute forecasts of a market's volume and dominant taker side.

Features use only bars before the target minute. They are scale-free ratios, so one model covers
markets of any size and unit. Training and scoring each read only the time range they need.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from takerflow.functions.clock import shift_minutes, to_kst
from takerflow.functions.numbers import finite_or_null, zero_if_missing
from takerflow.functions.sides import imbalance
from takerflow.models.training import (
    fit_classifier,
    fit_regression,
    predict_probability,
    predict_regression,
)
from takerflow.operators.ordering import with_minute_window
from takerflow.schemas import BAR_KEY, MARKET_KEY, VOLUMES

# Lookback windows for the trailing means, in minutes.
HISTORY_MINUTES = 60
VOLUME_FEATURES = {f"volume_{minutes}": minutes for minutes in (1, 2, 5, 15)}
FLOW_FEATURES = {f"imbalance_{minutes}": minutes for minutes in (1, 2, 5, 15)}
# Cap on log volume, close to the log of the largest double.
MAX_LOG_VOLUME = 700.0


def fit_volume_model(bars: DataFrame, until: datetime, path: str) -> None:
    """Fit and save a log-volume regression on the bars before ``until``."""
    fit_regression(
        _build_volume_examples(bars.filter(~_is_at_or_after(until))),
        list(VOLUME_FEATURES),
        path,
    )


def forecast_volume(bars: DataFrame, since: datetime, path: str) -> DataFrame:
    """Forecast volume from ``since`` onward, skipping bars with no bar in the previous minute."""
    examples = _build_volume_examples(
        bars.filter(_is_at_or_after(since, HISTORY_MINUTES))
    ).filter(_is_at_or_after(since))
    log_volume = F.col("level") + predict_regression(list(VOLUME_FEATURES), path)
    forecast = F.greatest(
        F.expm1(F.least(log_volume, F.lit(MAX_LOG_VOLUME))), F.lit(0.0)
    )
    return examples.select(
        *BAR_KEY, "actual_volume", "previous_volume", forecast.alias("predicted_volume")
    )


def fit_direction_model(bars: DataFrame, until: datetime, path: str) -> None:
    """Fit and save a classifier for buy volume exceeding sell volume, on bars before ``until``."""
    fit_classifier(
        _build_direction_examples(bars.filter(~_is_at_or_after(until))),
        list(FLOW_FEATURES),
        path,
    )


def predict_direction(bars: DataFrame, since: datetime, path: str) -> DataFrame:
    """Predict the probability that buy volume exceeds sell volume, from ``since`` onward.

    Bars with no bar in the previous minute are skipped.
    """
    examples = _build_direction_examples(
        bars.filter(_is_at_or_after(since, HISTORY_MINUTES))
    ).filter(_is_at_or_after(since))
    buy_probability = predict_probability(list(FLOW_FEATURES), path).alias(
        "buy_probability"
    )
    return examples.select(
        *BAR_KEY, (F.col("label") == 1).alias("buy_led"), buy_probability
    )


def _build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build log-volume features and labels relative to ``level``, the trailing one-hour mean.

    Bars with no bar in the previous minute are dropped.
    """
    volume = F.greatest(sum(map(F.col, VOLUMES)), F.lit(0.0))
    labeled = bars.select(
        *BAR_KEY,
        volume.alias("actual_volume"),
        F.least(F.log1p(volume), F.lit(MAX_LOG_VOLUME)).alias("label"),
    )

    def build_trailing_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_volume": _trailing_mean("actual_volume", 1, window),
            "level": _trailing_mean("label", HISTORY_MINUTES, window),
            **{
                name: _trailing_mean("label", m, window)
                for name, m in VOLUME_FEATURES.items()
            },
        }

    examples = with_minute_window(
        labeled, MARKET_KEY, build_trailing_features, before=HISTORY_MINUTES
    )
    centered_cols = {
        name: F.col(name) - F.col("level") for name in ("label", *VOLUME_FEATURES)
    }
    return examples.filter(F.col("previous_volume").isNotNull()).withColumns(
        centered_cols
    )


def _build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build direction labels and trailing mean taker imbalance features.

    Bars with no bar in the previous minute are dropped.
    """
    buy, sell = map(F.col, VOLUMES)
    taker_imbalance = imbalance(
        F.greatest(buy, F.lit(0.0)), F.greatest(sell, F.lit(0.0))
    )
    labeled = bars.select(
        *BAR_KEY,
        (buy > sell).cast("double").alias("label"),
        zero_if_missing(finite_or_null(taker_imbalance)).alias("imbalance"),
    )

    def build_trailing_features(window: WindowSpec) -> dict[str, Column]:
        return {
            name: _trailing_mean("imbalance", m, window)
            for name, m in FLOW_FEATURES.items()
        }

    examples = with_minute_window(
        labeled, MARKET_KEY, build_trailing_features, before=max(FLOW_FEATURES.values())
    )
    return examples.filter(F.col("imbalance_1").isNotNull())


def _trailing_mean(column: str, minutes: int, window: WindowSpec) -> Column:
    return F.avg(column).over(window.rangeBetween(-minutes, -1))


def _is_at_or_after(cutoff: datetime, lookback_minutes: int = 0) -> Column:
    return F.col("minute_kst") >= shift_minutes(
        to_kst(F.lit(cutoff)), -lookback_minutes
    )
