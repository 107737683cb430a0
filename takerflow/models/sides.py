"""Infer a trade's taker side from prices alone.

Takers buy at the ask and sell at the bid, so buys tend to be priced above neighboring trades.
No feature uses any trade's side.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from takerflow.functions.numbers import is_positive_finite, zero_if_missing
from takerflow.functions.sides import BUY, SELL, side_from_label
from takerflow.models.training import fit_classifier, predict_probability
from takerflow.operators.numbering import number_rows
from takerflow.operators.ordering import with_range_window
from takerflow.operators.sizing import estimate_num_tasks
from takerflow.operators.trades import dedup_trades
from takerflow.schemas import MARKET_KEY

NEIGHBOURS = 4
FEATURES = ("tick", "place")


def build_side_examples(archive: DataFrame) -> DataFrame:
    """Return each trade with its ``known_side`` and price features relative to its neighbors.

    ``tick`` is the mean sign of the price change from the preceding trades, and ``place`` is the
    price's position within the range of the surrounding trades; both lie in [-1, 1]. Neighbors are
    the market's adjacent deduplicated trades by time and ID, regardless of time gaps.
    """
    price = F.when(is_positive_finite("price"), F.col("price")).alias("price")
    known_side = side_from_label("side").alias("known_side")
    trades = dedup_trades(archive, "time_utc", known_side, price)
    num_tasks = estimate_num_tasks(archive.sparkSession, archive.count())
    numbered = number_rows(
        trades, ["symbol", "exchange_name"], ["time_utc", "trade_id"], num_tasks
    )
    lag_offsets = {f"over_earlier_{n}": n for n in range(1, NEIGHBOURS + 1)}
    neighbor_offsets = lag_offsets | {
        f"over_later_{n}": -n for n in range(1, NEIGHBOURS + 1)
    }

    def build_price_diffs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: zero_if_missing(F.col("price") - F.lag("price", offset).over(window))
            for name, offset in neighbor_offsets.items()
        }

    tick = (sum(map(F.signum, lag_offsets)) / NEIGHBOURS).alias("tick")
    above_low = F.greatest(*neighbor_offsets, F.lit(0.0))
    below_high = -F.least(*neighbor_offsets, F.lit(0.0))
    range_position = zero_if_missing(
        F.try_divide(above_low - below_high, above_low + below_high)
    ).alias("place")
    price_diffs = with_range_window(
        numbered,
        MARKET_KEY,
        F.col("row_no"),
        build_price_diffs,
        NEIGHBOURS,
        NEIGHBOURS,
        num_tasks,
    )
    return price_diffs.select(
        *MARKET_KEY, "trade_id", "time_utc", "known_side", tick, range_position
    )


def fit_side_model(examples: DataFrame, until: datetime, path: str) -> None:
    """Fit and save a classifier on the trades with a known side before ``until``."""
    label = (F.col("known_side") == BUY).cast("double")
    fit_classifier(
        examples.filter(_is_training_row(until)).withColumn("label", label),
        FEATURES,
        path,
    )


def infer_sides(examples: DataFrame, fitted_until: datetime, path: str) -> DataFrame:
    """Predict the side of every trade outside the training set, using the saved model."""
    side = F.when(predict_probability(FEATURES, path) > 0.5, BUY).otherwise(SELL)
    return examples.filter(~_is_training_row(fitted_until)).select(
        *MARKET_KEY, "trade_id", "known_side", side.alias("predicted_side")
    )


def _is_training_row(until: datetime) -> Column:
    return F.col("known_side").isNotNull() & (F.col("time_utc") < F.lit(until))
