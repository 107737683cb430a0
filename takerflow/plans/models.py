"""Model training and scoring. Each fitted model is saved to a new directory under ``models``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from takerflow.functions.clock import KST
from takerflow.models import anomalies, next_minute, regimes, sides
from takerflow.operators.versions import get_current_bars
from takerflow.sources.bar_store import read_stored_bars
from takerflow.sources.committed import overwrite_table
from takerflow.sources.trade_store import read_trades
from takerflow.workspace import materialize, new_run_name, resolve_output_folder

DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=KST)


def forecast_next_minute_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a next-minute volume model on bars before the cutoff and score the rest."""
    path = _new_model_path(spark, output_dir, "next_minute_volume")
    bars = _read_current_bars(spark, data_dir)
    next_minute.fit_volume_model(bars, cutoff, path)
    return next_minute.forecast_volume(bars, cutoff, path)


def predict_flow_direction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on bars before the cutoff to predict the probability of net buying; score the rest."""
    path = _new_model_path(spark, output_dir, "flow_direction")
    bars = _read_current_bars(spark, data_dir)
    next_minute.fit_direction_model(bars, cutoff, path)
    return next_minute.predict_direction(bars, cutoff, path)


def infer_missing_sides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on labeled trades before the cutoff to infer taker side from prices; score the rest."""
    path = _new_model_path(spark, output_dir, "taker_side")
    examples = materialize(sides.build_side_examples(read_trades(spark, data_dir)))
    sides.fit_side_model(examples, cutoff, path)
    return sides.infer_sides(examples, cutoff, path)


def cluster_market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster market hours into four regimes by trading activity and taker imbalance."""
    return regimes.with_regimes(
        regimes.build_hourly_features(_read_current_bars(spark, data_dir))
    )


def score_bar_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save per-market baselines, then score every bar for likely feed errors."""
    signals = materialize(
        anomalies.compute_bar_signals(read_stored_bars(spark, data_dir))
    )
    path = _new_model_path(spark, output_dir, "market_norms")
    return anomalies.score_bars(
        signals, overwrite_table(anomalies.fit_baselines(signals), path)
    )


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_bars(read_stored_bars(spark, data_dir))


def _new_model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/models/{name}/{new_run_name()}"
