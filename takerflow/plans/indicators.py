"""Indicators and baselines computed from the latest version of each stored bar."""

from pyspark.sql import DataFrame, SparkSession

from takerflow.analytics import baselines, cross_exchange, indicators
from takerflow.operators.versions import get_current_bars
from takerflow.sources.bar_store import read_stored_bars


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample taker volumes to five-minute, hourly and daily bars."""
    return indicators.resample_bars(_read_current_bars(spark, data_dir))


def rolling_taker_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taker buy/sell ratio per minute and over a trailing one-hour window."""
    return indicators.compute_rolling_ratio(_read_current_bars(spark, data_dir))


def cumulative_volume_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net taker flow, over the full history and since midnight."""
    return indicators.compute_cumulative_delta(_read_current_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes whose volume exceeds five times the mean of the preceding hour."""
    return indicators.detect_volume_spikes(_read_current_bars(spark, data_dir))


def buy_sell_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more minutes dominated by the same taker side."""
    return indicators.find_streaks(_read_current_bars(spark, data_dir))


def smoothed_taker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar exponential moving averages of buy and sell volume."""
    return indicators.compute_volume_ema(_read_current_bars(spark, data_dir))


def exchanges_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot volumes by exchange into one row per symbol and minute."""
    return cross_exchange.pivot_by_exchange(_read_current_bars(spark, data_dir))


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate taker flow across exchanges at short lags to show which exchange leads."""
    return cross_exchange.compute_lead_lag_correlation(
        _read_current_bars(spark, data_dir)
    )


def intraday_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hour-of-day volume seasonality across markets of differing size and coverage."""
    return baselines.fit_seasonal_factors(_read_current_bars(spark, data_dir))


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's baseline minute volume for alerting, with outliers sigma-clipped."""
    return baselines.compute_sigma_clipped_baseline(_read_current_bars(spark, data_dir))


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_bars(read_stored_bars(spark, data_dir))
