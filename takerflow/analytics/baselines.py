"""Volume baselines: typical per-minute volume for each market, and intraday seasonality.

Input ``bars`` must have one row per market and minute and no null volumes (see ``get_current_bars``).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.operators.joins import lookup_join
from takerflow.schemas import BUY_VOLUME, MARKET_KEY, SELL_VOLUME
from takerflow.sources.tables import union_all
from takerflow.workspace import materialize

BINS_PER_DOUBLING = 1024
CLIPS_PER_SCAN = 64
# Prevents floating-point error from clipping a volume that lies exactly on a bound.
TIE_TOLERANCE = 1e-12
HOURS = range(24)


def compute_sigma_clipped_baseline(
    bars: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each market's volume mean and standard deviation, sigma-clipped to convergence.

    Clipping retains an interval of volumes. To avoid one scan per iteration, volumes are aggregated
    into narrow logarithmic bins and clipping runs on the bin summaries. This is exact as long as
    the bounds fall between bins. A market whose bound splits a bin is filtered to its current
    bounds and rescanned.
    """
    volume = (F.col(BUY_VOLUME) + F.col(SELL_VOLUME)).alias("volume")
    volumes = materialize(bars.select(*MARKET_KEY, volume))
    remaining = volumes.withColumn("clips", F.lit(0))
    converged_dfs = []
    while True:
        clip_states = materialize(_clip_bins(_bin_volumes(remaining), num_stddevs))
        converged_dfs.append(clip_states.filter("settled"))
        unconverged = clip_states.filter("NOT settled").select(
            *MARKET_KEY, "low", "high", "clips"
        )
        if unconverged.isEmpty():
            break
        remaining = materialize(
            lookup_join(remaining.drop("clips"), unconverged, MARKET_KEY)
            .filter("volume BETWEEN low AND high")
            .drop("low", "high")
        )
    bar_counts = volumes.groupBy(*MARKET_KEY).agg(F.count("*").alias("bar_count"))
    return bar_counts.join(union_all(converged_dfs), list(MARKET_KEY)).select(
        *MARKET_KEY,
        "bar_count",
        F.col("kept.count").alias("kept_bars"),
        F.col("clips").alias("rounds"),
        F.col("kept.mean").alias("mean_volume"),
        _stddev(F.col("kept")).alias("stddev_volume"),
    )


def fit_seasonal_factors(bars: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit hour-of-day seasonal factors, modeling volume as market level times hourly factor.

    Levels and factors are fitted alternately. Substituting the levels into the factor update makes
    each iteration a linear map of the 24 factors, so a single scan builds the 24x24 matrix and the
    iterations never rescan the bars.
    """
    volume = F.greatest(F.col(BUY_VOLUME) + F.col(SELL_VOLUME), F.lit(0.0))
    hourly_totals = bars.groupBy(*MARKET_KEY, F.hour("minute_kst").alias("hour")).agg(
        F.sum(volume).alias("volume"), F.count("*").alias("bars")
    )
    market_totals = hourly_totals.groupBy(*MARKET_KEY).agg(
        F.sum("volume").alias("market_volume"),
        F.collect_list(F.struct("hour", "volume", "bars")).alias("cells"),
        F.map_from_entries(F.collect_list(F.struct("hour", "bars"))).alias("bars_at"),
    )
    volume_share = F.col("volume") / F.col("market_volume")
    bars_by_hour = (F.coalesce(F.col("bars_at")[hour], F.lit(0)) for hour in HOURS)
    weights = (F.sum(volume_share * count) / F.sum("bars") for count in bars_by_hour)
    matrix = (
        market_totals.filter(F.col("market_volume") > 0)
        .select("market_volume", "bars_at", F.inline("cells"))
        .groupBy("hour")
        .agg(F.sum("bars").alias("bar_count"), F.array(*weights).alias("weights"))
        .agg(
            F.collect_list(F.struct("hour", "bar_count")).alias("hours"),
            F.map_from_entries(F.collect_list(F.struct("hour", "weights"))).alias(
                "rows"
            ),
        )
    )

    def update_factors(factors: Column, _: Column) -> Column:
        return F.transform(
            factors, lambda _, hour: _dot(F.try_element_at("rows", hour), factors)
        )

    steps = F.array_repeat(F.lit(0), iterations)
    initial_factors = F.array_repeat(F.lit(1.0), len(HOURS))
    fitted = matrix.select(
        "hours", F.aggregate(steps, initial_factors, update_factors).alias("factors")
    )
    return fitted.select("factors", F.inline("hours")).select(
        F.col("hour").alias("hour_of_day"),
        F.get("factors", "hour").alias("factor"),
        "bar_count",
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.coalesce(
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0)
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _summary_stats(
    count: Column, mean: Column, squares: Column, least: Column, most: Column
) -> Column:
    """Build a summary statistics struct. ``squares`` is the sum of squared deviations from the mean."""
    return _struct(count=count, mean=mean, squares=squares, least=least, most=most)


def _empty_summary() -> Column:
    return _summary_stats(
        F.lit(0).cast("bigint"), *map(F.lit, (0.0, 0.0, math.inf, -math.inf))
    )


def _merge_summaries(a: Column, b: Column) -> Column:
    count = a["count"] + b["count"]
    delta = b["mean"] - a["mean"]
    weight = b["count"] / count
    return _summary_stats(
        count,
        a["mean"] + delta * weight,
        a["squares"] + b["squares"] + delta * delta * a["count"] * weight,
        F.least(a["least"], b["least"]),
        F.greatest(a["most"], b["most"]),
    )


def _stddev(summary: Column) -> Column:
    return F.sqrt(summary["squares"] / summary["count"])


def _bin_volumes(volumes: DataFrame) -> DataFrame:
    """Bin volumes on a log scale and return one row per market with per-bin summary statistics."""
    volume = F.col("volume")
    exponent = F.floor(F.log2(F.abs(volume)) * BINS_PER_DOUBLING) / BINS_PER_DOUBLING
    bin_edge = F.coalesce(F.signum(volume) * F.pow(F.lit(2.0), exponent), F.lit(0.0))
    count = F.count("*")
    min_volume = F.min(volume)
    max_volume = F.max(volume)
    # Avoid rounding error in the mean when all volumes in a bin are equal.
    mean = F.when(min_volume == max_volume, min_volume).otherwise(F.avg(volume))
    # Compute the variance on the small offsets from the bin edge for numerical stability.
    summary = _summary_stats(
        count, mean, F.var_pop(volume - F.col("edge")) * count, min_volume, max_volume
    )
    bins = volumes.withColumn("edge", bin_edge).groupBy(*MARKET_KEY, "clips", "edge")
    bins = bins.agg(summary.alias("bin"))
    return bins.groupBy(*MARKET_KEY, "clips").agg(F.collect_list("bin").alias("bins"))


def _clip_bins(market_bins: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip each market up to ``CLIPS_PER_SCAN`` times, until it converges or a bound splits a bin."""

    def get_overlapping_bins(low: Column, high: Column) -> Column:
        return F.filter("bins", lambda b: (b["most"] >= low) & (b["least"] <= high))

    def update_bounds(state: Column, stats: Column) -> Column:
        margin = num_stddevs * (1 + TIE_TOLERANCE) * _stddev(stats)
        low = F.greatest(
            state["low"], F.nanvl(stats["mean"] - margin, F.lit(-math.inf))
        )
        high = F.least(state["high"], stats["mean"] + margin)
        has_outliers = _exceeds_bounds(stats, low, high)
        clips = state["clips"] + has_outliers.cast("int")
        splits_bin = _exceeds_bounds(stats, state["low"], state["high"])
        updated = _struct(
            kept=stats,
            low=low,
            high=high,
            clips=clips,
            settled=~has_outliers,
            cut=splits_bin,
        )
        return F.when(splits_bin, state.withField("cut", splits_bin)).otherwise(updated)

    def run_iteration(state: Column, _: Column) -> Column:
        bins = get_overlapping_bins(state["low"], state["high"])
        updated = F.aggregate(
            bins, _empty_summary(), _merge_summaries, lambda s: update_bounds(state, s)
        )
        return F.when(state["settled"] | state["cut"], state).otherwise(updated)

    initial_state = _struct(
        kept=_empty_summary(),
        low=F.lit(-math.inf),
        high=F.lit(math.inf),
        clips=F.col("clips"),
        settled=F.lit(False),
        cut=F.lit(False),
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), CLIPS_PER_SCAN), initial_state, run_iteration
    )
    return market_bins.select(*MARKET_KEY, final_state.alias("end")).select(
        *MARKET_KEY, "end.*"
    )


def _exceeds_bounds(summary: Column, low: Column, high: Column) -> Column:
    return (summary["least"] < low) | (summary["most"] > high)
