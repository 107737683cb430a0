"""Tests for model accuracy on held-out data, data leakage and edge cases."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from takerflow.models import next_minute, sides
from takerflow.operators import ordering
from takerflow.operators.versions import get_current_bars
from takerflow.plans import models
from takerflow.schemas import BAR_KEY, BUY_VOLUME, MARKET_KEY
from takerflow.sources.bar_store import read_stored_bars
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    collect_row_counts,
    make_bar,
    group_by_exchange_table,
    create_input_df,
    utc_time,
    collect_rows,
    make_trade,
    kst_time,
    write_tables,
)

NEXT_MINUTE_MODELS = {
    "predicted_volume": (next_minute.fit_volume_model, next_minute.forecast_volume),
    "buy_probability": (next_minute.fit_direction_model, next_minute.predict_direction),
}


def generate_drifting_bars(rng):
    """Yield bars with drifting volume and buy/sell bias, plus gaps, nulls and stale versions."""
    for symbol, log_scale in (("SMALL", 3), ("LARGE", 12)):
        level = bias = 0
        for minute in range(-1500, 1500):
            level, bias = 0.99 * level + rng.gauss(0, 0.1), 0.9 * bias + rng.gauss(
                0, 0.2
            )
            buy, sell = (
                rng.lognormvariate(log_scale + level + sign * bias, 1)
                for sign in (1, -1)
            )
            if rng.random() < 0.95:
                yield make_bar(
                    minute, buy, sell if minute % 50 else None, symbol=symbol
                )
                yield make_bar(minute, math.nan, 0, loaded=-1, symbol=symbol)


def generate_bid_ask_trades(rng):
    """Yield buys at the ask and sells at the bid of a random walk, with some values missing."""
    mid_price = 1000
    for n in range(-2000, 2000):
        mid_price = mid_price + rng.gauss(0, 0.3)
        side = rng.choice(("Buy", "Sell"))
        price = mid_price + (0.5 if side == "Buy" else -0.5) if n % 40 else math.nan
        yield make_trade(
            n, utc_time(seconds=n), side if n % 30 else None, 1, price=price
        )


@pytest.fixture(scope="module", params=["built", "sample"])
def learnable_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("large_sample_dir")
    rng = Random(9)
    bars = list(generate_drifting_bars(rng))
    trades = list(generate_bid_ask_trades(rng))
    return write_tables(
        tmp_path_factory.mktemp("learnable"),
        trades=trades,
        **group_by_exchange_table(bars),
    )


def test_volume_forecast_beats_naive_baseline(spark, learnable_dir):
    scored_df = models.forecast_next_minute_volume(spark, learnable_dir)

    def rmsle(column):
        return F.sqrt(F.avg((F.log1p(column) - F.log1p("actual_volume")) ** 2))

    model_error, baseline_error = scored_df.agg(
        rmsle("predicted_volume"), rmsle("previous_volume")
    ).first()
    assert model_error <= 0.9 * baseline_error


def test_direction_model_meets_auc_and_brier_score_thresholds(spark, learnable_dir):
    scored_df = models.predict_flow_direction(spark, learnable_dir)
    scored_df = scored_df.withColumn("label", F.col("buy_led").cast("double"))
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="buy_probability").evaluate(
            scored_df
        )
        >= 0.6
    )
    assert (
        scored_df.agg(F.avg((F.col("label") - F.col("buy_probability")) ** 2)).first()[
            0
        ]
        < 0.245
    )


def test_side_inference_meets_holdout_accuracy_threshold(spark, learnable_dir):
    is_correct = (F.col("known_side") == F.col("predicted_side")).cast("int")
    assert (
        models.infer_missing_sides(spark, learnable_dir)
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.75
    )


@pytest.mark.parametrize("prediction", NEXT_MINUTE_MODELS)
def test_every_bar_with_a_predecessor_is_scored_without_lookahead(
    spark, awkward_dir, tmp_path, prediction
):
    fit, predict = NEXT_MINUTE_MODELS[prediction]
    bars_df = get_current_bars(read_stored_bars(spark, awkward_dir))
    model_path = str(tmp_path / "model")
    fit(bars_df, utc_time(), model_path)
    scored_rows = collect_rows(
        predict(bars_df, utc_time(), model_path), *BAR_KEY, prediction
    )
    scores = {row[:-1]: row[-1] for row in scored_rows}

    keys = set(collect_rows(bars_df, *BAR_KEY))
    next_minute_keys = {
        (*market, minute + (kst_time(1) - kst_time(0))) for *market, minute in keys
    }
    assert set(scores) == {
        key for key in keys & next_minute_keys if key[-1] >= kst_time()
    }
    assert all(0 <= value < math.inf for value in scores.values())

    is_future = F.expr(f"minute_kst >= TIMESTAMP_NTZ '{kst_time(30)}'")
    perturbed_df = bars_df.withColumn(
        BUY_VOLUME, F.when(is_future, 999.0).otherwise(F.col(BUY_VOLUME))
    )
    for *key, value in collect_rows(
        predict(perturbed_df, utc_time(), model_path), *BAR_KEY, prediction
    ):
        assert key[-1] > kst_time(30) or value == scores[tuple(key)]


def test_missing_and_held_out_sides_are_inferred_without_label_leakage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "NUMBERS_PER_BLOCK", 100)
    trades = generate_edge_case_tables()["trades"]
    masked_trades = [
        row | {"side": None} if row["time_utc"] >= utc_time() else row for row in trades
    ]
    predictions, masked_predictions = (
        collect_row_counts(
            models.infer_missing_sides(
                spark, write_tables(tmp_path / name, trades=rows)
            ),
            *(*MARKET_KEY, "trade_id", "predicted_side"),
        )
        for name, rows in (("seen", trades), ("blind", masked_trades))
    )
    assert predictions == masked_predictions
    assert {row[-1] for row in predictions} <= {"Buy", "Sell"}
    assert sorted(row[:-1] for row in predictions.elements()) == sorted(
        {
            (row["exchange_name"], row["symbol"], row["trade_id"])
            for row in masked_trades
            if row["side"] not in ("Buy", "Sell")
        }
    )


def test_regimes_form_compact_clusters(spark, sample_dir):
    hours_pdf = models.cluster_market_hours(spark, sample_dir).toPandas()
    features = np.column_stack([hours_pdf.buy_share, np.log(hours_pdf.activity)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(hours_pdf.regime) == {0, 1, 2, 3}
    centroids = np.array(
        [features[hours_pdf.regime == regime].mean(axis=0) for regime in range(4)]
    )
    nearest_cluster = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster == hours_pdf.regime).mean() >= 0.95
    assert ((features - centroids[hours_pdf.regime]) ** 2).sum() <= (
        features**2
    ).sum() / 2


def test_clustering_excludes_hours_with_too_few_bars_or_no_volume(spark, tmp_path):
    valid_minutes = range(10)
    sparse_minutes = range(60, 69)
    no_volume_minutes = range(120, 139)
    rows = [
        *(make_bar(n, 3, 1) for n in (*valid_minutes, *sparse_minutes)),
        *(make_bar(n, None, math.nan) for n in no_volume_minutes),
    ]
    hours_df = models.cluster_market_hours(
        spark, write_tables(tmp_path, **group_by_exchange_table(rows))
    )
    assert collect_rows(hours_df) == [("bybit", "BTCUSD", kst_time(), 0.75, 2, 0)]


def test_injected_feed_faults_get_highest_anomaly_scores(spark, tmp_path):
    rng = Random(8)
    activity = [rng.lognormvariate(3, 1) for _ in range(300)]
    volumes_by_key = {
        (name, minute): [scale * level * rng.uniform(0.8, 1.2) for _ in range(2)]
        for name, scale in (("binance", 1), ("bitmex", 500), ("bybit", 90))
        for minute, level in enumerate(activity)
    }
    volumes_by_key["bybit", 10] = [None, 5.0]
    volumes_by_key["bybit", 20] = [sum(volumes_by_key["bybit", 20]), 0.0]
    volumes_by_key["bitmex", 30] = [0.0, 0.0]
    bars = [
        make_bar(minute, *volumes, exchange_name=name)
        for (name, minute), volumes in volumes_by_key.items()
    ]
    scores_df = models.score_bar_anomalies(
        spark, write_tables(tmp_path, **group_by_exchange_table(bars))
    )
    ranked = collect_rows(
        scores_df.orderBy(F.desc("score")),
        "exchange_name",
        "minute_kst",
        "likely_fault",
    )
    assert len(ranked) == len(bars)
    assert set(ranked[:3]) == {
        ("bybit", kst_time(10), "unreadable"),
        ("bybit", kst_time(20), "imbalance"),
        ("bitmex", kst_time(30), "disagreement"),
    }
    assert sum(fault is not None for *_, fault in ranked) < len(bars) / 100


@pytest.mark.parametrize(
    "plan",
    [
        models.forecast_next_minute_volume,
        models.predict_flow_direction,
        models.infer_missing_sides,
        models.cluster_market_hours,
        models.score_bar_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize("id_step", [1, 10**6])
def test_side_features_ignore_duplicates_and_hour_and_block_boundaries(spark, id_step):
    prices = [float(price) for price in Random(2).choices(range(95, 105), k=3000)]
    trades = [
        make_trade(n * id_step, utc_time(0, 3 * n), None, 1, price=p)
        for n, p in enumerate(prices)
    ]
    examples_df = sides.build_side_examples(
        create_input_df(spark, "trades", trades + trades[:1] * 100_001)
    )
    price_diffs = (
        price - np.array(prices[max(n - 4, 0) : n]) for n, price in enumerate(prices)
    )
    expected_ticks = [np.sign(diffs).sum() / 4 for diffs in price_diffs]
    assert [
        tick for _, tick in sorted(collect_rows(examples_df, "trade_id", "tick"))
    ] == expected_ticks
    assert collect_row_counts(examples_df) == collect_row_counts(
        sides.build_side_examples(create_input_df(spark, "trades", trades))
    )
