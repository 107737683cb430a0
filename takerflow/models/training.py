"""Training, persistence and inference for the supervised models.

Missing feature values must be encoded as 0. Two all-zero examples, labeled 0 and 1, are added to
every training set as a weak prior, so empty or single-class data still produces a usable model.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerflow.workspace import materialize

# Keeps the fit well-defined when features are constant or collinear.
RIDGE_PENALTY = 1e-4
FEATURE_STEPS = 10


def fit_regression(examples: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a linear regression without an intercept to ``label`` and save it to a new directory."""
    weighted_examples = examples.select("label", *features, F.lit(1).alias("count"))
    regressor = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, fitIntercept=False, weightCol="count"
    )
    regressor.fit(_prepare_training_data(weighted_examples, features)).save(path)


def fit_classifier(examples: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a logistic regression to the 0/1 ``label`` column and save it to a new directory.

    Features must lie in [-1, 1]. They are quantized and identical examples are aggregated into
    weighted rows, so the input is scanned once and the cost per iteration does not grow with it.
    """
    weighted_examples = examples.groupBy(
        "label", *map(_quantize_feature, features)
    ).count()
    classifier = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=25, tol=1e-4, weightCol="count"
    )
    classifier.fit(_prepare_training_data(weighted_examples, features)).save(path)


def predict_regression(features: Sequence[str], path: str) -> Column:
    """Return a prediction column from the regression model saved at ``path``."""
    return _linear_predictor(LinearRegressionModel.load(path), map(F.col, features))


def predict_probability(features: Sequence[str], path: str) -> Column:
    """Return P(label = 1) from the classifier at ``path``, quantizing features as in training."""
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                LogisticRegressionModel.load(path), map(_quantize_feature, features)
            )
        )
    )


def _quantize_feature(feature: str) -> Column:
    return (F.rint(F.col(feature) * FEATURE_STEPS) / FEATURE_STEPS).alias(feature)


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[Column]
) -> Column:
    """Build the linear predictor as a column expression to avoid assembling feature vectors."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), F.lit(model.intercept))


def _prepare_training_data(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        *(F.lit(0.0).alias(name) for name in features),
        F.lit(1).alias("count"),
    )
    vector = array_to_vector(F.array(*features))
    return materialize(examples.unionByName(prior)).withColumn("features", vector)
