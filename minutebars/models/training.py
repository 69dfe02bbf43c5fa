"""Helpers for training a model on an earlier period and scoring a later one."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

# Models train on data available before this date and score data on or after it.
CUTOFF = "20150801"

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def _fit_linear_expression(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model and return it as a column expression, so scoring needs no ML vectors."""
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    examples = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    model = estimator.fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (weight * feature for weight, feature in zip(weights, features))
    return sum(terms, lit(model.intercept))


def fit_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or ``fallback`` with no training data."""
    if train_df.isEmpty():
        return fallback
    # Unlike the iterative solver, the normal equation solver needs only one pass over the data.
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return _fit_linear_expression(estimator, train_df, features, label)


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the logistic probability that ``label`` is true, or 0.5 with no training data."""
    if train_df.isEmpty():
        return lit(0.5)
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-5)
    return 1 / (1 + exp(-_fit_linear_expression(estimator, train_df, features, label)))
