"""Linear and logistic regression fitted with MLlib and returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
)


def clip_feature(feature: Column, limit: float) -> Column:
    """Fill nulls with 0 and clip the feature to [-limit, limit], so that one outlier can't skew a fit."""
    return least(
        greatest(coalesce(feature.cast("double"), lit(0.0)), lit(-limit)), lit(limit)
    )


def _assemble_training_data(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    return train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )


def _weighted_sum(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(feature_cols, weights, strict=True)
    )
    return expr(" + ".join([f"{intercept!r}D", *terms]))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction of `label`, or 0 if `train_df` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        _assemble_training_data(train_df, feature_cols, label)
    )
    return _weighted_sum(feature_cols, model.coefficients, model.intercept)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that `label` is true.

    Fitting requires both classes. Otherwise, fall back to Laplace's rule of succession (0.5 for empty input).
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=10 / row_count, tol=1e-4).fit(
        _assemble_training_data(train_df, feature_cols, label)
    )
    return 1 / (
        1 + exp(-_weighted_sum(feature_cols, model.coefficients, model.intercept))
    )
