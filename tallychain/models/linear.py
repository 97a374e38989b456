"""Least-squares regression that returns the fitted model as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

logger = logging.getLogger(__name__)

# Minimal L2 regularisation to keep the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-4


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    intercept: bool = True,
) -> Column:
    """Fit a linear regression of ``target`` on ``features`` and return the prediction expression.

    The normal equations are aggregated in one distributed pass. If the target is empty or constant,
    no model is fitted: a warning is logged and the prediction is the constant, or 0 if empty.
    """
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"), target.alias("label")
    )
    min_label, max_label = examples.select(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        logger.warning("no model was fitted: the target is empty or constant")
        return lit(float(min_label or 0))
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, fitIntercept=intercept
    ).fit(examples)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), lit(model.intercept))
