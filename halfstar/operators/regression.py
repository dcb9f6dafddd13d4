"""Single-pass ridge regression on a few features and their pairwise products."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import sql_double
from halfstar.operators import kernels


def fit_quadratic(
    df: DataFrame, features: Sequence[Column], target: Column, penalty: float
) -> list[float]:
    """Fit the weights for :func:`predict_quadratic`. All weights are 0 if ``df`` is empty.

    Each task computes a partial Gram matrix whose size depends only on the number of features.
    Spark sums these matrices, and the driver solves the normal equations.
    """
    columns = [
        column.cast("double").alias(f"_{i}")
        for i, column in enumerate([*features, target])
    ]
    schema = "position long, total double"
    partial_sums = df.select(columns).mapInArrow(kernels.quadratic_gram, schema)
    n_terms = (len(features) + 1) * (len(features) + 2) // 2
    gram = np.zeros((n_terms + 1, n_terms + 1))
    for position, total in partial_sums.groupBy("position").sum("total").collect():
        gram.flat[position] = total
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(n_terms), gram[:-1, -1]
    ).tolist()


def predict_quadratic(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Evaluate the fitted polynomial on the named feature columns."""
    terms = zip(
        weights, combinations_with_replacement(["1", *features], 2), strict=True
    )
    return F.expr(
        " + ".join(f"{sql_double(weight)} * {a} * {b}" for weight, (a, b) in terms)
    )
