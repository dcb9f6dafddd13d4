"""Aggregate expressions for fitting effects and computing error metrics.

Spark's aggregates silently skip nulls. These also support a strict mode that returns null if any
input is null, so missing predictions cannot produce a misleadingly good score.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    """Count the rows in the group, including those with nulls."""
    return F.count(F.lit(1))


def mean(value: Column, strict: bool = False) -> Column:
    """Return the mean of the non-null values. If ``strict``, return null when any value is null."""
    return _null_if_any_null(value, F.avg(value)) if strict else F.avg(value)


def regularized_mean(residual: Column, lam: float) -> Column:
    """Return the strict mean with ``lam`` added to the count, shrinking small groups towards 0."""
    return _null_if_any_null(residual, F.sum(residual) / (row_count() + float(lam)))


def rmse(prediction: Column, strict: bool = False, label_col: str = "rating") -> Column:
    """Return the root mean squared error, or null if no row has a prediction."""
    error = prediction - F.col(label_col)
    return F.sqrt(mean(error * error, strict))


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column with one element per SQL expression.

    An array of aggregates evaluates a whole parameter grid in a single pass, avoiding the row
    explosion of a cross join with the grid.
    """
    return F.expr(f"array({', '.join(expressions)})")


def regularized_mean_sql(sum_expr: str, count_expr: str, lam: float) -> str:
    """Build the SQL for a regularized mean from its sum and count expressions."""
    return f"{sum_expr} / ({count_expr} + {sql_double(lam)})"


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal. A bare ``4.8`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def _null_if_any_null(value: Column, aggregate: Column) -> Column:
    return F.when(F.count(value) == row_count(), aggregate)
