"""Ridge regression on any number of labels, with the weights stored in a DataFrame.

The normal equations are solved by preconditioned conjugate gradients, using joins and
aggregations. The preconditioner is exact for the block of most frequent labels and diagonal for
the rest, so a small vocabulary converges in one iteration and free text in a few dozen. Only that
block, whose size is bounded, is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import sql_array, sql_double
from halfstar.operators.joins import lookup
from halfstar.operators.progress import ConvergenceMonitor
from halfstar.sources.scratch import IterationCheckpoint, materialize

MAX_BLOCK_LABELS = 1024
TOLERANCE = 1e-9


def fit_label_weights(
    examples: DataFrame, lam: float, block_labels: int = MAX_BLOCK_LABELS
) -> DataFrame:
    """Fit one weight per label and return ``(label, n, weight)``.

    Each example has an array of distinct ``labels``, a count ``n`` and a ``target``. The weights
    minimise ``sum(n * (target - sum of its labels' weights)**2) + lam * sum(weight**2)`` to
    within :data:`TOLERANCE`. ``block_labels`` affects only performance.
    """
    if lam <= 0:
        raise ValueError(f"lam must be positive, not {lam}")
    n, residual, direction, matvec = map(F.col, ("n", "rest", "direction", "change"))
    example_labels = materialize(
        examples.withColumn("example", F.monotonically_increasing_id()).select(
            "example", n, "target", F.explode("labels").alias("label")
        )
    )
    state = example_labels.groupBy("label").agg(
        F.sum(n).alias("n"), F.expr("sum(n * target) AS rest")
    )
    top_labels = state.orderBy(n.desc(), "label").limit(block_labels)
    block_indices = top_labels.agg(
        F.posexplode(F.sort_array(F.collect_list("label"))).alias("axis", "label")
    )
    checkpoint = IterationCheckpoint(examples.sparkSession)
    initial_state = state.join(block_indices, "label", "left").selectExpr(
        "*", "0D AS weight", "0D AS direction"
    )
    state = checkpoint.store(initial_state)
    inverse = _block_inverse(example_labels, state, lam)

    monitor = ConvergenceMonitor("the ridge regression")
    previous_rho = float("inf")
    while True:
        preconditioned = F.coalesce(
            _block_solution(state, inverse), residual / (n + lam)
        )
        rho, residual_norm = state.agg(
            F.sum(residual * preconditioned), F.sqrt(F.sum(residual * residual))
        ).first()
        if not residual_norm or residual_norm / lam <= TOLERANCE:
            return state.select("label", n, "weight")
        monitor.record(residual_norm)
        state = state.withColumn(
            "direction", preconditioned + rho / previous_rho * direction
        )
        with_matvec = state.join(_gram_times_direction(example_labels, state), "label")
        state = checkpoint.store(
            with_matvec.withColumn("change", matvec + lam * direction)
        )
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "weight": F.col("weight") + step_size * direction,
            "rest": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("change")
        previous_rho = rho


def _gram_times_direction(example_labels: DataFrame, state: DataFrame) -> DataFrame:
    fitted = (
        lookup(example_labels, state.select("label", "direction"), "label")
        .groupBy("example")
        .agg(F.sum("direction").alias("fitted"))
    )
    return (
        lookup(example_labels, fitted, "example")
        .groupBy("label")
        .agg(F.expr("sum(n * fitted) change"))
    )


def _block_inverse(
    example_labels: DataFrame, state: DataFrame, lam: float
) -> np.ndarray:
    gram_entries = (
        lookup(
            example_labels,
            state.dropna(subset="axis").select("label", "axis"),
            "label",
            "inner",
        )
        .groupBy("example", "n")
        .agg(F.collect_list("axis").alias("axes"))
        .withColumn("row", F.explode("axes"))
        .withColumn("column", F.explode("axes"))
        .groupBy("row", "column")
        .sum("n")
        .toArrow()
    )
    row_indices, column_indices, totals = (
        column.to_numpy() for column in gram_entries.columns
    )
    gram = lam * np.eye(row_indices.max(initial=0) + 1)
    gram[row_indices, column_indices] += totals
    return np.linalg.inv(gram)


def _block_solution(state: DataFrame, inverse: np.ndarray) -> Column:
    residual = np.zeros(len(inverse))
    for index, value in state.dropna(subset="axis").select("axis", "rest").collect():
        residual[index] = value
    return F.when(
        F.isnotnull("axis"),
        sql_array(map(sql_double, inverse @ residual))[F.col("axis")],
    )
