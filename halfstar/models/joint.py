"""Fit item and user effects jointly by minimizing the regularized squared error."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count, regularized_mean
from halfstar.models.additive import DEFAULT_LAMBDA, ItemTotals
from halfstar.operators import kernels
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.joins import lookup, union_with_label
from halfstar.operators.progress import ConvergenceMonitor
from halfstar.sources.scratch import IterationCheckpoint, materialize


@dataclass(frozen=True)
class JointFit:
    """The result of a joint fit.

    ``effects`` has columns ``(kind, id, n, b)``. Refitting any one ``b`` would change it by at
    most ``gap``.
    """

    effects: DataFrame
    converged: bool
    iterations: int
    gap: float


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 9e-4,
    max_iterations: int | None = None,
) -> JointFit:
    """Iterate until refitting would change no effect by more than ``tolerance``.

    The optimal user effects are determined by the item effects, which leaves a linear system in
    the items alone. It is solved by conjugate gradients. An iteration costs as much as one round of
    alternating least squares, which converges slowly when user and item effects are confounded.

    Raises if the fit stalls. The result can be unconverged only if ``max_iterations`` is set.
    """
    totals = ItemTotals.of(ratings)
    deviations = ratings.select(
        "user_id", "item_id", totals.deviation().alias("deviation")
    )
    with UserBlocks(deviations, totals.n_ratings).kept() as blocks:
        return _run_coordinate_descent(
            blocks, totals, float(lam), tolerance, max_iterations
        )


def _run_coordinate_descent(
    blocks: UserBlocks,
    totals: ItemTotals,
    lam: float,
    tolerance: float,
    max_iterations: int | None,
) -> JointFit:
    """Run the conjugate gradient iterations.

    Ratings and user effects stay in their blocks; only per-item values are exchanged.
    """
    spark = blocks.rows.sparkSession
    user_checkpoint = IterationCheckpoint(spark)
    item_checkpoint = IterationCheckpoint(spark)

    def refit(
        items: DataFrame, column: str, scale: float, back_to_items: bool
    ) -> DataFrame:
        """Apply :func:`~halfstar.operators.kernels.refit_users` to a column of item effects."""
        effects = items.select("item_id", F.col(column).alias("effect"))
        target = scale * F.col("deviation")

        def compute_user_effects(df: DataFrame) -> DataFrame:
            effect = regularized_mean(target - F.col("effect"), lam).alias("b")
            by_user = lookup(df, effects, "item_id").groupBy("user_id")
            return by_user.agg(row_count().alias("n"), effect)

        def compute_item_totals(df: DataFrame) -> DataFrame:
            users = user_checkpoint.store(compute_user_effects(df).drop("n"))
            total = F.sum(target - F.col("b")).alias("total")
            return lookup(df, users, "user_id").groupBy("item_id").agg(total)

        kernel = partial(
            kernels.refit_users, scale=scale, lam=lam, back_to_items=back_to_items
        )
        if back_to_items:
            return blocks.reduce(
                [effects], kernel, compute_item_totals, "item_id long, total double"
            )
        return blocks.reduce(
            [effects], kernel, compute_user_effects, "user_id long, n long, b double"
        )

    def with_change(items: DataFrame, column: str, scale: float) -> DataFrame:
        """Add the ``change`` in a column of item effects from refitting users and then items."""
        partial_sums = refit(items, column, scale, back_to_items=True)
        residual_sums = partial_sums.groupBy("item_id").agg(
            F.sum("total").alias("total")
        )
        new_effect = F.col("total") / (F.col("n") + lam)
        updated = items.join(residual_sums, "item_id").withColumn(
            "change", new_effect - F.col(column)
        )
        return item_checkpoint.store(updated.drop("total"))

    initial = totals.effects(lam).selectExpr(
        "item_id", "item_n AS n", "b_i AS b", "0D AS direction"
    )
    items = with_change(initial, "b", scale=1.0).withColumnRenamed("change", "gap")
    b, gap, direction, change = map(F.col, ("b", "gap", "direction", "change"))
    weight = F.col("n") + lam
    prev_sq_norm = float("inf")
    monitor = ConvergenceMonitor("the joint fit")
    for iteration in count():
        metrics = items.agg(F.max(F.abs(gap)), F.sum(weight * gap * gap)).first()
        max_gap, sq_norm = (metric or 0.0 for metric in metrics)
        if max_gap <= tolerance or iteration == max_iterations:
            break
        monitor.record(max_gap)
        items = items.withColumn("direction", gap + sq_norm / prev_sq_norm * direction)
        items = with_change(items, "direction", scale=0.0)
        step = -sq_norm / items.agg(F.sum(weight * direction * change)).first()[0]
        items = items.withColumns(
            {"b": b + step * direction, "gap": gap + step * change}
        )
        prev_sq_norm = sq_norm

    users = materialize(refit(items, "b", scale=1.0, back_to_items=False))
    tables = {"item": items.select("item_id", "n", "b"), "user": users}
    effects = union_with_label(
        "kind", **{kind: df.toDF("id", "n", "b") for kind, df in tables.items()}
    )
    return JointFit(
        effects.select("kind", "id", "n", "b"), max_gap <= tolerance, iteration, max_gap
    )
