"""Test whether the best candidate in a grid or ranking is significantly better than the rest.

A **gap** is a candidate's mean squared error minus the best candidate's, on the rows that both
predict. A user's errors are correlated, so the standard error is clustered by user. See
Cameron and Miller, "A Practitioner's Guide to Cluster-Robust Inference" (2015).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import mean, row_count
from halfstar.models import additive, ladder, tuning
from halfstar.models.additive import FINAL_CONTEXT, TENURE, AdditiveModel
from halfstar.models.ladder import MAIN_RUNGS, REGULARIZED, Method
from halfstar.operators.grids import complete_grid, aggregate_to_rows
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

# z-score for a two-sided 95% confidence interval.
CRITICAL_VALUE = 1.96


def paired_loss_differences(
    df: DataFrame, losses: Sequence[Column], best: int
) -> DataFrame:
    """Return ``(slot, n_paired, gap, std_error)`` for each loss relative to ``losses[best]``.

    All losses are aggregated in a single pass, pre-aggregated per user. The gap is null if no row
    has both losses, and its standard error is null if fewer than two users have such rows.
    """
    gaps = [loss - losses[best] for loss in losses]
    sums = F.array(
        *(F.struct(F.count(gap).alias("n"), F.sum(gap).alias("total")) for gap in gaps)
    )
    user_sums = df.groupBy("user_id").agg(F.posexplode(sums).alias("slot", "sums"))

    n = F.col("sums.n").cast("double")
    total = F.col("sums.total")
    gap = F.sum(total) / F.sum(n)
    sum_squares = (
        F.sum(total * total) - 2 * gap * F.sum(total * n) + gap * gap * F.sum(n * n)
    )
    variance = F.abs(sum_squares) * F.try_divide(row_count(), row_count() - 1)
    stats = (
        user_sums.filter(n > 0)
        .groupBy("slot")
        .agg(
            F.sum("sums.n").alias("n_paired"),
            gap.alias("gap"),
            (F.sqrt(variance) / F.sum(n)).alias("std_error"),
        )
    )
    return complete_grid(
        stats, [{"slot": slot} for slot in range(len(losses))], ["n_paired"]
    )


def lambda_gaps(
    train: DataFrame, evaluation: DataFrame, grid: Sequence[float]
) -> DataFrame:
    """Return ``(lam, rmse, n_paired, gap, std_error, is_best, is_close, is_safest)`` per lambda.

    Scores the same prediction as :func:`~halfstar.models.tuning.tuning_curves`. ``is_close`` marks
    the best lambda and those within one standard error of it. ``is_safest`` marks the largest of
    these (the one-standard-error rule).
    """
    path, eval_df = tuning.attach_grid(train, evaluation, grid, [TENURE])
    lams = path.item_lams
    losses = [
        F.expr(f"pow({path.residual(lam, lam)} - b_d[{slot}], 2)")
        for slot, lam in enumerate(lams)
    ]
    curve = eval_df.agg(
        F.posexplode(F.array(*map(F.avg, losses))).alias("slot", "loss")
    )
    curve = materialize(
        tuning.mark_best(curve.withColumn("rmse", F.sqrt("loss")), ["slot"])
    )

    is_close = F.col("is_best") | (F.col("gap") <= F.col("std_error")).eqNullSafe(True)
    max_slot = F.max("slot").over(Window.partitionBy("is_close"))
    return (
        _with_loss_differences(curve, eval_df, losses, F.col("is_best"))
        .withColumn("is_close", is_close)
        .select(
            F.lit(list(map(float, lams)))[F.col("slot")].alias("lam"),
            *("rmse", "n_paired", "gap", "std_error", "is_best", "is_close"),
            (F.col("is_close") & (F.col("slot") == max_slot)).alias("is_safest"),
        )
    )


def method_gaps(train: DataFrame, test: DataFrame, lam: float) -> DataFrame:
    """Return ``(method, rank, rmse, n_paired, gap, std_error, is_worse)`` for the six main methods.

    Ranks match :func:`~halfstar.models.ladder.rank_methods`. A method is worse than the top-ranked
    one if the 95% confidence interval of its gap lies above 0.
    """
    unregularized, regularized = run_concurrently(
        train.sparkSession,
        partial(ladder.fit_methods, train, MAIN_RUNGS),
        partial(additive.fit, train, FINAL_CONTEXT, lam),
    )
    scored = _with_losses(test, unregularized.anchored_on(test), MAIN_RUNGS)
    scored = _with_losses(scored, regularized.anchored_on(test), [REGULARIZED])
    methods = (*MAIN_RUNGS, REGULARIZED)
    losses = [F.col(f"loss_{method.name}") for method in methods]
    scored = materialize(scored.select("user_id", *losses))

    metrics = [
        {
            "slot": F.lit(slot),
            "method": F.lit(method.name),
            "rmse": F.sqrt(mean(loss, method.strict)),
        }
        for slot, (method, loss) in enumerate(zip(methods, losses))
    ]
    ranking = materialize(
        aggregate_to_rows(scored, metrics).withColumn("rank", ladder.rmse_rank())
    )
    is_worse = (F.col("gap") > CRITICAL_VALUE * F.col("std_error")).eqNullSafe(True)
    return _with_loss_differences(ranking, scored, losses, F.col("rank") == 1).select(
        "method",
        "rank",
        "rmse",
        "n_paired",
        "gap",
        "std_error",
        is_worse.alias("is_worse"),
    )


def _with_losses(
    df: DataFrame, model: AdditiveModel, methods: Sequence[Method]
) -> DataFrame:
    losses = (
        F.pow(method.prediction(model) - F.col("rating"), 2).alias(
            f"loss_{method.name}"
        )
        for method in methods
    )
    return model.attach(df).select(*df.columns, *losses)


def _with_loss_differences(
    candidates: DataFrame, scored: DataFrame, losses: Sequence[Column], is_best: Column
) -> DataFrame:
    """Add each candidate's gap to the best one.

    If there is no best candidate, nothing was scored and any reference slot gives null gaps.
    """
    best = candidates.filter(is_best).first()
    return candidates.join(
        paired_loss_differences(scored, losses, best.slot if best else 0), "slot"
    )
