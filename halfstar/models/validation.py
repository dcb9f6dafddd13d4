"""K-fold cross-validation and yearly backtesting of the item and user effects model."""

import sys
from collections.abc import Sequence
from functools import partial
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import (
    sql_array,
    rmse,
    row_count,
    regularized_mean,
    regularized_mean_sql,
)
from halfstar.functions.stars import clamp
from halfstar.functions.time import rating_year
from halfstar.models.additive import DEFAULT_LAMBDA, is_warm
from halfstar.models.tuning import WHOLE_LAMBDAS
from halfstar.operators import kernels
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.grids import complete_grid, cross_join_grid
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize


def cross_validate(
    ratings: DataFrame, lams: Sequence[float] = WHOLE_LAMBDAS, n_folds: int = 5
) -> DataFrame:
    """Return ``(fold, lam, n_scored, rmse, cv_rmse)`` for unclamped ``mu + b_i + b_u``.

    A row's fold is its ``row_key`` modulo ``n_folds``. Each fold's warm rows are predicted by a
    model trained on the other folds; ``cv_rmse`` pools the folds. All fits share the same passes
    over the data: items store one array element per fold, and each user is fitted and scored within
    one block, so the user effects (one per fold and lambda) are not shuffled.
    """
    folds = range(n_folds)
    fold = F.pmod("row_key", F.lit(n_folds)).alias("fold")
    rows = ratings.select("user_id", "item_id", "rating", fold).dropna(subset="fold")

    items = materialize(
        rows.groupBy("item_id").agg(
            row_count().alias("n"),
            _out_of_fold_counts(folds).alias("item_n"),
            sql_array(f"sum(if(fold != {fold}, rating, 0))" for fold in folds).alias(
                "item_stars"
            ),
        )
    )
    means = sql_array(
        f"try_divide(sum(item_stars[{fold}]), sum(item_n[{fold}]))" for fold in folds
    )
    means, n_rows = items.agg(means, F.sum("n")).first()
    excess = sql_array(
        f"item_stars[{fold}] - item_n[{fold}] * mu[{fold}]" for fold in folds
    )
    items = items.withColumn("mu", F.lit(means).cast("array<double>"))
    items = items.select("item_id", "item_n", excess.alias("item_excess"))

    partial_sums = UserBlocks(rows, n_rows or 0).reduce(
        [items],
        partial(kernels.fold_errors, means=means, lams=lams),
        partial(_fold_errors, items=items, means=means, lams=lams),
        "fold long, n_scored long, squared_errors array<double>",
    )
    totals = sql_array(f"sum(squared_errors[{slot}])" for slot in range(len(lams)))
    fold_sums = partial_sums.groupBy("fold").agg(
        F.sum("n_scored").alias("n_scored"), totals.alias("squared_errors")
    )
    fold_sums = complete_grid(
        fold_sums, [{"fold": fold} for fold in folds], counts=["n_scored"]
    )
    total = F.col("squared_errors")[F.col("slot")]
    n_scored = F.col("n_scored")
    lam_window = Window.partitionBy("slot")
    return cross_join_grid(
        fold_sums, [{"slot": slot, "lam": lam} for slot, lam in enumerate(lams)]
    ).select(
        "fold",
        "lam",
        "n_scored",
        F.sqrt(total / n_scored).alias("rmse"),
        F.sqrt(F.sum(total).over(lam_window) / F.sum(n_scored).over(lam_window)).alias(
            "cv_rmse"
        ),
    )


def _fold_errors(
    rows: DataFrame, items: DataFrame, means: list[float | None], lams: Sequence[float]
) -> DataFrame:
    """Compute :func:`~halfstar.operators.kernels.fold_errors` with joins, for users of any size."""
    folds = range(len(means))
    rows = lookup(rows, items, "item_id").withColumn(
        "mu", F.lit(means).cast("array<double>")
    )

    def user_excess_sql(fold: int, lam: float) -> str:
        item_effect = regularized_mean_sql(
            f"item_excess[{fold}]", f"item_n[{fold}]", lam
        )
        return f"sum(if(fold != {fold}, rating - mu[{fold}] - {item_effect}, 0))"

    users = rows.groupBy("user_id").agg(
        _out_of_fold_counts(folds).alias("user_n"),
        sql_array(starmap(user_excess_sql, product(folds, lams))).alias("user_excess"),
    )

    def squared_error_sql(slot: int, lam: float) -> str:
        user_effect = regularized_mean_sql(
            f"user_excess[fold * {len(lams)} + {slot}]", "user_n[fold]", lam
        )
        return f"sum(pow(deviation - {regularized_mean_sql('excess', 'n', lam)} - {user_effect}, 2))"

    fold_exprs = (
        "rating - mu[fold] AS deviation",
        "item_excess[fold] AS excess",
        "item_n[fold] AS n",
    )
    return (
        lookup(rows.selectExpr("user_id", "fold", *fold_exprs), users, "user_id")
        .filter("n > 0 AND user_n[fold] > 0")
        .groupBy("fold")
        .agg(
            row_count().alias("n_scored"),
            sql_array(starmap(squared_error_sql, enumerate(lams))).alias(
                "squared_errors"
            ),
        )
    )


def _out_of_fold_counts(folds: range) -> Column:
    return sql_array(f"count_if(fold != {fold})" for fold in folds)


def backtest(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return ``(rating_year, n_fit, n_rows, n_warm, rmse, rmse_warm)`` per year after the first.

    Each year is predicted as clamped ``mu + b_i + b_u`` by a model trained on all earlier years; an
    unseen user or item contributes 0. There is no loop over the years: item effects come from
    running totals, and a user's effect is computed only for later years in which they are active.
    """
    rows = ratings.select(
        "user_id", "item_id", "rating", rating_year(F.col("ts")).alias("year")
    )
    item_years = materialize(
        rows.groupBy("item_id", "year").agg(
            row_count().alias("n"), F.sum("rating").alias("stars")
        )
    )
    prior_totals = materialize(_totals_before_each_year(item_years))
    item_history = materialize(_cumulative_item_totals(item_years))

    def with_item_effect(df: DataFrame) -> DataFrame:
        """Add ``mu`` and ``b_i`` as of the start of each row's ``target`` year."""
        as_of_condition = (F.col("target") > F.col("since")) & (
            F.col("target") <= F.col("until")
        )
        df = lookup(
            lookup(df, item_history, "item_id", where=as_of_condition),
            prior_totals,
            "target",
            "inner",
        )
        excess = F.col("item_stars") - F.col("item_n") * F.col("mu")
        return df.withColumn("b_i", excess / (F.col("item_n") + float(lam)))

    active_years = rows.select("user_id", F.col("year").alias("target")).distinct()
    prior_ratings = lookup(
        rows, active_years, "user_id", "inner", where=F.col("year") < F.col("target")
    )
    item_prediction = F.col("mu") + F.coalesce("b_i", F.lit(0.0))
    user_effects = materialize(
        with_item_effect(prior_ratings)
        .groupBy("user_id", "target")
        .agg(regularized_mean(F.col("rating") - item_prediction, lam).alias("b_u"))
    )

    eval_df = with_item_effect(rows.withColumnRenamed("year", "target"))
    prediction = clamp(item_prediction + F.coalesce("b_u", F.lit(0.0)))
    return (
        lookup(eval_df, user_effects, ["user_id", "target"])
        .groupBy(F.col("target").alias("rating_year"), "n_fit")
        .agg(
            row_count().alias("n_rows"),
            F.count_if(is_warm()).alias("n_warm"),
            rmse(prediction).alias("rmse"),
            rmse(F.when(is_warm(), prediction)).alias("rmse_warm"),
        )
    )


def _totals_before_each_year(item_years: DataFrame) -> DataFrame:
    """Return ``(target, n_fit, mu)`` over all prior years, for each year after the first.

    The unpartitioned window is safe because its input has only one row per year.
    """
    years = item_years.groupBy("year").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars")
    )
    prior_window = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    n_fit = F.sum("n").over(prior_window)
    return years.select(
        F.col("year").alias("target"),
        n_fit.alias("n_fit"),
        (F.sum("stars").over(prior_window) / n_fit).alias("mu"),
    ).filter(F.col("n_fit") > 0)


def _cumulative_item_totals(item_years: DataFrame) -> DataFrame:
    """Return each item's running totals, valid for the years in ``(since, until]``."""
    item_window = Window.partitionBy("item_id").orderBy("year")
    return item_years.select(
        "item_id",
        F.col("year").alias("since"),
        F.lead("year", default=sys.maxsize).over(item_window).alias("until"),
        F.sum("n").over(item_window).alias("item_n"),
        F.sum("stars").over(item_window).alias("item_stars"),
    )
