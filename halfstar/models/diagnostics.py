"""Model diagnostics: error breakdowns, calibration and the contribution of each effect.

``attached_df`` is an evaluation set as returned by :meth:`AdditiveModel.attach_warm`.
"""

from itertools import compress, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import sql_array, rmse, row_count
from halfstar.functions.stars import MAX_RATING, MIN_RATING, clamp
from halfstar.models.additive import DEFAULT_LAMBDA, AdditiveModel
from halfstar.models.tuning import ShrinkagePath
from halfstar.operators.grids import aggregate_to_rows
from halfstar.operators.joins import cold_start_status, union_with_label
from halfstar.operators.ranking import round_score, top_k
from halfstar.sources.scratch import materialize

# Variances and eigenvalues below these thresholds are floating-point noise and count as zero.
_VARIANCE_TOLERANCE = 1e-24
_RANK_TOLERANCE = 1e-11


def clamp_impact(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Return one row with out-of-range counts, the raw prediction range and raw/clamped RMSE."""
    raw_prediction = model.prediction()
    return attached_df.agg(
        F.count(raw_prediction).alias("n_scored"),
        F.count_if(raw_prediction < MIN_RATING).alias("n_below"),
        F.count_if(raw_prediction > MAX_RATING).alias("n_above"),
        F.min(raw_prediction).alias("min_raw"),
        F.max(raw_prediction).alias("max_raw"),
        rmse(raw_prediction).alias("rmse_raw"),
        rmse(clamp(raw_prediction)).alias("rmse_clamped"),
    )


def cold_start_errors(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Return ``(segment, n_rows, rmse, rmse_mean)`` per cold-start segment.

    Missing effects are treated as 0.
    """
    segment = cold_start_status(new_user=F.isnull("b_u"), new_item=F.isnull("b_i"))
    return (
        model.attach(df)
        .groupBy(segment.alias("segment"))
        .agg(
            row_count().alias("n_rows"),
            rmse(model.stars(fallback=True)).alias("rmse"),
            rmse(model.prediction(terms=())).alias("rmse_mean"),
        )
    )


def errors_by_time_anchor(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Compare errors with elapsed time measured from the scored rows versus the training data.

    Returns ``(anchor, n_rows, n_scored, rmse)``.
    """
    warm_df = model.warm(df.select("user_id", "item_id", "rating", "ts"))
    metrics = (
        row_count().alias("n_rows"),
        F.count(model.stars()).alias("n_scored"),
        rmse(model.stars()).alias("rmse"),
    )
    return union_with_label(
        "anchor",
        scored=model.anchored_on(warm_df).attach_stored(warm_df).agg(*metrics),
        training=model.attach_stored(warm_df).agg(*metrics),
    ).select("anchor", "n_rows", "n_scored", "rmse")


def errors_by_rating(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Return ``(rating, n_rows, n_scored, rmse_skipping, rmse_strict)`` per actual rating."""
    return attached_df.groupBy("rating").agg(
        row_count().alias("n_rows"),
        F.count(model.stars()).alias("n_scored"),
        rmse(model.stars()).alias("rmse_skipping"),
        rmse(model.stars(), strict=True).alias("rmse_strict"),
    )


def errors_by_support(
    train_df: DataFrame, eval_df: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compare the RMSE of unclamped ``mu + b_i + b_u`` with and without shrinkage, by support.

    Returns ``(kind, support, n_rows, rmse_plain, rmse_shrunk)``, where ``support`` is the item's or
    user's number of training rows, rounded down to a power of two.
    """
    path = ShrinkagePath.fit(train_df, [0, lam])
    predictions = {
        name: F.col("rating") - F.expr(path.residual(value, value))
        for name, value in (("plain", 0), ("shrunk", lam))
    }
    count_cols = [F.col("item_n").alias("item"), F.col("user_n").alias("user")]
    return (
        path.judge(eval_df)
        .withColumns(predictions)
        .unpivot(["rating", *predictions], count_cols, "kind", "n")
        .groupBy("kind", F.expr("shiftleft(1L, length(bin(n)) - 1)").alias("support"))
        .agg(
            row_count().alias("n_rows"),
            *[rmse(F.col(name)).alias(f"rmse_{name}") for name in predictions],
        )
    )


def calibration(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Return ``(bin, n_rows, mean_pred, mean_rating, rmse)`` per half-star prediction bin."""
    prediction = model.stars()
    return attached_df.groupBy(F.floor(2 * round_score(prediction)).alias("bin")).agg(
        row_count().alias("n_rows"),
        F.avg(prediction).alias("mean_pred"),
        F.avg("rating").alias("mean_rating"),
        rmse(prediction).alias("rmse"),
    )


def ndcg_by_user(df: DataFrame, score: str, k: int = 10) -> DataFrame:
    """Return ``(user_id, n_rows, dcg, ndcg)`` for each user's top ``k`` rows by ``score``."""
    sort_keys = [round_score(score).alias("predicted"), F.col("rating").alias("ideal")]
    id_cols = ["user_id", "row_key", F.col("rating").alias("gain")]
    unpivoted_df = df.unpivot(id_cols, sort_keys, "by", "key")
    top_df = top_k(unpivoted_df, ["user_id", "by"], [F.desc("key"), "row_key"], k)

    def dcg(ranking: str) -> Column:
        return F.sum(
            F.when(F.col("by") == ranking, F.col("gain") / F.log2(F.col("rank") + 1))
        )

    ndcg = clamp(F.try_divide(dcg("predicted"), dcg("ideal")), 0.0, 1.0)
    metrics_df = top_df.groupBy("user_id").agg(
        dcg("predicted").alias("dcg"), ndcg.alias("ndcg")
    )
    return (
        df.groupBy("user_id")
        .agg(row_count().alias("n_rows"))
        .join(metrics_df, "user_id")
    )


def ablation(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Compute the clamped RMSE for every subset of effects, on rows with no missing effect."""
    subset_metrics = [
        {
            **{
                f"use_{effect.name}": F.lit(enabled)
                for effect, enabled in zip(model.effects, mask)
            },
            "n_rows": row_count(),
            "rmse": rmse(clamp(model.prediction(list(compress(model.effects, mask))))),
        }
        for mask in product((False, True), repeat=len(model.effects))
    ]
    return aggregate_to_rows(_drop_missing_effects(model, attached_df), subset_metrics)


def effect_gains(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Compute the reduction in squared error from adding each effect in order.

    Returns ``(effect, n_rows, mean_gain, std_error)``. Gains are paired differences per row, so a
    mean gain of several standard errors is statistically significant.
    """
    effect_metrics = []
    for index, effect in enumerate(model.effects):
        residual_before = F.col("rating") - model.prediction(model.effects[:index])
        residual_after = residual_before - F.col(effect.name)
        gain = residual_before * residual_before - residual_after * residual_after
        effect_metrics.append(
            {
                "effect": F.lit(effect.name),
                "n_rows": row_count(),
                "mean_gain": F.avg(gain),
                "std_error": F.stddev_samp(gain) / F.sqrt(row_count()),
            }
        )
    return aggregate_to_rows(_drop_missing_effects(model, attached_df), effect_metrics)


def blend_weights(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    """Regress the rating on an intercept and the effects using ordinary least squares.

    Returns ``(term, n_rows, weight)``. Spark aggregates the rows to means and covariances, and the
    resulting small system is solved on the driver. All weights are null if the solution is not
    unique.
    """
    effect_cols = [effect.name for effect in model.effects]
    columns = [*effect_cols, "rating"]
    moments_df = materialize(
        _drop_missing_effects(model, attached_df).agg(
            row_count().alias("n_rows"),
            sql_array(f"avg({name})" for name in columns).alias("means"),
            sql_array(
                f"covar_pop({a}, {b})" for a, b in product(effect_cols, columns)
            ).alias("covars"),
        )
    )
    n_rows, means, covariances = moments_df.first()
    weights = [None] * len(columns)
    if n_rows >= len(columns):
        system = np.reshape(covariances, (len(effect_cols), len(columns)))
        if _has_full_rank(system[:, :-1]):
            slopes = np.linalg.solve(system[:, :-1], system[:, -1])
            weights = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    weight_map = F.map_from_arrays(
        F.lit(["intercept", *effect_cols]), F.lit(weights).cast("array<double>")
    )
    exploded_df = moments_df.select(
        "n_rows", F.explode(weight_map).alias("term", "weight")
    )
    return exploded_df.select("term", "n_rows", "weight")


def _has_full_rank(covariance: np.ndarray) -> bool:
    variances = np.diag(covariance)
    if variances.min() < _VARIANCE_TOLERANCE:
        return False
    correlation = covariance / np.sqrt(np.outer(variances, variances))
    return np.linalg.eigvalsh(correlation).min() > _RANK_TOLERANCE


def _drop_missing_effects(model: AdditiveModel, attached_df: DataFrame) -> DataFrame:
    return attached_df.dropna(subset=[effect.name for effect in model.effects])
