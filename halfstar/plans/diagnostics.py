"""Jobs that fit a regularized model on the stored ratings and evaluate it on the probe set.

The *final* model has item, user, item-age and tenure effects; the *basic* one only the first two.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import additive, diagnostics
from halfstar.models.additive import FINAL_CONTEXT, AdditiveModel, Effect
from halfstar.plans.predictions import PREDICTION_BASE_COLUMNS
from halfstar.sources.dataset import Dataset


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's raw and clamped predictions with their buckets and effect terms."""
    model, probe_with_effects = _fit_and_attach(spark, data_dir, FINAL_CONTEXT)
    return probe_with_effects.select(
        *PREDICTION_BASE_COLUMNS,
        *[effect.key for effect in model.context],
        *[effect.name for effect in model.effects],
        model.prediction().alias("raw_pred"),
        model.stars().alias("pred"),
    )


def clamp_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the final model's out-of-range predictions and compare RMSE before and after clamping."""
    return diagnostics.clamp_impact(*_fit_and_attach(spark, data_dir, FINAL_CONTEXT))


def error_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's coverage and RMSE for each actual rating value."""
    return diagnostics.errors_by_rating(
        *_fit_and_attach(spark, data_dir, FINAL_CONTEXT)
    )


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 16 subsets of the final model's effects, without refitting."""
    return diagnostics.ablation(*_fit_and_attach(spark, data_dir, FINAL_CONTEXT))


def effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each final-model effect's mean reduction in squared error, with its standard error."""
    return diagnostics.effect_gains(*_fit_and_attach(spark, data_dir, FINAL_CONTEXT))


def blend_effect_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blending weight for each final-model effect instead of weighting them equally."""
    return diagnostics.blend_weights(*_fit_and_attach(spark, data_dir, FINAL_CONTEXT))


def anchor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with item age and tenure measured from the scored rows versus the training data."""
    data = Dataset(spark, data_dir)
    return diagnostics.errors_by_time_anchor(
        additive.fit(data.ratings, FINAL_CONTEXT), data.probe
    )


def cold_start_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic model's RMSE with the global-mean baseline for known and new users and films."""
    data = Dataset(spark, data_dir)
    return diagnostics.cold_start_errors(additive.fit(data.ratings), data.probe)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic model's RMSE with and without regularization, by film or user rating count."""
    data = Dataset(spark, data_dir)
    return diagnostics.errors_by_support(data.ratings, data.probe)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic model's predicted ratings with actual ratings in each prediction bin."""
    return diagnostics.calibration(*_fit_and_attach(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 per user, ranking their probe films by item effect."""
    _, probe_with_effects = _fit_and_attach(spark, data_dir)
    return diagnostics.ndcg_by_user(probe_with_effects, score=additive.ITEM.name)


def _fit_and_attach(
    spark: SparkSession, data_dir: str, context: Sequence[Effect] = ()
) -> tuple[AdditiveModel, DataFrame]:
    data = Dataset(spark, data_dir)
    model = additive.fit(data.ratings, context)
    return model, model.attach_warm(data.probe)
