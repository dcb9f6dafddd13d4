"""Standalone jobs for each step of the study, run on the nested splits of the stored ratings.

``shares`` are the sampling fractions for the holdout, test and tuning splits. A grid is specified
by its first lambda, last lambda and number of values. Jobs given the same ``splits_dir`` reuse the
same saved splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.models import additive, gaps, ladder, tuning
from halfstar.models.additive import DEFAULT_LAMBDA, FINAL_CONTEXT
from halfstar.models.tuning import NARROW, WIDE, GridSpec
from halfstar.operators import profiles
from halfstar.operators.joins import union_with_label
from halfstar.operators.sampling import SEED
from halfstar.operators.saved_splits import (
    get_or_create_holdout_splits,
    get_or_create_splits,
)
from halfstar.operators.splits import HOLDOUT, SHARES, TEST, TUNE
from halfstar.session import run_concurrently
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize

DEV_ACTIVITY_LIMITS = (10, 200)


def profile_dev_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: tuple[int, int] = DEV_ACTIVITY_LIMITS,
    width: int = 10,
    share: float = HOLDOUT.share,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Profile the development set as ``(section, x, value)`` rows for plotting.

    The ``rows``, ``users`` and ``items`` sections hold counts. ``rating`` is the rating
    distribution in thousands and ``activity`` is the histogram of ratings per user; these two are
    also written as tables.
    """
    dev = get_or_create_holdout_splits(
        Dataset(spark, data_dir), share, seed, splits_dir
    )["dev"]
    user_stats = materialize(profiles.activity(dev, "user_id"))
    distributions = Outputs(spark, output_dir).write_all(
        {
            "rating_distribution": profiles.rating_distribution(dev),
            "activity_histogram": profiles.activity_histogram(
                user_stats, limits, width
            ),
        }
    )
    sections = {
        "rows": dev.agg(F.lit(0), row_count()),
        "users": user_stats.agg(F.lit(0), row_count()),
        "items": dev.agg(F.lit(0), F.count_distinct("item_id")),
        "rating": distributions["rating_distribution"].select("rating", "thousands"),
        "activity": distributions["activity_histogram"],
    }
    plot_data = {name: df.toDF("x", "value") for name, df in sections.items()}
    return union_with_label("section", **plot_data).select("section", "x", "value")


def model_ladder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit the eight unregularized methods on ``train`` and return each one's RMSE on ``test``."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    splits = get_or_create_splits(data, TEST.names, shares, seed, splits_dir)
    errors, _ = run_concurrently(
        spark,
        lambda: outputs.report(
            "ladder", ladder.ladder_errors(*splits.values(), data.films)
        ),
        lambda: outputs.report("set_sizes", profiles.row_counts(splits)),
    )
    return errors


def tune_lambda(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wide: GridSpec = WIDE,
    narrow: GridSpec = NARROW,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute RMSE over a wide and a narrow lambda grid and flag the best value in each.

    Uses only the two tuning splits of ``train``. Writes ``tuning_curves`` and ``chosen_lambda``.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TUNE.names, shares, seed, splits_dir
    )
    grids = tuning.build_grids(wide=wide, narrow=narrow)
    curves = tuning.tuning_curves(splits["tune_fit"], splits["tune_eval"], grids)
    return _write_curves(
        Outputs(spark, output_dir), curves, "tuning_curves", "chosen_lambda"
    )


def tune_final_lambda(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wide: GridSpec = WIDE,
    narrow: GridSpec = NARROW,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Tune lambda for the serving model: all four effects, clamped to the rating scale.

    Uses only the two tuning splits of ``train``. Writes ``final_curves`` and ``final_lambda``.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TUNE.names, shares, seed, splits_dir
    )
    grids = tuning.build_grids(wide=wide, narrow=narrow)
    curves = tuning.final_curves(splits["tune_fit"], splits["tune_eval"], grids)
    return _write_curves(
        Outputs(spark, output_dir), curves, "final_curves", "final_lambda"
    )


def lambda_gaps(
    spark: SparkSession,
    data_dir: str,
    wide: GridSpec = WIDE,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Find the lambdas that are statistically indistinguishable from the best on the tuning split.

    ``gap`` is a lambda's MSE minus the best lambda's, with ``std_error`` clustered by user. Values
    within one standard error are flagged ``is_close``, and the largest of them ``is_safest`` (the
    one-standard-error rule). A finer grid between close values would only fit noise.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TUNE.names, shares, seed, splits_dir
    )
    return gaps.lambda_gaps(
        splits["tune_fit"], splits["tune_eval"], tuning.build_grids(wide=wide)["wide"]
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    narrow: GridSpec = NARROW,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Rank five unregularized methods and the regularized method by RMSE on ``test``.

    The regularized method is refitted on ``train`` with the best lambda from the narrow grid.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TEST.names + TUNE.names, shares, seed, splits_dir
    )
    train, test = splits["train"], splits["test"]

    def evaluate_unregularized() -> DataFrame:
        return materialize(ladder.ladder_errors(train, test, methods=ladder.MAIN_RUNGS))

    def evaluate_regularized() -> DataFrame:
        return ladder.regularized_error(train, test, _tuned_lambda(splits, narrow))

    ranking = ladder.rank_methods(
        *run_concurrently(spark, evaluate_unregularized, evaluate_regularized)
    )
    return Outputs(spark, output_dir).report("comparison", ranking)


def method_gaps(
    spark: SparkSession,
    data_dir: str,
    narrow: GridSpec = NARROW,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Test which of the six ranked methods are significantly worse than the best.

    ``gap`` is a method's MSE minus the best method's on the test rows that both score, with
    ``std_error`` clustered by user. ``is_worse`` is true if the 95% confidence interval is above 0.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TEST.names + TUNE.names, shares, seed, splits_dir
    )
    return gaps.method_gaps(
        splits["train"], splits["test"], _tuned_lambda(splits, narrow)
    )


def model_final(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    share: float = HOLDOUT.share,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit the four-effect model on ``dev``, save it and evaluate it once on ``holdout``.

    Writes ``model`` and ``holdout_predictions``; returns ``(mu, n_fit, n_rows, n_scored, rmse)``.
    """
    outputs = Outputs(spark, output_dir)
    splits = get_or_create_holdout_splits(
        Dataset(spark, data_dir), share, seed, splits_dir
    )
    model = additive.fit(splits["dev"], FINAL_CONTEXT, lam)
    scored_df = ladder.final_predictions(model, splits["holdout"])
    predictions, _ = run_concurrently(
        spark,
        lambda: outputs.write("holdout_predictions", scored_df),
        lambda: model.save(outputs.path("model")),
    )
    return outputs.report("holdout_error", ladder.final_error(model, predictions))


def _tuned_lambda(splits: dict[str, DataFrame], narrow: GridSpec) -> float:
    grid = tuning.build_grids(narrow=narrow)
    return tuning.chosen_lambda(
        tuning.tuning_curves(splits["tune_fit"], splits["tune_eval"], grid)
    )


def _write_curves(
    outputs: Outputs, curves: DataFrame, curves_name: str, best_lambda_name: str
) -> DataFrame:
    curves = outputs.write(curves_name, curves)
    outputs.report(
        best_lambda_name, curves.filter("is_best").select("grid", "lam", "rmse")
    )
    return curves
