"""The end-to-end analysis pipeline as a single resumable job."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import RATING_COLUMNS
from halfstar.models import additive, ladder, tuning
from halfstar.models.additive import DEFAULT_LAMBDA, FINAL_CONTEXT
from halfstar.models.tuning import NARROW, WIDE, GridSpec
from halfstar.operators import profiles
from halfstar.operators.joins import union_with_label
from halfstar.operators.sampling import SEED
from halfstar.operators.splits import SHARES, Split, build_nested_splits
from halfstar.plans.study import DEV_ACTIVITY_LIMITS
from halfstar.plans.text_files import (
    FILM_FILES,
    LINE_KEY,
    PREPARED_TABLES,
    RATING_FILES,
    prepared_tables,
)
from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.outputs import Outputs


def full_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rating_files: str = RATING_FILES,
    film_files: str = FILM_FILES,
    line_end: str | None = None,
    wide: GridSpec = WIDE,
    narrow: GridSpec = NARROW,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    limits: tuple[int, int] = DEV_ACTIVITY_LIMITS,
    width: int = 10,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Parse, split and profile the raw text files, then train, tune, validate and save a model.

    Returns summary metrics as ``(section, name, value)``. Each stage writes its tables to
    ``output_dir`` and is skipped if they already exist, so an interrupted run can resume. Resuming
    with different input files or settings fails. The holdout set is used only to evaluate the
    final model, whose regularization parameter ``lam`` is fixed in advance.
    """
    outputs = Outputs(spark, output_dir)
    paths = files.join(input_dir, rating_files), files.join(input_dir, film_files)
    grids = tuning.build_grids(wide=wide, narrow=narrow)
    outputs.bind_to_inputs(
        *paths, settings=[line_end, grids, shares, seed, limits, width, lam]
    )
    holdout_split, *inner_splits = build_nested_splits(shares)
    dev, holdout, catalogue, *_ = outputs.stage(
        PREPARED_TABLES,
        partial(prepared_tables, spark, *paths, line_end, holdout_split, seed),
    )
    dev = dev.select(*RATING_COLUMNS)
    holdout = holdout.select(*RATING_COLUMNS)
    run_concurrently(
        spark,
        partial(_compare_methods, outputs, dev, catalogue, inner_splits, seed, grids),
        partial(_validate_final_model, outputs, dev, holdout, lam),
        partial(_write_profiles, outputs, dev, limits, width),
    )
    return outputs.write_once("summary", partial(_build_summary, outputs))


def _write_profiles(
    outputs: Outputs, dev: DataFrame, limits: tuple[int, int], width: int
) -> None:
    outputs.write_once("rating_distribution", lambda: profiles.rating_distribution(dev))
    outputs.write_once(
        "activity_histogram",
        lambda: profiles.activity_histogram(
            profiles.activity(dev, "user_id"), limits, width
        ),
    )


def _compare_methods(
    outputs: Outputs,
    dev: DataFrame,
    catalogue: DataFrame,
    splits: Sequence[Split],
    seed: int,
    grids: Mapping[str, Sequence[float]],
) -> None:
    test_split, tuning_split = splits
    train, test = _stage_split(outputs, test_split, dev, seed)

    def evaluate_baselines() -> DataFrame:
        return ladder.ladder_errors(train, test, catalogue)

    def tune_lambda() -> DataFrame:
        return tuning.tuning_curves(
            *_stage_split(outputs, tuning_split, train, seed), grids
        )

    baseline_errors, tuning_curves = run_concurrently(
        outputs.spark,
        partial(outputs.write_once, "ladder", evaluate_baselines),
        partial(outputs.write_once, "tuning_curves", tune_lambda),
    )

    def build_comparison() -> DataFrame:
        regularized_error = ladder.regularized_error(
            train, test, tuning.chosen_lambda(tuning_curves)
        )
        return ladder.rank_methods(baseline_errors, regularized_error)

    outputs.write_once("comparison", build_comparison)


def _validate_final_model(
    outputs: Outputs, dev: DataFrame, holdout: DataFrame, lam: float
) -> None:
    model = additive.load_or_fit(outputs.path("model"), dev, FINAL_CONTEXT, lam)
    predictions = outputs.write_once(
        "holdout_predictions", lambda: ladder.final_predictions(model, holdout)
    )
    outputs.write_once("holdout_error", lambda: ladder.final_error(model, predictions))


def _stage_split(
    outputs: Outputs, split: Split, ratings: DataFrame, seed: int
) -> list[DataFrame]:
    return outputs.stage(split.names, lambda: split.apply(ratings, LINE_KEY, seed))


def _build_summary(outputs: Outputs) -> DataFrame:
    def to_section(df: DataFrame, name_col: str | Column, value_col: str) -> DataFrame:
        return df.select(name_col, F.col(value_col).cast("double")).toDF(
            "name", "value"
        )

    split_names = "dev", "holdout", "train", "test", "tune_fit", "tune_eval"
    split_sizes = profiles.row_counts(
        {name: outputs.read(name) for name in split_names}
    )
    regularized_error = outputs.read("comparison").filter(
        F.col("method") == ladder.REGULARIZED.name
    )
    method_errors = outputs.read("ladder").unionByName(
        regularized_error, allowMissingColumns=True
    )
    best_lam = F.max(F.when(F.col("is_best"), F.col("lam"))).alias("lam")
    best_lam_by_grid = outputs.read("tuning_curves").groupBy("grid").agg(best_lam)
    sections = {
        "rows": to_section(split_sizes, "split", "n_rows"),
        "lambda": to_section(best_lam_by_grid, "grid", "lam"),
        "test_rmse": to_section(method_errors, "method", "rmse"),
        "holdout_rmse": to_section(
            outputs.read("holdout_error"), F.lit(ladder.FINAL.name), "rmse"
        ),
    }
    return union_with_label("section", **sections).select("section", "name", "value")
