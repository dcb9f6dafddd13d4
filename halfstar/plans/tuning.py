"""Hyperparameter tuning and model validation jobs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import tuning, validation
from halfstar.models.tuning import WHOLE_LAMBDAS
from halfstar.sources.dataset import Dataset


def bin_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's RMSE for film-age and tenure bins of a day, week, month or year."""
    data = Dataset(spark, data_dir)
    return tuning.bin_width_errors(data.ratings, data.probe)


def lambda_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search integer item and user lambdas from 0 to 10 and flag the best pair."""
    data = Dataset(spark, data_dir)
    pairs = [
        (item_lam, user_lam) for item_lam in WHOLE_LAMBDAS for user_lam in WHOLE_LAMBDAS
    ]
    errors = tuning.lambda_pair_errors(data.ratings, data.probe, pairs)
    return tuning.mark_best(errors, tie_break=["lam_item", "lam_user"])


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lambda that minimises the error on the probe set, without a predefined grid."""
    data = Dataset(spark, data_dir)
    return tuning.find_best_lambda(data.ratings, data.probe)


def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each integer lambda from 0 to 10 with five-fold cross-validation."""
    return validation.cross_validate(Dataset(spark, data_dir).ratings)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each year, training only on the preceding years."""
    return validation.backtest(Dataset(spark, data_dir).ratings)
