"""Jobs that compute approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.time import rating_year
from halfstar.models import additive
from halfstar.operators import estimates, profiles
from halfstar.operators.joins import union_with_label
from halfstar.sources.dataset import Dataset

ACTIVITY_PERCENTS = (10, 25, 50, 75, 90, 99)
ERROR_PERCENTS = (50, 90, 99)


def approx_yearly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of users and films."""
    return estimates.approx_yearly_distinct_counts(Dataset(spark, data_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of ratings per user and per film."""
    ratings = Dataset(spark, data_dir).ratings
    counts = {
        kind: profiles.activity(ratings, f"{kind}_id") for kind in ("user", "item")
    }
    quantiles = estimates.quantiles(
        union_with_label("kind", **counts), "kind", "n_ratings", ACTIVITY_PERCENTS
    )
    return quantiles.drop("n_rows")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly median and tail quantiles of the item and user model's absolute error."""
    data = Dataset(spark, data_dir)
    model = additive.fit(data.ratings)
    errors = model.attach_warm(data.probe).select(
        rating_year(F.col("ts")).alias("rating_year"),
        F.abs(model.stars() - F.col("rating")).alias("abs_error"),
    )
    return estimates.quantiles(errors, "rating_year", "abs_error", ERROR_PERCENTS)


def approx_popular_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the films that account for at least ``min_share`` of all ratings (heavy hitters)."""
    return estimates.popular_items(Dataset(spark, data_dir).ratings, min_share)


def bootstrap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the item and user model's RMSE by resampling users."""
    data = Dataset(spark, data_dir)
    model = additive.fit(data.ratings)
    return estimates.bootstrap_interval(model.attach_warm(data.probe), model.stars())
