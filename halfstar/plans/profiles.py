"""Data profiling jobs for the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profiles
from halfstar.sources.dataset import Dataset


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings, uncatalogued films and duplicates in the raw ratings table."""
    data = Dataset(spark, data_dir)
    return profiles.audit(data.table("ratings"), data.films)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with rating, user, film and genre set counts, mean rating and time range."""
    data = Dataset(spark, data_dir)
    return profiles.overview(data.ratings, data.films)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return profiles.rating_distribution(Dataset(spark, data_dir).ratings)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean rating and first and last rating timestamps."""
    return profiles.user_summary(Dataset(spark, data_dir).ratings)


def activity_histogram(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[int, int] = (10, 250),
    width: int = 10,
) -> DataFrame:
    """Return a histogram of ratings per user, by default from 10 to 250 in bins of 10."""
    user_stats = profiles.activity(Dataset(spark, data_dir).ratings, "user_id")
    return profiles.activity_histogram(user_stats, limits, width)


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per film, including unrated and uncatalogued films."""
    data = Dataset(spark, data_dir)
    return profiles.item_summary(data.ratings, data.films)


def genre_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, user count and mean rating by individual genre and year."""
    data = Dataset(spark, data_dir)
    return profiles.genre_year_summary(data.ratings, data.films)
