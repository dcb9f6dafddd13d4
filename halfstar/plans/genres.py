"""Jobs that model individual genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import clamp
from halfstar.models import genres
from halfstar.plans.predictions import PREDICTION_BASE_COLUMNS
from halfstar.sources.dataset import Dataset


def model_single_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings, adding ``b_g``: the mean effect of the film's individual genres."""
    data = Dataset(spark, data_dir)
    model = genres.fit_with_genre_labels(data.ratings, data.films)
    model = genres.with_genre_effects(model, data.ratings)
    prediction = clamp(model.prediction() + F.col("b_g")).alias("pred")
    return model.attach_warm(data.probe).select(
        *PREDICTION_BASE_COLUMNS, "n_genres", "b_g", prediction
    )


def model_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings, adding ``b_ug``: the user's mean preference for the film's genres."""
    data = Dataset(spark, data_dir)
    model = genres.fit_with_genre_labels(data.ratings, data.films)
    preferences = genres.user_genre_preferences(model, data.ratings)
    probe = genres.with_genre_preferences(model.attach_warm(data.probe), preferences)
    mean_preference = genres.mean_over_genres(lambda n, total: total / (n + model.lam))
    prediction = clamp(model.prediction() + F.col("b_ug")).alias("pred")
    return probe.withColumn("b_ug", mean_preference).select(
        *PREDICTION_BASE_COLUMNS, "b_ug", prediction
    )


def genre_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all genre effects jointly to separate the effects of genres that often co-occur."""
    data = Dataset(spark, data_dir)
    return genres.fit_genre_weights(data.ratings, data.films)


def taste_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 6
) -> DataFrame:
    """Cluster users by their per-genre residuals from the additive model."""
    data = Dataset(spark, data_dir)
    model = genres.fit_with_genre_labels(data.ratings, data.films)
    return genres.taste_segments(model, data.ratings, n_segments)
