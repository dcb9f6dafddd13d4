"""Streaming jobs that process all available input and then stop.

Each job returns its output table. When rerun with the same ``output_dir``, it resumes from its
checkpoint and reads only new files. A model is fitted only if ``output_dir`` does not already
contain one. To run a stream continuously, use :mod:`halfstar.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import additive
from halfstar.models.additive import FINAL_CONTEXT
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.streaming import feed, serving


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and film from the out-of-order event feed."""
    events = Dataset(spark, data_dir).stream("rating_feed")
    return feed.latest_ratings(events, Outputs(spark, output_dir)).catch_up()


def stream_rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily rating distribution and the number of late-arriving events."""
    events = Dataset(spark, data_dir).stream("rating_feed")
    return feed.daily_distribution(events, Outputs(spark, output_dir)).catch_up()


def stream_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the rating count and tenure of each user in the feed, including stored ratings."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return feed.user_activity(
        data.ratings, data.stream("rating_feed"), outputs
    ).catch_up()


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the global mean and film effects to match a batch fit on stored and feed ratings."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return feed.item_effects(
        data.ratings, data.stream("rating_feed"), outputs
    ).catch_up()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with the saved final ``model``."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = additive.load_or_fit(outputs.path("model"), data.ratings, FINAL_CONTEXT)
    return serving.score_requests(
        model, data.stream("score_requests"), outputs
    ).catch_up()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily RMSE, bias and cold-start count of the static ``basic_model``."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = additive.load_or_fit(outputs.path("basic_model"), data.ratings)
    return serving.daily_errors(model, data.stream("rating_feed"), outputs).catch_up()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join ``basic_model`` predictions to the ratings given within a day after each request."""
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = additive.load_or_fit(outputs.path("basic_model"), data.ratings)
    requests = data.stream("score_requests")
    events = data.stream("rating_feed")
    return serving.build_request_outcomes_job(
        model, requests, events, outputs
    ).catch_up()
