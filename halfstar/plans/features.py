"""Feature engineering jobs that add the columns models group by to the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.time import rating_hour, rating_year
from halfstar.models.additive import DEFAULT_LAMBDA
from halfstar.models.as_of import with_point_in_time_effects
from halfstar.operators.elapsed import with_elapsed_buckets
from halfstar.operators.joins import join_film_metadata
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join title and genres to every stored row, valid or not, and write ``wide_ratings``."""
    data = Dataset(spark, data_dir)
    enriched = join_film_metadata(data.table("ratings"), data.films)
    return Outputs(spark, output_dir).write("wide_ratings", enriched)


def clock_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year and hour of day for every stored row, valid or not."""
    ts = F.col("ts")
    bucket_cols = rating_year(ts).alias("rating_year"), rating_hour(ts).alias(
        "rating_hour"
    )
    return Dataset(spark, data_dir).table("ratings").select("row_key", ts, *bucket_cols)


def elapsed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive item-age and user-tenure buckets, measured from each film's and user's first rating."""
    return with_elapsed_buckets(Dataset(spark, data_dir).ratings).drop("rating")


def as_of_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Compute each rating's point-in-time global mean, item effect and user effect.

    Only strictly earlier ratings are used, so the features are free of data leakage: later ratings
    never change a row of ``as_of_effects``.
    """
    features = with_point_in_time_effects(Dataset(spark, data_dir).ratings, lam)
    return Outputs(spark, output_dir).write(
        "as_of_effects", features, compression="zstd"
    )
