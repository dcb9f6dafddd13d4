"""Rating scale bounds and rating validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.0
MAX_RATING = 5.0

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is within the rating scale. NaN is out of range."""
    # Parquet orders -0.0 below 0.0, so a pushed-down bound of 0.0 could skip such ratings.
    return rating.between(-0.0, MAX_RATING)


def is_valid_rating_row() -> Column:
    """Check that a row has a user, item, timestamp and in-range rating. Never returns null."""
    is_valid = is_in_rating_range(F.col("rating"))
    for name in RATING_COLUMNS:
        is_valid &= F.col(name).isNotNull()
    return is_valid


def clamp(
    prediction: Column, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clamp a prediction to ``[low, high]``, which defaults to the rating scale.

    Nulls are preserved, whereas ``least`` and ``greatest`` would replace them with a bound.
    """
    return (
        F.when(prediction > high, high)
        .when(prediction < low, low)
        .otherwise(prediction)
    )
