"""Deduplicate ratings to the latest record for each user and item.

Timestamp ties are broken by preferring a feed event over a stored row, and then the higher id.
This is a total order, so the result does not depend on arrival order or duplicate deliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import materialize_distinct_keys
from halfstar.sources.tables import Table

USER_ITEM_KEY = ["user_id", "item_id"]


def latest(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest record per user and item across valid ``ratings`` and ``events``.

    This matches a table's contents after :func:`load_ratings` and :func:`upsert_events`.
    """
    candidates = _latest_per_pair(ratings, "stored", "row_key").union(
        _latest_per_pair(events, "feed", "event_id")
    )
    latest_record = F.max_by(F.struct(*candidates.columns), _precedence()).alias(
        "winner"
    )
    return candidates.groupBy(*USER_ITEM_KEY).agg(latest_record).select("winner.*")


def load_ratings(table: Table, ratings: DataFrame) -> None:
    """Deduplicate valid stored ratings and overwrite ``table``, keyed by :data:`USER_ITEM_KEY`."""
    table.replace(_latest_per_pair(ratings, "stored", "row_key"))


def upsert_events(table: Table, events: DataFrame) -> None:
    """Upsert the valid events that have a new user-item key or supersede the current row."""
    current = table.read(materialize_distinct_keys(events, *USER_ITEM_KEY)).select(
        *USER_ITEM_KEY, _precedence().alias("current")
    )
    candidates = _latest_per_pair(events, "feed", "event_id").join(
        current, USER_ITEM_KEY, "left"
    )
    should_upsert = F.isnull("current") | (_precedence() > F.col("current"))
    table.upsert(candidates.filter(should_upsert).drop("current"))


def _precedence() -> Column:
    return F.struct("ts", (F.col("source") == "feed").alias("from_feed"), "source_id")


def _latest_per_pair(rows: DataFrame, source: str, id_column: str) -> DataFrame:
    latest_record = F.max(
        F.struct("ts", F.col(id_column).alias("source_id"), "rating")
    ).alias("winner")
    latest_df = (
        rows.groupBy(*USER_ITEM_KEY)
        .agg(latest_record)
        .withColumn("source", F.lit(source))
    )
    return latest_df.select(
        *USER_ITEM_KEY, "winner.rating", "winner.ts", "source", "winner.source_id"
    )
