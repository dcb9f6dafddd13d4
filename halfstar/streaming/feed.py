"""Streaming jobs that update tables from incoming rating files and from the rating feed.

The feed has at-least-once delivery, and events can arrive weeks late. No job here sets a watermark:
it would drop late events and evict deduplication state for ids that can still be redelivered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.stars import is_valid_rating_row
from halfstar.functions.time import DAY, epoch_day, tenure_bucket
from halfstar.models.additive import DEFAULT_LAMBDA
from halfstar.operators import kernels
from halfstar.operators.current import USER_ITEM_KEY
from halfstar.operators.joins import materialize_distinct_keys
from halfstar.sources import text
from halfstar.sources.outputs import Outputs
from halfstar.streaming.job import StreamJob


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return valid events deduplicated by ``event_id``, however late a duplicate arrives.

    Streaming deduplication shuffles first, so a burst of redeliveries would all go to one task.
    To avoid that skew, duplicates within each Arrow batch are dropped before the shuffle.
    """
    locally_deduplicated = feed.filter(is_valid_rating_row()).mapInArrow(
        lambda batches: (kernels.first_per_key(batch, "event_id") for batch in batches),
        feed.schema,
    )
    return locally_deduplicated.dropDuplicates(["event_id"])


def ingest_lines(lines: DataFrame, outputs: Outputs) -> StreamJob:
    """Append valid lines to the typed table ``ratings`` and invalid ones to ``rejected_lines``."""
    ratings_table = outputs.table("ratings")
    rejected_table = outputs.table("rejected_lines")

    def write_batch(parsed_df: DataFrame, batch_id: int | None) -> None:
        rejected_table.append(text.rejected_lines(parsed_df), batch_id)
        ratings_table.append(text.accepted_ratings(parsed_df), batch_id)

    return StreamJob(text.parse_ratings(lines), ratings_table, write_batch)


def latest_ratings(feed: DataFrame, outputs: Outputs) -> StreamJob:
    """Upsert each user-item pair's latest event, by ``ts`` then id, into ``latest_ratings``."""
    latest_event = F.max(F.struct("ts", "event_id", "rating")).alias("newest")
    updates = (
        deduplicate_events(feed)
        .groupBy(*USER_ITEM_KEY)
        .agg(latest_event, row_count().alias("n_events"))
        .select(
            *USER_ITEM_KEY, "newest.event_id", "newest.rating", "newest.ts", "n_events"
        )
    )
    table = outputs.table("latest_ratings", key=USER_ITEM_KEY)
    return StreamJob(updates, table, table.upsert, "update")


def daily_distribution(feed: DataFrame, outputs: Outputs) -> StreamJob:
    """Upsert event counts per event-time day and rating value into ``daily_distribution``.

    An event is late if it was received more than a day after its event time. Late events still
    update the counts for their event-time day.
    """
    is_late = F.unix_seconds("received_at") - DAY > F.col("ts")
    updates = (
        deduplicate_events(feed)
        .groupBy(epoch_day(F.col("ts")).alias("epoch_day"), "rating")
        .agg(row_count().alias("n_ratings"), F.count_if(is_late).alias("n_late"))
    )
    table = outputs.table("daily_distribution", key=["epoch_day", "rating"])
    return StreamJob(updates, table, table.upsert, "update")


def user_activity(ratings: DataFrame, feed: DataFrame, outputs: Outputs) -> StreamJob:
    """Upsert the rating count, time span and tenure of each feed user into ``user_activity``."""

    def aggregate_activity(df: DataFrame, suffix: str) -> DataFrame:
        stats = df.groupBy("user_id").agg(row_count(), F.min("ts"), F.max("ts"))
        return stats.toDF("user_id", f"n_{suffix}", f"first_{suffix}", f"last_{suffix}")

    stored = outputs.write_once(
        "stored_activity", lambda: aggregate_activity(ratings, "stored")
    )
    table = outputs.table("user_activity", key=["user_id"])

    def write_batch(updates: DataFrame, batch_id: int | None) -> None:
        first = F.least("first_stored", "first_new")
        last = F.greatest("last_stored", "last_new")
        history = stored.join(
            materialize_distinct_keys(updates, "user_id"), "user_id", "left_semi"
        )
        users = updates.join(history, "user_id", "left").select(
            "user_id",
            "n_new",
            (F.col("n_new") + F.coalesce("n_stored", F.lit(0))).alias("n_ratings"),
            first.alias("first_ts"),
            last.alias("last_ts"),
            tenure_bucket(last, first).alias("user_tenure"),
        )
        table.upsert(users, batch_id)

    return StreamJob(
        aggregate_activity(deduplicate_events(feed), "new"),
        table,
        write_batch,
        "update",
    )


def item_effects(
    ratings: DataFrame, feed: DataFrame, outputs: Outputs, lam: float = DEFAULT_LAMBDA
) -> StreamJob:
    """Maintain the global mean and regularized item effects, available at any time via ``read()``.

    A change in the mean changes every effect, so ``item_effects`` stores sufficient statistics:
    each item's count ``n`` and rating sum ``stars``. A micro-batch then upserts only its own items.
    """

    def aggregate_totals(df: DataFrame, suffix: str) -> DataFrame:
        stats = df.groupBy("item_id").agg(row_count(), F.sum("rating"))
        return stats.toDF("item_id", f"n_{suffix}", f"stars_{suffix}")

    def merge_totals(items: DataFrame) -> DataFrame:
        return items.fillna(0).selectExpr(
            "item_id",
            "n_stored + n_new AS n",
            "n_new",
            "stars_stored + stars_new AS stars",
        )

    stored = outputs.write_once(
        "stored_item_totals", lambda: aggregate_totals(ratings, "stored")
    )
    table = outputs.table("item_effects", key=["item_id"])
    if not table.exists():
        table.replace(
            merge_totals(stored.selectExpr("*", "0L AS n_new", "0D AS stars_new"))
        )

    def write_batch(updates: DataFrame, batch_id: int | None) -> None:
        history = stored.join(
            materialize_distinct_keys(updates, "item_id"), "item_id", "left_semi"
        )
        table.upsert(merge_totals(updates.join(history, "item_id", "left")), batch_id)

    def with_effects(items: DataFrame) -> DataFrame:
        n, rating_sum = F.col("n"), F.col("stars")
        mu = F.lit(items.agg(F.sum(rating_sum) / F.sum(n)).first()[0]).cast("double")
        effect = (rating_sum - n * mu) / (n + float(lam))
        return items.select("item_id", n, "n_new", mu.alias("mu"), effect.alias("b_i"))

    return StreamJob(
        aggregate_totals(deduplicate_events(feed), "new"),
        table,
        write_batch,
        "update",
        with_effects,
    )
