"""Streaming jobs that score live requests with a fixed model and monitor prediction quality.

Effects are joined inside each micro-batch rather than in the streaming plan, because only there can
adaptive query execution split the skewed join partition of a hot item or user.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.spread import (
    explode_salt_buckets,
    salt_bucket,
    salt_bucket_count,
)
from halfstar.functions.time import DAY, epoch_day
from halfstar.models.additive import AdditiveModel, is_warm
from halfstar.operators.current import USER_ITEM_KEY
from halfstar.operators.joins import materialize_distinct_keys, lookup, union_all
from halfstar.session import shuffle_partitions
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize
from halfstar.streaming.feed import deduplicate_events
from halfstar.streaming.job import StreamJob

MATCHES_PER_TASK = 1_000_000

_PAIR_DAY = [*USER_ITEM_KEY, "day"]


def score_requests(
    model: AdditiveModel, requests: DataFrame, outputs: Outputs
) -> StreamJob:
    """Append one prediction per request to ``served_predictions``."""
    table = outputs.table("served_predictions")

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        table.append(model.narrowed_to(batch_df).serve(batch_df), batch_id)

    return StreamJob(requests, table, write_batch)


def daily_errors(model: AdditiveModel, feed: DataFrame, outputs: Outputs) -> StreamJob:
    """Maintain ``(epoch_day, n_events, n_cold, mean_error, rmse)`` in ``daily_errors``."""
    table = outputs.table("daily_errors")

    def write_batch(events: DataFrame, batch_id: int | None) -> None:
        error = model.stars(fallback=True) - F.col("rating")
        daily_stats = (
            model.narrowed_to(events)
            .attach_stored(events.select(*USER_ITEM_KEY, "rating", "ts"))
            .groupBy(epoch_day(F.col("ts")).alias("epoch_day"))
            .agg(
                row_count().alias("n_events"),
                F.count_if(~is_warm()).alias("n_cold"),
                F.avg(error).alias("mean_error"),
                F.sqrt(F.avg(error * error)).alias("rmse"),
            )
        )
        table.replace(
            (
                _merge_daily_stats(daily_stats.unionByName(table.read()))
                if table.exists()
                else daily_stats
            ),
            batch_id,
        )

    return StreamJob(deduplicate_events(feed), table, write_batch)


def build_request_outcomes_job(
    model: AdditiveModel, requests: DataFrame, feed: DataFrame, outputs: Outputs
) -> StreamJob:
    """Join each request to the ratings of its user-item pair that follow within a day.

    Matches are appended to ``outcomes``. Requests and events are logged in ``outcome_log``, each
    request under both its own day and the next. A micro-batch reads only its own pairs and days
    from the log, so entries never need to expire.
    """
    day = epoch_day(F.col("ts"))
    request_days = F.explode(F.array(day, day + 1)).alias("day")
    requests_and_events = union_all(
        [
            requests.dropna().select("request_id", *USER_ITEM_KEY, "ts", request_days),
            deduplicate_events(feed).drop("received_at").withColumn("day", day),
        ]
    )
    table = outputs.table("outcomes")
    log_table = outputs.table("outcome_log")

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        current_batch = F.lit(batch_id).cast("long")
        log_table.append(
            batch_df.withColumn("batch", current_batch).sortWithinPartitions("day"),
            batch_id,
        )
        in_day_range = F.col("day").between(
            *batch_df.agg(F.min("day"), F.max("day")).first()
        )
        log_df = materialize(
            log_table.read(materialize_distinct_keys(batch_df, *_PAIR_DAY)).filter(
                in_day_range
            )
        )
        old_df = log_df.filter(F.col("batch") < current_batch)
        new_df = log_df.filter(F.col("batch") == current_batch)
        matches = materialize(
            tiled_range_join(new_df, log_df).union(tiled_range_join(old_df, new_df))
        )
        prediction = model.stars(fallback=True).alias("pred")
        columns = "request_id", "event_id", *USER_ITEM_KEY, "wait_seconds", "rating"
        table.append(
            model.narrowed_to(matches).attach(matches).select(*columns, prediction),
            batch_id,
        )

    return StreamJob(requests_and_events, table, write_batch)


def tiled_range_join(
    left_df: DataFrame, right_df: DataFrame, size: int = MATCHES_PER_TASK
) -> DataFrame:
    """Join each request in ``left_df`` to its pair's events in ``right_df`` within a day after it.

    To handle skew, both sides of a hot (user, item, day) key are salted into buckets. Each pair of
    request and event buckets is joined as a separate tile of at most about ``size`` comparisons.
    """
    requests = left_df.filter("request_id IS NOT NULL").select(
        "request_id", *_PAIR_DAY, "ts"
    )
    events = right_df.filter("event_id IS NOT NULL").select(
        "event_id", *_PAIR_DAY, "rating", F.col("ts").alias("rated_at")
    )
    n_buckets = salt_bucket_count(row_count(), isqrt(size))
    grid_sizes = (
        requests.groupBy(*_PAIR_DAY)
        .agg(n_buckets.alias("n_rows"))
        .join(events.groupBy(*_PAIR_DAY).agg(n_buckets.alias("n_columns")), _PAIR_DAY)
    )
    tile_key = [*_PAIR_DAY, "row", "column"]
    n_partitions = shuffle_partitions(left_df.sparkSession)

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        # An explicit partition count stops Spark from coalescing tiles, which are small until joined.
        return (
            lookup(df, grid_sizes, _PAIR_DAY, "inner")
            .select(
                *df.columns,
                salt_bucket(F.col(f"n_{salt_col}s"), id_col).alias(salt_col),
                explode_salt_buckets(F.col(f"n_{replica_col}s")).alias(replica_col),
            )
            .repartition(n_partitions, *tile_key)
        )

    return (
        salt_and_replicate(requests, "request_id", "row", "column")
        .join(salt_and_replicate(events, "event_id", "column", "row"), tile_key)
        .withColumn("wait_seconds", F.col("rated_at") - F.col("ts"))
        .filter(F.col("wait_seconds").between(0, DAY))
        .drop("row", "column")
    )


def _merge_daily_stats(daily_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per day, weighting error metrics by event count."""
    n = F.col("n_events")
    return daily_stats.groupBy("epoch_day").agg(
        F.sum(n).alias("n_events"),
        F.sum("n_cold").alias("n_cold"),
        (F.sum(n * F.col("mean_error")) / F.sum(n)).alias("mean_error"),
        F.sqrt(F.sum(n * F.pow("rmse", 2)) / F.sum(n)).alias("rmse"),
    )
