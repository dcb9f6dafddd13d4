"""Approximate statistics computed with mergeable sketches and bootstrap resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.time import rating_year
from halfstar.operators import kernels
from halfstar.operators.ranking import with_rank
from halfstar.sources.scratch import materialize

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def approx_yearly_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return yearly row counts with approximate yearly and cumulative distinct users and items.

    A single scan builds HyperLogLog sketches per year, which are merged for the cumulative counts.
    """
    yearly_sketches = ratings.groupBy(
        rating_year(F.col("ts")).alias("rating_year")
    ).agg(
        row_count().alias("n_ratings"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
    )
    window = Window.orderBy("rating_year")
    return yearly_sketches.select(
        "rating_year",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("items").alias("n_items"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).alias(
            "users_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("items").over(window)).alias(
            "items_to_date"
        ),
    )


def quantiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles per group as ``(group_col, pct, n_rows, value_col)``."""
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY)
    by_percent = F.map_from_arrays(F.lit(list(percents)).cast("array<long>"), estimates)
    return (
        df.groupBy(group_col)
        .agg(row_count().alias("n_rows"), by_percent.alias("by_percent"))
        .select(group_col, "n_rows", F.explode("by_percent").alias("pct", value_col))
        .select(group_col, "pct", "n_rows", value_col)
    )


def popular_items(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return ``(item_id, n_ratings, n_total)`` for items with at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those, so the long tail of items is never shuffled.
    """
    candidates = ratings.freqItems(["item_id"], min_share / 2).first()[0]
    candidate_id = F.when(F.col("item_id").isin(candidates), F.col("item_id"))
    counts = ratings.groupBy(candidate_id.alias("item_id")).agg(
        row_count().alias("n_ratings")
    )
    counts = counts.withColumn("n_total", F.sum("n_ratings").over(Window.partitionBy()))
    return counts.dropna().filter(F.col("n_ratings") / F.col("n_total") >= min_share)


def bootstrap_interval(
    df: DataFrame,
    prediction: Column,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 1,
    block_size: int = 8192,
) -> DataFrame:
    """Compute a confidence interval for the RMSE with a cluster bootstrap over users.

    Returns a single row ``(n_rows, n_users, rmse, rmse_low, rmse_high)``.

    A user's errors are correlated, so resampling individual rows would give too narrow an interval.
    Errors are aggregated per user, and each block of users computes its partial sums for every
    resample in its own task.
    """
    error = prediction - F.col("rating")
    user_errors = materialize(
        df.groupBy("user_id").agg(
            row_count().alias("n"), F.sum(error * error).alias("squared_error")
        )
    )
    n_users = user_errors.count()
    partial_sums = (
        with_rank(user_errors, ["user_id"])
        .withColumn("block", F.floor((F.col("rank") - 1) / block_size))
        .groupBy("block")
        .applyInArrow(
            lambda block: kernels.resample_block(
                block, n_users, block_size, n_resamples, seed
            ),
            "resample long, n double, squared_error double",
        )
    )
    rmse = F.sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse")
    tail = (1 - confidence) / 2
    bounds = (
        partial_sums.groupBy("resample")
        .agg(rmse)
        .agg(F.percentile("rmse", [tail, 1 - tail]))
    )
    n_rows = F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")
    return (
        user_errors.agg(n_rows, row_count().alias("n_users"), rmse)
        .withColumn("bounds", bounds.scalar())
        .withColumns({"rmse_low": F.col("bounds")[0], "rmse_high": F.col("bounds")[1]})
        .drop("bounds")
    )
