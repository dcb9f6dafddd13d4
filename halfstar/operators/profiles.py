"""Data profiling for ratings. All functions except :func:`audit` expect valid ratings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.catalogue import genre_labels
from halfstar.functions.stars import RATING_COLUMNS, is_in_rating_range
from halfstar.functions.time import rating_year
from halfstar.operators import kernels
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.grids import complete_grid
from halfstar.operators.joins import lookup, union_with_label


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return ``(rating, n_ratings, thousands)`` for each distinct rating value."""
    return ratings.groupBy("rating").agg(
        row_count().alias("n_ratings"), (row_count() / 1000).alias("thousands")
    )


def activity(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_ratings)`` for each user or item."""
    return ratings.groupBy(key).agg(row_count().alias("n_ratings"))


def activity_histogram(
    users: DataFrame, limits: tuple[int, int] = (10, 250), width: int = 10
) -> DataFrame:
    """Return ``(bin_center, n_users)`` for users whose ``n_ratings`` is within ``limits``.

    Bins are centred on multiples of ``width`` and include their upper edge.
    """
    n_ratings = F.col("n_ratings")
    bin_center = F.ceil((n_ratings - width / 2) / width) * width
    users_in_range = users.filter(n_ratings.between(*limits))
    return users_in_range.groupBy(bin_center.alias("bin_center")).agg(
        row_count().alias("n_users")
    )


def user_summary(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, n_ratings, n_items, mean_rating, first_ts, last_ts)`` for each user."""
    return ratings.groupBy("user_id").agg(
        row_count().alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_summary(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Return ``(item_id, listed, title, n_ratings, n_users, mean_rating, first_ts)`` per item.

    Items without ratings are included.
    """
    item_stats = ratings.groupBy("item_id").agg(
        row_count().alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
    )
    listed_items = films.select("item_id", F.lit(True).alias("listed"), "title")
    defaults = {"listed": False, "n_ratings": 0, "n_users": 0}
    return listed_items.join(item_stats, "item_id", "full").fillna(defaults)


def overview(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Return a one-row summary: counts, mean rating, share of whole-star ratings and time range."""
    item_stats = ratings.groupBy("item_id").agg(
        row_count().alias("n"),
        F.sum("rating").alias("stars"),
        F.count_if(F.col("rating") % 1 == 0).alias("n_whole"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    summary = item_stats.join(films, "item_id", "left").agg(
        _sum_or_zero(F.col("n")).alias("n_ratings"),
        row_count().alias("n_items"),
        F.count_distinct("genres").alias("n_genre_sets"),
        (F.sum("stars") / F.sum("n")).alias("mu"),
        (F.sum("n_whole") / F.sum("n")).alias("whole_star_share"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    n_users = ratings.agg(F.count_distinct("user_id")).scalar()
    return summary.select("n_ratings", n_users.alias("n_users"), *summary.columns[1:])


def genre_year_summary(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Return ``(genre, rating_year, n_ratings, n_users, mean_rating)`` per single genre and year.

    Each user belongs to exactly one block, so per-block distinct user counts can be summed
    without retaining the user IDs.
    """
    item_genres = films.select("item_id", genre_labels(F.col("genres")).alias("labels"))
    year = rating_year(F.col("ts")).alias("rating_year")
    ratings_with_year = ratings.select("user_id", "item_id", "rating", year)

    def aggregate_by_genre_year(df: DataFrame) -> DataFrame:
        return (
            lookup(df, item_genres, "item_id")
            .withColumn("genre", F.explode("labels"))
            .groupBy("genre", "rating_year")
            .agg(
                row_count().alias("n"),
                F.count_distinct("user_id").alias("n_users"),
                F.sum("rating").alias("stars"),
            )
        )

    schema = "genre string, rating_year long, n long, n_users long, stars double"
    return (
        UserBlocks(ratings_with_year, ratings_with_year.count())
        .reduce([item_genres], kernels.genre_audiences, aggregate_by_genre_year, schema)
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum("n_users").alias("n_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )


def set_sizes(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(split, n_rows, n_users, n_items, mean_rating)`` for each split, even if empty."""
    split_stats = (
        union_with_label("split", **splits)
        .groupBy("split")
        .agg(
            row_count().alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    split_keys = [{"split": name} for name in splits]
    return complete_grid(
        split_stats, split_keys, counts=["n_rows", "n_users", "n_items"]
    )


def row_counts(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(split, n_rows)`` for each split."""
    counts = {name: df.agg(row_count().alias("n_rows")) for name, df in splits.items()}
    return union_with_label("split", **counts).select("split", "n_rows")


def audit(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Check unfiltered ratings against the models' assumptions; return ``(check_name, n_rows)``.

    A single scan is rolled up from distinct rows to user-item pairs to items, and each data
    quality check is counted at the grain where it can be evaluated.
    """
    rating, n_rows = F.col("rating"), F.col("rows")
    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_item": F.isnull("item_id"),
        "null_rating": F.isnull(rating),
        "null_ts": F.isnull("ts"),
        "out_of_range": ~is_in_rating_range(rating),
        "not_half_star": is_in_rating_range(rating) & (rating % 0.5 != 0),
    }
    by_row = ratings.groupBy(*RATING_COLUMNS).agg(row_count().alias("rows"))
    by_row = by_row.withColumns(
        {name: F.when(failed, n_rows) for name, failed in row_checks.items()}
    )
    by_row = by_row.withColumn("repeated_row", n_rows - 1).drop("rating", "ts")

    has_both_keys = F.isnotnull("user_id") & F.isnotnull("item_id")
    by_pair = _sum_by(by_row, "user_id", "item_id")
    by_pair = by_pair.withColumn(
        "repeated_pair", F.when(has_both_keys, n_rows - 1)
    ).drop("user_id")

    listed_items = films.select("item_id", F.lit(True).alias("listed"))
    is_unlisted = F.isnotnull("item_id") & F.isnull("listed")
    by_item = _sum_by(by_pair, "item_id").join(listed_items, "item_id", "left")
    by_item = by_item.withColumn("unlisted_item", F.when(is_unlisted, n_rows)).drop(
        "item_id", "listed"
    )
    totals = _sum_by(by_item)
    return totals.unpivot([], totals.columns, "check_name", "n_rows")


def _sum_by(counts: DataFrame, *keys: str) -> DataFrame:
    totals = [
        _sum_or_zero(F.col(name)).alias(name)
        for name in counts.columns
        if name not in keys
    ]
    return counts.groupBy(*keys).agg(*totals)


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
