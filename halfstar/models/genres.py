"""Models that treat each genre of a film separately instead of the whole combination.

Functions that take a ``model`` expect one from :func:`fit_with_genre_labels`.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from halfstar.functions.aggregates import sql_array, row_count
from halfstar.functions.catalogue import genre_labels
from halfstar.functions.vectors import array_sum
from halfstar.models import additive
from halfstar.models.additive import DEFAULT_LAMBDA, AdditiveModel, ItemTotals
from halfstar.operators import kernels
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.joins import lookup
from halfstar.operators.progress import ConvergenceMonitor
from halfstar.operators.ridge import fit_label_weights
from halfstar.sources.scratch import IterationCheckpoint, materialize

HASHED_AXES = 4096
_MISPLACED_SHARE, _ROUNDING = 0.01, 1e-12

# K-means tolerance, in stars: a centroid that moves less than this has converged.
_SETTLED_STARS = 1e-3


def fit_with_genre_labels(
    ratings: DataFrame, films: DataFrame, lam: float = DEFAULT_LAMBDA
) -> AdditiveModel:
    """Fit item and user effects, storing each item's genres in the array column ``labels``."""
    model = additive.fit(ratings, lam=lam, films=films)
    labelled_items = model.items.withColumn(
        "labels", genre_labels(F.col("genres"))
    ).drop("genres")
    return replace(model, items=labelled_items)


def genre_residuals(
    model: AdditiveModel, ratings: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the residual count ``n`` and sum ``total`` per ``genre`` and ``group_cols``."""
    residuals = model.block_residuals(
        UserBlocks(ratings, model.n_ratings), [*group_cols, "labels"]
    )
    return _aggregate_by_genre(residuals, *group_cols)


def _aggregate_by_genre(residuals: DataFrame, *group_cols: str) -> DataFrame:
    return (
        residuals.withColumn("genre", F.explode("labels"))
        .groupBy(*group_cols, "genre")
        .agg(row_count().alias("n"), F.sum("residual").alias("total"))
    )


def with_genre_effects(model: AdditiveModel, ratings: DataFrame) -> AdditiveModel:
    """Add ``n_genres`` and ``b_g``, the mean effect of an item's genres, to the model's items."""
    genre_totals = materialize(genre_residuals(model, ratings))
    effect = F.col("total") / (F.col("n") + model.lam)
    per_item = (
        lookup(
            model.items.withColumn("genre", F.explode_outer("labels")),
            genre_totals,
            "genre",
        )
        .groupBy("item_id")
        .agg(
            F.count("genre").alias("n_genres"),
            F.coalesce(F.avg(effect), F.lit(0.0)).alias("b_g"),
        )
    )
    return replace(model, items=model.items.join(per_item, "item_id"))


def user_genre_preferences(model: AdditiveModel, ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, tastes)``, mapping each genre to the user's residual ``(n, total)``.

    Ratings are aggregated by genre first, so even the most active user has one entry per genre.
    """

    def aggregate_preferences(df: DataFrame) -> DataFrame:
        entries = F.collect_list(F.struct("genre", F.struct("n", "total")))
        per_genre = _aggregate_by_genre(model.residuals(df), "user_id")
        return per_genre.groupBy("user_id").agg(
            F.map_from_entries(entries).alias("tastes")
        )

    return UserBlocks(
        ratings.select("user_id", "item_id", "rating"), model.n_ratings
    ).reduce(
        [
            model.items.select("item_id", "b_i", "labels"),
            model.users.select("user_id", "b_u"),
        ],
        partial(kernels.genre_tastes, mu=model.mu),
        aggregate_preferences,
        "user_id long, tastes map<string, struct<n: long, total: double>>",
    )


def with_genre_preferences(rows: DataFrame, tastes: DataFrame) -> DataFrame:
    """Add ``tastes``: the user's :func:`user_genre_preferences` entry for each of ``labels``."""
    return lookup(rows, tastes, "user_id").withColumn(
        "tastes", lookup_genre_preferences()
    )


def lookup_genre_preferences() -> Column:
    """Look up each of the row's ``labels`` in the user's ``tastes`` map."""
    return F.transform("labels", lambda genre: F.try_element_at(F.col("tastes"), genre))


def mean_over_genres(metric: Callable[[Column, Column], Column]) -> Column:
    """Average ``metric(n, total)`` over a row's ``tastes``, or return 0 if its item has no genre.

    ``n`` and ``total`` are both 0 for a genre that the user has not rated.
    """

    def compute_metric(entry: Column) -> Column:
        return metric(
            F.coalesce(entry["n"], F.lit(0)), F.coalesce(entry["total"], F.lit(0.0))
        )

    return array_sum(F.transform("tastes", compute_metric)) / F.greatest(
        F.size("tastes"), F.lit(1)
    )


def fit_genre_weights(
    ratings: DataFrame, films: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``(genre, n_ratings, weight)`` from a ridge regression of ``rating - mu`` on genres.

    Ratings with the same genres have the same features, so the regression runs on one weighted
    row per combination.
    """
    labels = F.array_sort(genre_labels(F.col("genres"))).alias("labels")
    combinations = (
        ItemTotals.of(ratings)
        .table.join(films, "item_id")
        .groupBy(labels)
        .agg(
            F.sum("item_n").alias("n"),
            (F.sum("item_excess") / F.sum("item_n")).alias("target"),
        )
    )
    return fit_label_weights(combinations, lam).toDF("genre", "n_ratings", "weight")


def taste_segments(
    model: AdditiveModel, ratings: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster users by their regularized genre preferences with k-means.

    Returns ``(user_id, n_ratings, segment, distance)``, where ``distance`` is to the segment's
    centroid. Spark ML computes the initial segments on genres hashed to a fixed number of
    dimensions. These are then checked, and refined if needed, on the unhashed genres until at most
    1% of users are closer to another segment's centroid.
    """
    preference = (F.col("sums.total") / (F.col("sums.n") + model.lam)).alias("taste")
    sums = user_genre_preferences(model, ratings).select(
        "user_id", F.explode("tastes").alias("genre", "sums")
    )
    tastes = materialize(sums.select("user_id", "genre", preference))
    users = model.users.select("user_id", F.col("user_n").alias("n_ratings"))
    if tastes.isEmpty():
        return users.withColumns(
            {"segment": F.lit(0).cast("long"), "distance": F.lit(0.0)}
        )

    checkpoint = IterationCheckpoint(ratings.sparkSession)
    monitor = ConvergenceMonitor("the segmentation")
    assignments = checkpoint.store(
        _initialize_segments(users, tastes, n_segments, seed)
    )
    assigned_sq_dist = F.col("squares")[F.col("segment")]
    min_sq_dist = F.array_min("squares")
    while True:
        assignments = checkpoint.store(
            _with_squared_distances(assignments, tastes, n_segments)
        )
        metrics = F.avg(
            (min_sq_dist < assigned_sq_dist - _ROUNDING).cast("int")
        ), F.sum(assigned_sq_dist)
        misassigned_fraction, inertia = assignments.agg(*metrics).first()
        if misassigned_fraction <= _MISPLACED_SHARE:
            distance = F.sqrt(F.greatest(assigned_sq_dist, F.lit(0.0))).alias(
                "distance"
            )
            return assignments.select(*users.columns, "segment", distance)
        monitor.record(inertia)
        nearest_segment = (F.array_position("squares", min_sq_dist) - 1).alias(
            "segment"
        )
        assignments = assignments.select(*users.columns, nearest_segment)


def _initialize_segments(
    users: DataFrame, tastes: DataFrame, n_segments: int, seed: int
) -> DataFrame:
    feature_index = F.pmod(F.xxhash64("genre"), F.lit(HASHED_AXES)).alias("axis")
    entries = (
        tastes.groupBy("user_id", feature_index)
        .agg(F.sum("taste").alias("taste"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "taste"))).alias("entries"))
    )
    vector = _sparse_vector(HASHED_AXES, F.coalesce("entries", F.array())).alias(
        "features"
    )
    vectors = materialize(
        users.join(entries, "user_id", "left").select(*users.columns, vector)
    )
    kmeans_model = KMeans(k=n_segments, seed=seed, maxIter=200, tol=_SETTLED_STARS).fit(
        vectors
    )
    return kmeans_model.transform(vectors).selectExpr(
        *users.columns, "bigint(prediction) AS segment"
    )


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse ML vector through its JSON form, which keeps the work in the JVM."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["axis"].alias("indices"),
        entries["taste"].alias("values"),
    ).alias("vector")
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def _with_squared_distances(
    assignments: DataFrame, tastes: DataFrame, n_segments: int
) -> DataFrame:
    """Add ``squares``: the squared distance to each centroid, or null for an empty segment.

    Centroids are stored in a table keyed by genre, so users join only to the genres they rated.
    """
    segments = range(n_segments)
    sizes = dict(assignments.groupBy("segment").count().collect())
    mean = sql_array(
        f"sum(if(segment = {s}, taste, 0)) / {sizes.get(s, 'null')}" for s in segments
    )
    centroids = materialize(
        lookup(tastes, assignments, "user_id").groupBy("genre").agg(mean.alias("mean"))
    )
    sq_norms = centroids.agg(
        sql_array(f"sum(pow(mean[{s}], 2))" for s in segments)
    ).first()[0]
    offset = sql_array(f"sum(taste * (taste - 2 * mean[{s}]))" for s in segments)
    user_offsets = (
        lookup(tastes, centroids, "genre")
        .groupBy("user_id")
        .agg(offset.alias("change"))
    )
    sq_dists = [
        F.coalesce(F.col("change")[s], F.lit(0.0)) + sq_norms[s] for s in segments
    ]
    joined = assignments.join(user_offsets, "user_id", "left")
    return joined.select(*assignments.columns, F.array(*sq_dists).alias("squares"))
