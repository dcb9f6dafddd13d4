"""Many-to-one joins from ratings to lookup tables with one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to ``table`` using null-safe equality.

    No broadcast hint is set. Spark broadcasts ``table`` if its size is under the session's
    threshold. Otherwise, both sides are shuffled and adaptive query execution splits the partition
    of a hot key across multiple tasks.

    Spark's skew join optimization requires a dedicated shuffle on both sides, and under plain
    equality a table produced by ``groupBy(key)`` would not need one. Null-safe equality partitions
    by a different expression, so such a table is shuffled too and the optimization still applies.
    For the same reason, combine tables that share a key first instead of chaining lookups.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    aliases = {name: f"_table_{name}" for name in join_keys}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    if where is not None:
        condition.append(where)
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize_distinct_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Materialize a batch's distinct keys so Spark knows if they are small enough to broadcast.

    Spark cannot broadcast the left side of a left join, so joining even a tiny batch to a large
    table shuffles that table. Filtering the table to the batch's keys first avoids that.
    """
    return materialize(rows.select(*key).distinct())


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def union_with_label(label: str, **parts: DataFrame) -> DataFrame:
    """Apply :func:`union_all`, recording each input's name in the ``label`` column."""
    return union_all(df.withColumn(label, F.lit(name)) for name, df in parts.items())


def join_film_metadata(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to each rating; both are null for items not in ``films``."""
    return lookup(ratings, films.select("item_id", "title", "genres"), "item_id")


def warm_rows(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Return the rows whose user and item both occur in ``training``, not necessarily together."""
    for key in ("item_id", "user_id"):
        rows = lookup(rows, training.select(key).distinct(), key, "left_semi")
    return rows


def cold_rows(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Return the cold-start rows that :func:`warm_rows` excludes, with a ``reason`` column."""
    columns = rows.columns
    for key in ("item_id", "user_id"):
        known_keys = (
            training.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))
        )
        rows = lookup(rows, known_keys, key)
    new_user = F.col("_known_user_id").isNull()
    new_item = F.col("_known_item_id").isNull()
    reason = cold_start_status(new_user, new_item).alias("reason")
    return rows.filter(new_user | new_item).select(*columns, reason)


def cold_start_status(new_user: Column, new_item: Column) -> Column:
    """Classify a row as ``both_new``, ``new_user``, ``new_item`` or ``warm``."""
    return (
        F.when(new_user & new_item, "both_new")
        .when(new_user, "new_user")
        .when(new_item, "new_item")
        .otherwise("warm")
    )
