"""Item age and user tenure: the time since an item's or a user's first rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.time import MONTH, age_bucket, tenure_bucket
from halfstar.operators.joins import lookup

_FIRST_TS_COLUMNS = {"item_id": "item_first_ts", "user_id": "user_first_ts"}


def first_timestamps(rows: DataFrame, key: str) -> DataFrame:
    """Return the earliest timestamp per ``key``, as ``item_first_ts`` or ``user_first_ts``.

    Callers join this aggregate back, since a window would skew a popular item's rows into one task.
    """
    return rows.groupBy(key).agg(F.min("ts").alias(_FIRST_TS_COLUMNS[key]))


def rebase_first_timestamps(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the keys in ``rows`` and recompute its first timestamps from ``rows``."""
    return first_timestamps(rows, key).join(table.drop(_FIRST_TS_COLUMNS[key]), key)


def item_age(period: int | Column = MONTH) -> Column:
    return age_bucket(F.col("ts"), F.col("item_first_ts"), period)


def user_tenure(period: int | Column = MONTH) -> Column:
    return tenure_bucket(F.col("ts"), F.col("user_first_ts"), period)


def with_elapsed_buckets(rows: DataFrame) -> DataFrame:
    """Add ``item_age`` and ``user_tenure``, measured from the first ratings within ``rows``."""
    joined_df = rows
    for key in _FIRST_TS_COLUMNS:
        joined_df = lookup(joined_df, first_timestamps(rows, key), key)
    return joined_df.select(
        *rows.columns, item_age().alias("item_age"), user_tenure().alias("user_tenure")
    )
