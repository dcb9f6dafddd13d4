"""Consecutive row numbering within groups that are too large for a single task."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count


def with_rank_within(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    tie_break_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each non-null value of ``group_col``.

    Each group is salted into about ``sqrt(n)`` hash buckets, where ``n`` is the total row count.
    Rows are numbered within their bucket and offset by a running total of the bucket sizes, so
    neither window sorts more than about ``sqrt(n)`` rows. The order is arbitrary but deterministic.
    ``df`` is read more than once, so it should be materialized.
    """
    bucket_cols = [group_col, "cell"]
    n_buckets = isqrt(df.count()) + 1
    salted_df = df.withColumn("cell", F.pmod(F.xxhash64(*order_cols), F.lit(n_buckets)))
    running_total = F.sum("n").over(Window.partitionBy(group_col).orderBy("cell"))
    offsets_df = (
        salted_df.groupBy(*bucket_cols)
        .agg(row_count().alias("n"))
        .select(*bucket_cols, (running_total - F.col("n")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(*order_cols, *tie_break_cols)
    )
    rank = (F.col("before") + row_number - 1).alias("rank")
    return salted_df.join(offsets_df, bucket_cols).select(*df.columns, rank)
