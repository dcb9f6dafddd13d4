"""Top-k selection and global ranking without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.sources.scratch import materialize

SCORE_DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """Round a score so that floating-point summation order cannot break a tie."""
    return F.round(score, SCORE_DECIMALS)


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    ranked = df.withColumn("rank", row_number).filter(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based ``rank``. ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only one count per
    partition is collected, to compute the offsets that convert those numbers to global ranks.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_number"), row_count()).collect()
    )

    offsets = [0] * (
        max((partition for partition, _, _ in partition_stats), default=0) + 1
    )
    next_rank = 1
    for partition, first_id, n_rows in sorted(partition_stats):
        offsets[partition] = next_rank - first_id
        next_rank += n_rows
    rank = F.col("_number") + F.lit(offsets)[F.col("_partition")]
    return sorted_df.select(*df.columns, rank.alias("rank"))
