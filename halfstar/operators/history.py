"""Running totals that shuffle each row once and never sort a key's full history in one task.

Rows are packed and range-partitioned by time into blocks of similar size, and are not shuffled
again. For each total, a block sends its partial sum for a key to that key's task and receives the
prefix sum of the earlier blocks. Even a hot key therefore shuffles only one value per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators import parcels, tallies
from halfstar.operators.blocks import choose_block_count
from halfstar.operators.joins import union_all
from halfstar.operators.tallies import RunningTotal


def with_running_totals(
    df: DataFrame, steps: Sequence[RunningTotal], added_schema: str
) -> DataFrame:
    """Add each step's columns, computed from the rows with the same key and a smaller ``ts``.

    A step may read the columns of earlier steps. ``added_schema`` is the DDL schema of all added
    columns. Keys and timestamps must not be null. ``df`` is scanned three times.
    """
    # Tied timestamps can make a block twice its target size.
    n_blocks = max(choose_block_count(df.sparkSession, 2 * df.count()), 2)
    fractions = [i / n_blocks for i in range(1, n_blocks)]
    boundaries = (
        df.agg(F.percentile_approx("ts", fractions, 20 * n_blocks)).first()[0] or []
    )

    def group_by_block(packed: DataFrame):
        return packed.repartitionById(n_blocks, "block").groupBy("block")

    salted = df.withColumn("_salt", F.xxhash64(*df.columns))
    time_blocks = group_by_block(
        salted.mapInArrow(
            lambda batches: tallies.partition_by_time(batches, boundaries),
            parcels.PACKED_SCHEMA,
        )
    )

    def compute_next_offsets(offset_dfs: list[DataFrame]) -> DataFrame:
        active_steps = steps[: len(offset_dfs) + 1]

        def sum_block(block, offsets):
            return tallies.block_sums(block, offsets, active_steps, n_blocks)

        if offset_dfs:
            partial_sums = time_blocks.cogroup(
                group_by_block(union_all(offset_dfs))
            ).applyInArrow(sum_block, parcels.PACKED_SCHEMA)
        else:
            partial_sums = time_blocks.applyInArrow(
                lambda block: sum_block(block, None), parcels.PACKED_SCHEMA
            )
        return group_by_block(partial_sums).applyInArrow(
            lambda sums: tallies.compute_block_offsets(sums, boundaries),
            parcels.PACKED_SCHEMA,
        )

    offset_dfs = []
    for _ in steps:
        offset_dfs.append(compute_next_offsets(offset_dfs))
    return time_blocks.cogroup(group_by_block(union_all(offset_dfs))).applyInArrow(
        lambda block, offsets: tallies.apply_running_totals(block, offsets, steps),
        StructType([*df.schema.toNullable(), *StructType.fromDDL(added_schema)]),
    )
