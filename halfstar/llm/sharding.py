"""Split documents into size-balanced shards using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the currently least-loaded shard. Groups of equal size are
interchangeable, so the scheduler needs only the size histogram, which has fewer than
``sqrt(2 * total bytes)`` rows. Groups are then joined to the plan by size and rank within size.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.corpus import document_key, sanitize_text, unique_column_name
from halfstar.llm.ranks import with_rank_within
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

ROW_OVERHEAD = 8

# The plan's join key includes a bucket of this many ranks, so a very common size causes no skew.
RANKS_PER_KEY = 256

_PLAN_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "first_rank": pa.int64(),
        "end_rank": pa.int64(),
        "shard": pa.int32(),
    }
)


def assign_shards(docs: DataFrame, n_shards: int, together: str = "text") -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Rows with the same value in the ``together`` column go to the same shard; null is treated as
    the empty string. A row's size is its text's UTF-8 length plus 8, so null or empty text has
    size 8 and checksum 0. Slots are consecutive from 0 within each shard, and duplicate rows each
    get their own. Ties between equally loaded shards go to the lowest shard number. No shard
    exceeds the least-loaded one by more than its own smallest group, so only a group larger than
    the average shard size can cause skew.
    """
    return _assign_shards_and_slots(docs, n_shards, together).select(
        "doc.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, together: str = "text"
) -> None:
    """Write ``docs`` and their ``slot`` to a new ``output_dir``, partitioned as ``shard=N``.

    Each shard is written by multiple tasks; reading its files in name order gives slot order. The
    input is materialized once with a unique row id, so rows with duplicate id and text keep their
    own values. Input columns named ``shard`` or ``slot`` are replaced.
    """
    row_id_col = unique_column_name("number", docs)
    rows_df = materialize(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
    assignments_df = _assign_shards_and_slots(
        rows_df, n_shards, together, row_id_col
    ).select(row_id_col, "shard", "slot")
    sharded_df = (
        rows_df.drop("shard", "slot").join(assignments_df, row_id_col).drop(row_id_col)
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _assign_shards_and_slots(
    docs: DataFrame, n_shards: int, together: str, *passthrough_cols: str
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    rows_df = materialize(
        docs.select(
            *passthrough_cols,
            document_key(together),
            F.xxhash64(F.coalesce(F.col(together).cast("string"), F.lit(""))).alias(
                "group"
            ),
            (F.octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD).alias("size"),
            F.crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        )
    )
    groups_df = materialize(rows_df.groupBy("group").agg(F.sum("size").alias("size")))
    sharded_df = materialize(
        lookup(rows_df, schedule_groups(groups_df, n_shards), "group", "inner")
    )
    return with_rank_within(
        sharded_df, "shard", ["doc"], passthrough_cols
    ).withColumnRenamed("rank", "slot")


def schedule_groups(groups_df: DataFrame, n_shards: int) -> DataFrame:
    """Return ``(group, shard)`` for a materialized ``(group, size)`` table with positive sizes."""
    plan_df = (
        groups_df.groupBy("size")
        .agg(row_count().alias("n"))
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
        .mapInArrow(
            partial(_plan_shard_ranges, n_shards=n_shards),
            "size long, first_rank long, end_rank long, shard int",
        )
    )
    in_range = (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    bucket_size = RANKS_PER_KEY
    ranked_df = with_rank_within(groups_df, "size", ["group"]).selectExpr(
        "*", f"rank div {bucket_size} AS lot"
    )
    buckets_expr = f"explode(sequence(first_rank div {bucket_size}, (end_rank - 1) div {bucket_size})) AS lot"
    return ranked_df.join(
        plan_df.selectExpr("*", buckets_expr), ["size", "lot"]
    ).filter(in_range)["group", "shard"]


def _plan_shard_ranges(
    histogram: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rank range assigned to each shard for each group size, largest size first."""
    heap = [(0, shard) for shard in range(n_shards)]
    for batch in histogram:
        ranges = []
        for size, n_groups in zip(
            batch["size"].to_pylist(), batch["n"].to_pylist(), strict=True
        ):
            counts = assign_to_least_loaded(heap, size, n_groups)
            for shard, end in enumerate(accumulate(counts)):
                if counts[shard]:
                    ranges.append((size, end - counts[shard], end, shard))
        yield pa.RecordBatch.from_struct_array(
            pa.array(ranges, pa.struct(_PLAN_SCHEMA))
        )


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, n_groups: int
) -> list[int]:
    """Assign equal-sized groups to a ``(load, shard)`` heap in place; return the count per shard.

    Equivalent to ``n_groups`` individual greedy assignments. Groups that fit entirely below the
    water-filling level (the load reached if groups were divisible) are guaranteed to be assigned
    there, so they are added in bulk.
    """
    counts = [0] * len(heap)
    if n_groups > len(heap):
        cumulative_loads = accumulate(sorted(load for load, _ in heap))
        fill_level = min(
            (total + n_groups * size) // k
            for k, total in enumerate(cumulative_loads, 1)
        )
        for load, shard in heap:
            counts[shard] = max(fill_level - load, 0) // size
        heap[:] = sorted((load + counts[shard] * size, shard) for load, shard in heap)
    for _ in range(n_groups - sum(counts)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        counts[shard] += 1
    return counts
