"""Tests comparing joins and aggregations over user blocks with their plain Spark equivalents."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators import blocks
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark, monkeypatch):
    """Build 70 blocks of rows with null keys, where one user and one item each have a third of the rows."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    return materialize(
        spark.range(2800).selectExpr(
            "id AS row_key",
            "if(id % 3 = 0, 0, nullif(pmod(xxhash64(id), 500), 1)) AS user_id",
            "if(id % 3 = 1, 0, nullif(pmod(xxhash64(-id), 200), 2)) AS item_id",
        )
    )


def test_lookup_matches_left_join_and_keeps_each_user_in_one_partition(rows):
    items = rows.groupBy("item_id").agg(F.array(F.min("row_key")).alias("firsts"))
    users = rows.groupBy("user_id").count()
    items = items.filter("item_id IS NULL OR item_id % 2 = 0")
    users = users.filter("user_id < 9")
    expected_df = lookup(lookup(rows, items, "item_id"), users, "user_id")
    joined_df = UserBlocks(rows, 2800).lookup([items, users], expected_df.columns)
    joined_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    assert collect_sorted_rows(joined_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    user_partitions = collect_sorted_rows(
        joined_df.select("user_id", "task").distinct()
    )
    assert (
        len(user_partitions) == len(dict(user_partitions))
        and len({task for _, task in user_partitions}) > 64
    )


def test_reduce_falls_back_to_joins_only_for_skewed_users(rows):
    def aggregate_block(block, _):
        counts = block.group_by("user_id").aggregate([([], "count_all")])
        return counts.rename_columns({"count_all": "in_block"})

    def aggregate_df(df):
        return df.groupBy("user_id").count()

    items = rows.select("item_id").distinct()
    with UserBlocks(rows, 2800).kept() as user_blocks:
        actual = user_blocks.reduce(
            [items], aggregate_block, aggregate_df, "user_id long, in_block long"
        )
        actual = collect_sorted_rows(actual, "user_id", "in_block", "count")
    counts = collect_sorted_rows(aggregate_df(rows))
    assert actual == [
        (user, n, None) if n <= 10 else (user, None, n) for user, n in counts
    ]
