"""Test that, with broadcasts disabled, joins split the partition of a key with 1/3 of the rows."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.models import additive
from halfstar.models.additive import FINAL_CONTEXT
from halfstar.models.fold_in import UserEffects
from halfstar.operators import current, joins
from halfstar.operators.elapsed import with_elapsed_buckets
from halfstar.operators.ranking import top_k
from halfstar.operators.sampling import with_stratified_sample
from halfstar.operators.splits import nested_splits
from halfstar.plans.profiles import rating_distribution
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize, scratch_folder
from halfstar.sources.tables import Table
from halfstar.streaming.job import StreamJob
from halfstar.streaming.serving import tiled_range_join
from tests.support import data_dir, settings

# Scale Spark's size thresholds down to match the test data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def ratings(spark):
    return materialize(
        spark.range(30_000, numPartitions=8).selectExpr(
            "id AS row_key",
            "if(id % 3 = 0, 0, pmod(xxhash64(id), 5000)) AS user_id",
            "if(id % 3 = 1, 0, pmod(xxhash64(-id), 2000)) AS item_id",
            "id % 11 / 2 AS rating",
            "id * 5000 AS ts",
        )
    )


def get_final_plan(df):
    with settings(df.sparkSession, SKEW_JOIN_CONF):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_skew_join_keys(df):
    skew_joins = "".join(
        line for line in get_final_plan(df).splitlines() if "skew=true" in line
    )
    return {key for key in ("user_id", "item_id") if key in skew_joins}


def test_joins_to_unmaterialized_aggregates_use_skew_join(ratings):
    assert get_skew_join_keys(with_elapsed_buckets(ratings)) == {"user_id", "item_id"}
    assert get_skew_join_keys(joins.warm_rows(ratings, ratings)) == {
        "user_id",
        "item_id",
    }


def test_scoring_uses_skew_join_even_when_followed_by_group_by_on_join_key(ratings):
    model = additive.fit(ratings, FINAL_CONTEXT)
    for variant in (model, model.anchored_on(ratings)):
        item_means_df = (
            variant.attach(ratings).groupBy("item_id").agg(F.avg(model.stars()))
        )
        assert get_skew_join_keys(item_means_df) == {"user_id", "item_id"}


def test_stateful_stream_micro_batches_use_skew_join(spark, ratings, tmp_path):
    ratings.write.parquet(str(tmp_path / "feed"))
    stream_df = spark.readStream.schema(ratings.schema).parquet(str(tmp_path / "feed"))
    model = additive.fit(ratings)
    skew_keys_per_batch = []
    job = StreamJob(
        stream_df.dropDuplicates(["row_key"]),
        Table(spark, str(tmp_path / "out")),
        lambda batch_df, _: skew_keys_per_batch.append(
            get_skew_join_keys(model.attach(batch_df))
        ),
    )
    job.start(availableNow=True).awaitTermination()
    assert skew_keys_per_batch == [{"user_id", "item_id"}]


def test_top_k_applies_partial_limit_before_shuffle(ratings):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_k(ratings, ["user_id"], ["ts"], 3)
    )


def test_sampled_flag_requires_no_shuffle(ratings):
    assert "Exchange" not in get_final_plan(with_stratified_sample(ratings, 0.1, "any"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_final_plan(rating_distribution(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(rating,-0.0)" in plan and "row_key" not in plan


def count_shuffled_rows(df):
    """Count the rows shuffled by the final plan of ``df`` with a 4 KB broadcast threshold."""

    def count_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        records_written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_subtree(children.apply(index)) for index in range(children.size())
        )
        return child_total + (
            records_written.get().value() if records_written.isDefined() else 0
        )

    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_small_batch_does_not_shuffle_large_tables(
    spark, ratings, tmp_path, monkeypatch
):
    batch_df = materialize(ratings.limit(5).withColumnRenamed("row_key", "event_id"))
    outputs = Outputs(spark, str(tmp_path))
    model = additive.fit(ratings)
    table = outputs.table("current", key=current.USER_ITEM_KEY)
    effects = UserEffects.open(model, outputs)
    current.load_ratings(table, ratings)
    shuffled_counts = [
        count_shuffled_rows(model.narrowed_to(batch_df).attach(batch_df))
    ]
    original_upsert = Table.upsert

    def upsert_spy(table, df):
        shuffled_counts.append(count_shuffled_rows(df))
        original_upsert(table, df)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    for _ in range(2):
        current.upsert_events(table, batch_df)
        effects.apply(batch_df)
    assert len(shuffled_counts) == 7 and max(
        shuffled_counts
    ) < 100 < 1000 < count_shuffled_rows(model.attach(batch_df))


def test_range_join_spreads_hot_key_across_tasks(spark):
    df = spark.range(600).selectExpr(
        "if(id % 2 = 0, id, null) AS request_id",
        "if(id % 2 = 1, id, null) AS event_id",
        "if(id < 200, 0, id div 2) AS user_id",
        *("0L AS item_id", "0L AS day", "id AS ts", "3D AS rating"),
    )
    matches = tiled_range_join(df, df, size=400)
    matches = matches.withColumn("task", F.spark_partition_id()).toPandas()
    hot_key_matches = matches[matches.user_id == 0]
    assert (
        len(matches.drop_duplicates(["request_id", "event_id"]))
        == len(matches)
        == 5050 + 200
    )
    assert hot_key_matches.task.value_counts().max() < len(hot_key_matches) / 2


def test_each_nested_split_reads_only_its_own_files(spark, ratings):
    scratch_dir = Path(urlparse(scratch_folder(spark, "any").path).path).parent
    files_before = set(scratch_dir.rglob("*.parquet"))
    splits = nested_splits(ratings)
    files = {
        name: {Path(urlparse(uri).path) for uri in splits[name].inputFiles()}
        for name in splits
    }
    for name, df in splits.items():
        assert (
            sum(pq.read_metadata(file).num_rows for file in files[name])
            == df.count()
            > 0
        )
        assert not re.search(r"Filter \(|Join|Union", get_final_plan(df))
    assert files["tune_fit"] | files["tune_eval"] <= files["train"] < files["dev"]
    # Each rating is stored exactly once, and no intermediate sampling hashes remain on disk.
    assert (
        set(scratch_dir.rglob("*.parquet")) - files_before
        == files["dev"] | files["holdout"]
    )
    assert splits["dev"].count() + splits["holdout"].count() == ratings.count()
