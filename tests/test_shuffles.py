"""Test what jobs shuffle when inputs are treated as large, and that results are unchanged."""

from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from halfstar.cli import jobs
from halfstar.models import additive
from halfstar.models.as_of import with_point_in_time_effects
from halfstar.operators import blocks, parcels
from halfstar.sources.dataset import Dataset
from tests.support import assert_same_rows, run_sql, settings, write_tables
from tests.test_jobs_match_sql import get_job_sql

N_RATINGS, N_USERS = 4000, 600


@dataclass(frozen=True)
class Shuffle:
    columns: list[str]
    n_rows: int


def find_shuffles(node):
    """Yield the shuffles in an executed plan, counting each reused exchange once."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from find_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from find_shuffles(node.plan())
    elif name == "Exchange":
        n_rows = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(list(node.schema().fieldNames()), n_rows)
    children = node.children()
    for index in range(children.size()):
        yield from find_shuffles(children.apply(index))


def filter_shuffles_by_columns(shuffles, *columns):
    return [shuffle for shuffle in shuffles if set(columns) <= set(shuffle.columns)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write random ratings with Zipf-distributed item popularity and return their directory."""
    rng = np.random.default_rng(1)
    received_at = datetime(2024, 1, 1, tzinfo=UTC)

    def make_ratings(n_rows, n_users):
        users = rng.integers(n_users, size=n_rows)
        items = rng.zipf(1.2, n_rows) % 500
        stars = rng.integers(1, 11, n_rows) / 2
        timestamps = rng.integers(10**8, size=n_rows)
        return list(
            zip(
                range(n_rows),
                *(values.tolist() for values in (users, items, stars, timestamps)),
            )
        )

    return write_tables(
        tmp_path_factory.mktemp("shuffles"),
        ratings=make_ratings(N_RATINGS, N_USERS),
        probe_ratings=make_ratings(1000, N_USERS + 30),
        rating_feed=[(*row, received_at) for row in make_ratings(1000, N_USERS + 30)],
    )


@pytest.fixture
def shuffles_of(spark, folder, monkeypatch):
    """Return a function that runs a job, checks its output and returns its shuffles.

    The job runs with a small block size and automatic broadcast joins disabled.
    """
    dataframe_cls, shuffles = type(spark.range(0)), []
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        rows = original_collect(df)
        shuffles.extend(find_shuffles(df._jdf.queryExecution().executedPlan()))
        return rows

    def write_spy(writer, *args, **options):
        collect_spy(writer._df.select("*"))
        original_write(writer, *args, **options)

    def run_job(name, ignored_columns=()):
        job, sql = jobs()[name], get_job_sql(name)
        expected = run_sql(sql, folder) if sql else job(spark, folder).toArrow()
        monkeypatch.setattr(blocks, "BLOCK_ROWS", N_RATINGS // 4)
        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = job(spark, folder)
            actual = result_df.toArrow()
        assert_same_rows(
            actual.drop_columns(ignored_columns), expected.drop_columns(ignored_columns)
        )
        return [
            *shuffles,
            *find_shuffles(result_df._jdf.queryExecution().executedPlan()),
        ]

    return run_job


def test_refit_drift_shuffles_ratings_once_per_fit(shuffles_of):
    shuffles = shuffles_of("refit_drift")
    assert len(filter_shuffles_by_columns(shuffles, "parcel")) == 2
    assert not filter_shuffles_by_columns(shuffles, "user_id", "sum")


def test_fit_handles_user_whose_ratings_exceed_block_size(spark, folder, monkeypatch):
    skewed_user_id = F.expr("if(row_key % 2 = 0, 0, user_id)")
    ratings_df = Dataset(spark, folder).ratings.withColumn("user_id", skewed_user_id)
    expected = additive.fit(ratings_df, additive.FINAL_CONTEXT).levels().toArrow()
    monkeypatch.setattr(blocks, "BLOCK_ROWS", N_RATINGS // 4)
    assert_same_rows(
        additive.fit(ratings_df, additive.FINAL_CONTEXT).levels().toArrow(), expected
    )


def test_daily_rmse_does_not_shuffle_events_by_item(shuffles_of):
    assert not filter_shuffles_by_columns(
        shuffles_of("stream_daily_rmse"), "item_id", "rating", "b_u"
    )


def test_refit_and_promote_shuffles_ratings_once_per_model(shuffles_of):
    assert (
        len(filter_shuffles_by_columns(shuffles_of("refit_and_promote"), "parcel")) == 2
    )


def test_serialization_compresses_constant_bytes():
    timestamps = 1_700_000_000 + np.random.default_rng(1).integers(
        1 << 24, size=200_000
    )
    assert len(parcels.serialize_rows(pa.table({"ts": timestamps}))) < 3.3 * len(
        timestamps
    )


@pytest.mark.parametrize("first", [0, 1, 4, 5])
def test_serialization_round_trip_preserves_nulls_and_extreme_ids(first):
    ids = [7, None, -(2**63), 2**63 - 1, -1]
    table = pa.table(
        {"id": ids, "ids": [[n] for n in ids], "text": list(map(str, ids))}
    )[first:]
    assert parcels.unpack(pa.table({"parcel": [parcels.serialize_rows(table)]})).equals(
        table
    )


def test_refine_lambda_does_not_shuffle_per_user_grids(shuffles_of):
    shuffles = shuffles_of("refine_lambda", ["lam"])
    assert not filter_shuffles_by_columns(
        shuffles, "user_excess"
    ) + filter_shuffles_by_columns(shuffles, "user_id", "sum")


def test_anchor_comparison_does_not_shuffle_ratings_joined_with_effects(shuffles_of):
    assert not filter_shuffles_by_columns(
        shuffles_of("anchor_comparison"), "item_id", "rating", "b_u"
    )


def test_model_comparison_shuffles_no_per_user_grids_and_few_unpacked_ratings(
    shuffles_of,
):
    shuffles = shuffles_of("model_comparison")
    assert not filter_shuffles_by_columns(shuffles, "user_id", "sum")
    assert (
        sum(
            shuffle.n_rows
            for shuffle in filter_shuffles_by_columns(shuffles, "item_id", "rating")
        )
        < N_RATINGS / 4
    )


def test_error_by_support_does_not_shuffle_held_out_ratings_by_item(shuffles_of):
    assert not filter_shuffles_by_columns(
        shuffles_of("error_by_support"), "item_id", "rating"
    )


def test_as_of_effects_does_not_shuffle_individual_ratings(shuffles_of):
    assert (
        sum(shuffle.n_rows for shuffle in shuffles_of("as_of_effects")) < N_RATINGS / 4
    )


def test_ratings_with_hot_timestamp_are_spread_across_partitions_without_leakage(
    spark, tmp_path, monkeypatch
):
    timestamps = [-(2**62), *range(499), *[250] * 1499, 2**62]
    rows = [
        (n, n % 7 - 3, n % 11 * 2**40, n % 50 / 10, ts)
        for n, ts in enumerate(timestamps)
    ]
    folder = write_tables(tmp_path, ratings=rows)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 400)
    actual = with_point_in_time_effects(Dataset(spark, folder).ratings)
    actual = actual.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(
        actual.drop_columns("task"), run_sql(get_job_sql("as_of_effects"), folder)
    )
    assert np.bincount(actual["task"]).max() <= 400


def test_effect_significance_does_not_shuffle_ratings_joined_with_effects(shuffles_of):
    assert not filter_shuffles_by_columns(
        shuffles_of("effect_significance"), "item_id", "rating", "b_u"
    )


def test_blending_filters_warm_rows_without_shuffling_them_by_item(shuffles_of):
    assert not filter_shuffles_by_columns(
        shuffles_of("blend_effect_weights"), "item_id", "rating"
    )
