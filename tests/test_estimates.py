"""Check that estimates are within their stated error bounds of pandas reference values."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.operators import kernels
from halfstar.operators.estimates import bootstrap_interval
from tests.support import (
    compute_basic_predictions,
    parametrize_runs,
    to_sorted_tuples,
    usable,
)


def compute_errors(data_dir):
    rows = compute_basic_predictions(
        usable(data_dir), usable(data_dir, "probe_ratings")
    )
    return rows.assign(
        error=(rows.raw.clip(0, 5) - rows.rating).abs(), year=get_year(rows)
    )


def get_year(rows):
    return rows.ts // 31_536_000 + 1970


def assert_is_quantile(value, values, percentile):
    assert np.isclose(values, value, rtol=0, atol=1e-9).any()
    assert 100 * np.mean(values < value - 1e-9) <= percentile + 0.5
    assert 100 * np.mean(values <= value + 1e-9) >= percentile - 0.5


@parametrize_runs("approx_yearly_reach", "larger", "awkward")
def test_yearly_reach(run):
    ratings = usable(run.folder)
    years = get_year(ratings)
    result = to_sorted_tuples(run.result)
    assert {
        year: n_ratings for year, n_ratings, *_ in result
    } == years.value_counts().to_dict()
    for year, _, *estimated in result:
        windows = ratings[years == year], ratings[years <= year]
        exact = [
            window[key].nunique()
            for window in windows
            for key in ("user_id", "item_id")
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=3)


@parametrize_runs("approx_activity_quantiles", "larger", "awkward")
def test_activity_quantiles(run):
    result = to_sorted_tuples(run.result)
    ratings = usable(run.folder)
    assert (
        len({(kind, percentile) for kind, percentile, _ in result}) == len(result) == 12
    )
    for kind, percentile, value in result:
        assert_is_quantile(value, ratings[f"{kind}_id"].value_counts(), percentile)


@parametrize_runs("approx_error_quantiles", "larger", "awkward")
def test_error_quantiles(run):
    result = to_sorted_tuples(run.result)
    scored = compute_errors(run.folder)
    assert len(result) == 3 * scored.year.nunique()
    for year, percentile, n_rows, value in result:
        errors = scored.error[scored.year == year]
        assert n_rows == len(errors)
        assert_is_quantile(value, errors, percentile)


@parametrize_runs("bootstrap_rmse", "larger", "awkward")
def test_bootstrap_interval(run):
    (result,), scored = to_sorted_tuples(run.result), compute_errors(run.folder)
    user_stats = (
        (scored.error**2).groupby(scored.user_id).agg(["sum", "size"]).to_numpy()
    )
    assert result[:3] == pytest.approx(
        (len(scored), len(user_stats), np.sqrt(np.mean(scored.error**2)))
    )
    rng = np.random.default_rng(0)
    totals = np.array(
        [rng.choice(user_stats, len(user_stats)).sum(axis=0) for _ in range(4000)]
    )
    low, high = np.quantile(np.sqrt(totals[:, 0] / totals[:, 1]), [0.025, 0.975])
    assert result[3:] == pytest.approx((low, high), abs=(high - low) / 8)


def test_bootstrap_is_deterministic_across_partitionings(spark):
    df = spark.range(300).selectExpr("id % 100 AS user_id", "id % 7 / 2 AS rating")
    partitioned_dfs = df.repartition(1), df.repartition(5)
    results = [
        bootstrap_interval(input_df, F.lit(2.0), block_size=16).first()
        for input_df in partitioned_dfs
    ]
    assert results[0] == results[1]
    assert results[0].rmse_low < results[0].rmse < results[0].rmse_high


def test_block_sample_sizes_sum_to_user_count():
    sample_sizes = []
    for block_id, size in enumerate([10, 10, 10, 10, 3]):
        users = {"rank": range(size), "block": [block_id] * size, "n": [1] * size}
        block = pa.table({**users, "squared_error": [0.0] * size})
        sample_sizes.append(
            kernels.resample_block(block, 43, 10, 2000, seed=1)["n"].to_numpy()
        )
    assert set(np.sum(sample_sizes, axis=0)) == {43}
    assert np.mean(sample_sizes, axis=1) == pytest.approx([10, 10, 10, 10, 3], abs=0.25)
