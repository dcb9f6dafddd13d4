"""Test models with no closed form in SQL for optimality (against NumPy) and holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from halfstar.models import genres
from halfstar.models.interactions import FeatureModel
from halfstar.models.joint import fit_jointly
from halfstar.operators.progress import ConvergenceMonitor
from halfstar.operators.ridge import fit_label_weights
from halfstar.plans import diagnostics_sql
from halfstar.plans.genres import taste_segments
from halfstar.sources.dataset import Dataset
from tests.conftest import JobRun
from tests.support import (
    LAMBDA,
    compute_basic_predictions,
    make_ratings_df,
    rmse,
    collect_sorted_rows,
    run_sql,
    parametrize_runs,
    shrunk,
    to_sorted_tuples,
    usable,
)


def one_hot_encode_genres(data_dir, ratings):
    """Return one row per rating, with a 0/1 indicator column for each genre of the rated films."""
    genre_strings = (
        pd.read_parquet(f"{data_dir}/films.parquet").set_index("item_id").genres
    )
    return ratings.item_id.map(genre_strings).fillna("").str.get_dummies("|")


@parametrize_runs("joint_effects", "sample", "awkward")
def test_joint_effects_are_coordinate_wise_optimal(run):
    fitted = run.result.to_pandas().set_index(["kind", "id"])
    ratings = usable(run.folder)
    for kind, other in [("item", "user"), ("user", "item")]:
        residuals = (
            ratings.rating
            - ratings.rating.mean()
            - ratings[f"{other}_id"].map(fitted.b[other])
        )
        assert (
            fitted.n[kind].to_dict() == ratings[f"{kind}_id"].value_counts().to_dict()
        )
        assert (
            shrunk(residuals, ratings[f"{kind}_id"]) - fitted.b[kind]
        ).abs().max() <= 0.001
    assert run.outputs.read("convergence").first().converged


def test_joint_fit_reports_non_convergence(spark, folders):
    fit = fit_jointly(Dataset(spark, folders["awkward"]).ratings, max_iterations=1)
    assert not fit.converged and fit.gap > 0.001


def test_joint_fit_converges_quickly_with_skewed_user_item_pair(spark, folders):
    ratings = Dataset(spark, folders["sample"]).ratings
    linking_rows = [(0, -1, row.item_id, 5.0, 0) for row in ratings.take(5)]
    skewed_df = make_ratings_df(spark, linking_rows + [(0, -1, -1, 1.0, 0)] * 4000)
    assert fit_jointly(ratings.union(skewed_df), max_iterations=12).converged


@parametrize_runs("refine_lambda", "sample", "awkward")
def test_refined_lambda_is_no_worse_than_fine_grid_search(run):
    ratings = usable(run.folder)
    probe = usable(run.folder, "probe_ratings")

    def compute_probe_rmse(lam):
        rows = compute_basic_predictions(ratings, probe, lam)
        return rmse(rows.raw, rows.rating)

    result = run.result.to_pandas().squeeze()
    assert (
        result.n_rows == len(compute_basic_predictions(ratings, probe))
        and 0 <= result.lam <= 10
    )
    assert result.rmse == pytest.approx(compute_probe_rmse(result.lam), abs=1e-12)
    assert result.rmse <= min(map(compute_probe_rmse, np.linspace(0, 10, 201))) + 1e-12


@parametrize_runs("blend_effect_weights", "sample", "awkward")
def test_blend_weights_match_least_squares_solution(run):
    rows = run_sql(diagnostics_sql.EXPLAIN_PREDICTIONS, run.folder).to_pandas().dropna()
    terms = rows.assign(intercept=1)[["intercept", "b_i", "b_u", "b_f", "b_d"]]
    expected = dict(zip(terms, np.linalg.lstsq(terms, rows.rating)[0]))
    result = to_sorted_tuples(run.result)
    assert {term: weight for term, _, weight in result} == pytest.approx(
        expected, abs=1e-8
    )
    assert {n_rows for _, n_rows, _ in result} == {len(rows)}


@parametrize_runs("genre_regression", "sample", "awkward")
def test_genre_weights_match_ridge_solution(run):
    ratings = usable(run.folder)
    indicators = one_hot_encode_genres(run.folder, ratings)
    gram = indicators.T @ indicators + LAMBDA * np.eye(indicators.shape[1])
    expected = np.linalg.solve(
        gram, indicators.T @ (ratings.rating - ratings.rating.mean())
    )
    result = run.result.to_pandas().set_index("genre")
    assert result.n_ratings.to_dict() == indicators.sum().to_dict()
    assert result.weight.to_dict() == pytest.approx(
        dict(zip(indicators, expected)), abs=1e-8
    )


@parametrize_runs("taste_segments", "sample", "awkward")
def test_taste_segments_are_compact_and_stable(run):
    ratings = compute_basic_predictions(usable(run.folder), usable(run.folder))
    indicators = one_hot_encode_genres(run.folder, ratings)
    residual_sums = (
        indicators.mul(ratings.rating - ratings.raw, axis=0)
        .groupby(ratings.user_id)
        .sum()
    )
    user_vectors = residual_sums / (indicators.groupby(ratings.user_id).sum() + LAMBDA)

    result = run.result.to_pandas().set_index("user_id").sort_index()

    assert result.n_ratings.to_dict() == ratings.user_id.value_counts().to_dict()
    assert set(result.segment) == set(range(6))
    centroids = user_vectors.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(user_vectors.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, np.choose(result.segment, distances.T), atol=1e-7
    )
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.95
    assert (result.distance**2).sum() <= 0.9 * (
        (user_vectors - user_vectors.mean()) ** 2
    ).sum().sum()


def test_feature_model_predicts_all_warm_rows_without_rating_column(spark, folders):
    data_dir = folders["awkward"]
    data = Dataset(spark, data_dir)
    model = FeatureModel.fit(data.ratings, data.films)
    rows = model.predict(data.probe.drop("rating")).toPandas().sort_values("row_key")
    expected = compute_basic_predictions(
        usable(data_dir), usable(data_dir, "probe_ratings")
    )
    np.testing.assert_allclose(
        rows.base_pred, expected.sort_values("row_key").raw.clip(0, 5)
    )
    assert rows.pred.between(0, 5).all()
    assert (rows.groupby(["user_id", "item_id", "ts"]).pred.nunique() == 1).all()


def test_ridge_is_exact_when_label_count_exceeds_block_size(spark):
    rng = np.random.default_rng(0)
    indicators = rng.random((80, 30)) < np.where(np.arange(30) < 5, 0.5, 0.02)
    counts = rng.integers(1, 9, 80)
    targets = rng.normal(size=80)
    labels = [[f"{n:02}" for n in np.flatnonzero(row)] for row in indicators]
    examples = spark.createDataFrame(
        pa.table({"labels": labels, "n": counts, "target": targets})
    )
    weighted = indicators.T * counts
    expected = np.linalg.solve(
        weighted @ indicators + LAMBDA * np.eye(30), weighted @ targets
    )
    actual = dict(
        collect_sorted_rows(
            fit_label_weights(examples, LAMBDA, block_labels=20), "label", "weight"
        )
    )
    assert len(actual) == indicators.any(axis=0).sum() > 20
    assert actual == pytest.approx(
        {label: expected[int(label)] for label in actual}, abs=1e-9
    )


def test_segments_converge_despite_genre_hash_collisions(spark, folders, monkeypatch):
    monkeypatch.setattr(genres, "HASHED_AXES", 2)
    result = taste_segments(spark, folders["awkward"]).toArrow()
    test_taste_segments_are_compact_and_stable(JobRun(folders["awkward"], None, result))


def test_convergence_monitor_raises_on_stall():
    monitor = ConvergenceMonitor("the fit")
    for step in range(1, 1000):
        monitor.record(1 / step)
    with pytest.raises(ArithmeticError, match="the fit has stalled"):
        for _ in range(100):
            monitor.record(1.0)
