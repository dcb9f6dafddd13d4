"""Test the side outputs that jobs write alongside their main result."""

import pyarrow.parquet as pq
import pytest

from halfstar.models.additive import AdditiveModel, load_or_fit
from halfstar.sources.dataset import Dataset
from tests import by_hand
from tests.support import rmse, collect_sorted_rows, parametrize_runs, usable


@parametrize_runs("model_final", "sample")
def test_final_model_is_saved_and_rmse_matches_stored_predictions(spark, run):
    (metrics,) = run.result.to_pylist()
    model = AdditiveModel.load(spark, run.outputs.path("model"))
    predictions = run.outputs.read("holdout_predictions").toPandas()
    assert [effect.name for effect in model.effects] == ["b_i", "b_u", "b_f", "b_d"]
    assert model.n_ratings + len(predictions) == len(usable(run.folder))
    assert rmse(predictions.pred, predictions.rating) == pytest.approx(metrics["rmse"])


@parametrize_runs("model_item", "awkward")
def test_writes_rmse_for_model_and_mean_baseline(run):
    rows = run.result.to_pandas()
    assert collect_sorted_rows(run.outputs.read("errors")) == [
        ("item", len(rows), len(rows), pytest.approx(rmse(rows.pred, rows.rating))),
        ("mean", len(rows), len(rows), pytest.approx(rmse(rows.mu, rows.rating))),
    ]


@parametrize_runs("tune_lambda", "sample")
def test_writes_selected_lambda(run):
    best_rows = run.result.to_pandas().query("is_best")
    stored = collect_sorted_rows(run.outputs.read("chosen_lambda"), "grid", "lam")
    assert stored == sorted(zip(best_rows.grid, best_rows.lam)) and len(stored) == 2


@parametrize_runs("model_ladder", "awkward")
def test_writes_split_sizes(run):
    splits = by_hand.nested_sets(usable(run.folder))
    assert collect_sorted_rows(run.outputs.read("set_sizes")) == [
        (name, len(splits[name])) for name in ("test", "train")
    ]


@parametrize_runs("profile_dev_set", "awkward")
def test_writes_dev_set_histogram(run):
    dev = by_hand.nested_sets(usable(run.folder))["dev"]
    stored = dict(collect_sorted_rows(run.outputs.read("activity_histogram")))
    assert stored == by_hand.count_activity_bins(dev, 10, 200)


@parametrize_runs("refit_drift", "awkward")
def test_refit_drift_preserves_saved_model_and_writes_all_levels(spark, run):
    assert AdditiveModel.load(spark, run.outputs.path("model")).n_ratings == len(
        usable(run.folder)
    )
    n_levels = run.result.to_pandas()[["n_common", "n_added", "n_dropped"]].sum().sum()
    assert run.outputs.read("level_changes").count() == n_levels


@parametrize_runs("refit_and_promote", "awkward")
def test_scoring_loads_promoted_model(spark, run):
    rows = run.result.to_pylist()
    for row in rows:
        output_names = [f"{row['model']}_model", *["model"] * row["published"]]
        train_sizes = {
            AdditiveModel.load(spark, run.outputs.path(name)).n_ratings
            for name in output_names
        }
        assert train_sizes == {row["n_fit"]}
    empty_df = Dataset(spark, run.folder).ratings.limit(0)
    loaded = load_or_fit(run.outputs.path("model"), empty_df)
    assert loaded.n_ratings == min(rows, key=lambda row: row["rmse"])["n_fit"]
