"""Check error reports, genre models, charts and refits against pandas reference results."""

from itertools import compress, product

import numpy as np
import pandas as pd
import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.plans import refits
from tests import by_hand
from tests.by_hand import assert_rows, read_valid_events, read_films
from tests.support import (
    LAMBDA,
    compute_basic_effects,
    compute_basic_predictions,
    rmse,
    parametrize_runs,
    shrunk,
    usable,
)

EFFECT_KEYS = {"b_i": "item_id", "b_u": "user_id", "b_f": "age", "b_d": "tenure"}


def tables(run):
    return usable(run.folder), usable(run.folder, "probe_ratings")


def with_basic_effects(ratings, rows):
    mu, b_i, b_u = compute_basic_effects(ratings)
    rows = by_hand.with_final_effects(ratings, rows)
    return rows.assign(mu=mu, b_i=rows.item_id.map(b_i), b_u=rows.user_id.map(b_u))


def read_genres(data_dir):
    labels = (
        read_films(data_dir)
        .genres.dropna()
        .map(lambda text: set(text.split("|")) - {""})
    )
    return labels.explode().dropna().rename("genre").reset_index()


def with_genre_effects(run, group_keys):
    """Return warm-start holdout rows with their mean genre effect ``b``, fit per ``group_keys``."""
    ratings, probe = tables(run)
    fitted = compute_basic_predictions(ratings, ratings).merge(read_genres(run.folder))
    effects = shrunk(
        fitted.rating - fitted.raw, [fitted[name] for name in group_keys]
    ).rename("b")
    rows = compute_basic_predictions(ratings, probe)
    joined = (
        rows.merge(read_genres(run.folder))
        .merge(effects.reset_index(), "left")
        .fillna(0)
    )
    means = joined.groupby("row_key").b.agg(n_genres="size", b="mean")
    rows = rows.join(means, "row_key").fillna(0)
    return rows.assign(pred=(rows.raw + rows.b).clip(0, 5))


@parametrize_runs("clamp_impact", "awkward", "sample")
def test_clamp_impact(run):
    rows = with_basic_effects(*tables(run)).dropna()
    raw = rows.raw + rows.b_f + rows.b_d
    errors = rmse(raw, rows.rating), rmse(rows.pred, rows.rating)
    assert_rows(
        run,
        [(len(raw), (raw < 0).sum(), (raw > 5).sum(), raw.min(), raw.max(), *errors)],
    )


@parametrize_runs("error_by_rating", "awkward")
def test_error_by_rating(run):
    expected = []
    for rating, rows in with_basic_effects(*tables(run)).groupby("rating"):
        error = rmse(rows.pred, rows.rating)
        n = rows.pred.count()
        expected.append(
            (rating, len(rows), n, error, error if n == len(rows) else None)
        )
    assert {row[-1] is None for row in expected} == {False, True}
    assert_rows(run, expected)


@parametrize_runs("effect_ablation", "awkward")
def test_effect_ablation(run):
    rows = with_basic_effects(*tables(run)).dropna()
    expected = []
    for effect_mask in product([False, True], repeat=4):
        predictions = (
            rows[["mu", *compress(EFFECT_KEYS, effect_mask)]].sum(axis=1).clip(0, 5)
        )
        expected.append((*effect_mask, len(rows), rmse(predictions, rows.rating)))
    assert_rows(run, expected)


@parametrize_runs("effect_significance", "awkward")
def test_effect_significance(run):
    rows = with_basic_effects(*tables(run)).dropna()
    gains = -(
        rows[["mu", *EFFECT_KEYS]].cumsum(axis=1).sub(rows.rating, axis=0) ** 2
    ).diff(axis=1)
    assert_rows(
        run,
        [
            (name, len(rows), gains[name].mean(), gains[name].sem())
            for name in EFFECT_KEYS
        ],
    )


@parametrize_runs("anchor_comparison", "awkward")
def test_anchor_comparison(run):
    ratings, probe = tables(run)
    warm_rows = with_basic_effects(ratings, probe)
    expected = []
    for anchor, rows in {
        "scored": warm_rows,
        "training": by_hand.predict_requests(ratings, warm_rows),
    }.items():
        scored = rows.dropna()
        expected.append(
            (anchor, len(rows), len(scored), rmse(scored.pred, scored.rating))
        )
    assert_rows(run, expected)


@parametrize_runs("cold_start_evaluation", "awkward")
def test_cold_start_evaluation(run):
    ratings, probe = tables(run)
    segment_ids = 2 * probe.user_id.isin(ratings.user_id) + probe.item_id.isin(
        ratings.item_id
    )
    segment_names = ["both_new", "new_user", "new_item", "warm"]
    expected = []
    for segment_id, rows in by_hand.served(ratings, probe).groupby(segment_ids):
        errors = rmse(rows.pred, rows.rating), rmse(ratings.rating.mean(), rows.rating)
        expected.append((segment_names[segment_id], len(rows), *errors))
    assert len(expected) == len(segment_names)
    assert_rows(run, expected)


@parametrize_runs("error_by_support", "awkward")
def test_error_by_support(run):
    ratings, probe = tables(run)
    scored = compute_basic_predictions(ratings, probe).assign(
        plain=compute_basic_predictions(ratings, probe, 0).raw
    )
    expected = []
    for kind in ("item", "user"):
        counts = scored[f"{kind}_id"].map(ratings[f"{kind}_id"].value_counts())
        for support, rows in scored.groupby(2 ** np.floor(np.log2(counts))):
            errors = rmse(rows.plain, rows.rating), rmse(rows.raw, rows.rating)
            expected.append((kind, support, len(rows), *errors))
    assert_rows(run, expected)


@parametrize_runs("prediction_calibration", "awkward")
def test_prediction_calibration(run):
    scored = by_hand.served(*tables(run)).query("warm")
    expected = []
    for bin_index, rows in scored.groupby(np.floor(2 * scored.pred.round(9))):
        means = rows.pred.mean(), rows.rating.mean()
        expected.append((bin_index, len(rows), *means, rmse(rows.pred, rows.rating)))
    assert_rows(run, expected)


@parametrize_runs("model_single_genres", "awkward")
def test_single_genre_effects(run):
    assert_rows(run, with_genre_effects(run, ["genre"]).rename(columns={"b": "b_g"}))


@parametrize_runs("model_user_genre", "awkward")
def test_user_genre_effects(run):
    assert_rows(
        run, with_genre_effects(run, ["user_id", "genre"]).rename(columns={"b": "b_ug"})
    )


@parametrize_runs("approx_popular_items", "awkward", "sample")
def test_approx_popular_items(run):
    counts = usable(run.folder).item_id.value_counts()
    actual = run.result.to_pandas()
    frequencies = counts / counts.sum()
    assert set(counts.index[frequencies >= 0.005]) <= set(actual.item_id)
    assert frequencies[actual.item_id].min() >= 0.004 and set(actual.n_total) == {
        counts.sum()
    }
    assert (
        actual.n_ratings - actual.item_id.map(counts)
    ).abs().max() <= 0.001 * counts.sum()


@parametrize_runs("refit_drift", "awkward")
def test_refit_drift(run):
    ratings, expected = usable(run.folder), []
    combined = pd.concat([ratings, read_valid_events(run.folder)], ignore_index=True)
    fits = [
        with_basic_effects(rows, rows).assign(overall=0) for rows in (ratings, combined)
    ]
    for name, key in {"mu": "overall", **EFFECT_KEYS}.items():
        old, new = (rows.groupby(key)[name].first() for rows in fits)
        deltas = (new - old).dropna()
        counts = len(deltas), len(new) - len(deltas), len(old) - len(deltas)
        weighted_rms = rmse(fits[1][name], fits[1][key].map(old).fillna(0))
        expected.append(
            (
                name,
                *counts,
                deltas.mean(),
                rmse(deltas, 0),
                deltas.abs().max(),
                weighted_rms,
            )
        )
    assert_rows(run, expected)


@pytest.mark.parametrize("options", [{}, {"lam": 40.0}], ids=["default", "tuned"])
def test_refit_and_promote(spark, folders, tmp_path, options):
    data_dir = folders["awkward"]
    lam = options.get("lam", LAMBDA)
    actual = refits.refit_and_promote(
        spark, data_dir, str(tmp_path), **options
    ).orderBy("n_fit")
    ratings = usable(data_dir)
    events = read_valid_events(data_dir).sort_values(["received_at", "event_id"])
    split_index, expected = -len(events) // 10, []
    for train in (
        ratings,
        pd.concat([ratings, events[:split_index]], ignore_index=True),
    ):
        rows = by_hand.predict_requests(train, events[split_index:], lam)
        n_cold = (rows.b_i + rows.b_u).isna().sum()
        expected.append((len(train), len(rows), n_cold, rmse(rows.pred, rows.rating)))
    best = min(expected, key=lambda metrics: metrics[-1])
    for row, metrics in zip(actual.collect(), expected, strict=True):
        assert row[1:] == pytest.approx((*metrics, metrics == best))
    published = AdditiveModel.load(spark, str(tmp_path / "model"))
    assert (published.n_ratings, published.lam) == (best[0], lam)
