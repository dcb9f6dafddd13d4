"""Tests for the additive models, using twelve ratings with known expected results."""

import pytest
from pyspark.sql import functions as F

from halfstar.models import additive, diagnostics, ladder, tuning
from halfstar.models.additive import FINAL_CONTEXT, GENRE, YEAR, AdditiveModel, Effect
from halfstar.operators.joins import join_film_metadata
from tests.datasets import EXAMPLE_FILMS, EXAMPLE_TEST, EXAMPLE_TRAIN
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_ratings_df,
    collect_sorted_rows,
)


def near(values):
    return pytest.approx(values, abs=1e-6)


def collect_effects(model):
    rows = collect_sorted_rows(model.effect_table("string"), "effect", "level", "b")
    return {name: [b for effect, _, b in rows if effect == name] for name, _, _ in rows}


@pytest.fixture(scope="module")
def train(spark):
    return make_ratings_df(spark, EXAMPLE_TRAIN)


@pytest.fixture(scope="module")
def judged(spark):
    return make_ratings_df(spark, EXAMPLE_TEST)


@pytest.fixture(scope="module")
def model(train):
    return additive.fit(train, FINAL_CONTEXT, lam=2)


def test_unregularized_tenure_effect_ignores_the_age_effect(train):
    assert collect_effects(ladder.fit_methods(train, [ladder.BY_TENURE])) == {
        "b_i": near([1.0, -0.833333, -0.25]),
        "b_u": near([0.916667, -0.305556, -0.125, -0.666667]),
        "b_f": near([0.138889, -0.226852, 0.125]),
        "b_d": near([-0.121528, 0.027778, 0.215278]),
    }


def test_regularized_effects_are_fitted_sequentially_on_residuals(model):
    assert (model.mu, model.n_ratings) == (3.5, 8)
    assert collect_effects(model) == {
        "b_i": near([0.6, -0.5, -0.125]),
        "b_u": near([0.475, -0.195, 0.00625, -0.333333]),
        "b_f": near([0.100556, -0.21825, 0.13125]),
        "b_d": near([0.022162, -0.040576, 0.014111]),
    }


def test_unseen_age_gives_null_prediction_excluded_from_rmse(model, judged):
    predictions = ladder.final_predictions(model, judged)
    values = [pred for _, pred in collect_sorted_rows(predictions, "row_key", "pred")]
    assert values == near([3.972718, 3.128968, 3.889384, None])
    assert tuple(ladder.final_error(model, predictions).first()) == near(
        (3.5, 8, 4, 3, 0.478143)
    )


def test_ladder_errors_reports_rmse_per_method(spark, train, judged):
    films = spark.createDataFrame(make_arrow_table("films", EXAMPLE_FILMS))
    errors = ladder.ladder_errors(train, judged, films).collect()
    assert {row.method: (row.rmse, row.n_scored) for row in errors} == {
        "mean": near((1.060660, 4)),
        "item": near((0.922331, 4)),
        "user": near((0.346736, 4)),
        "genre": near((0.346882, 4)),
        "year": near((0.346882, 4)),
        "hour": near((0.332590, 4)),
        "item_age": near((0.154035, 3)),
        "user_tenure": near((0.204626, 3)),
    }


def test_unseen_year_defaults_to_zero_but_unseen_hour_gives_null_rmse(spark, train):
    films = spark.createDataFrame(make_arrow_table("films", EXAMPLE_FILMS))
    noon_in_1970 = make_ratings_df(spark, [(1, 1, 10, 4.0, 43_200), EXAMPLE_TEST[0]])
    errors = {
        row.method: row
        for row in ladder.ladder_errors(train, noon_in_1970, films).collect()
    }
    assert errors["year"].rmse == near(errors["genre"].rmse)
    assert (errors["hour"].n_scored, errors["hour"].rmse) == (1, None)


def test_tuning_fits_the_age_effect_but_excludes_it_from_predictions(train, judged):
    curves = tuning.tuning_curves(train, judged, {"few": [4.8, 0, 2]})
    points = collect_sorted_rows(curves, "lam", "n_scored", "rmse")
    assert points == [
        near((0, 4, 0.520693)),
        near((2, 4, 0.676879)),
        near((4.8, 4, 0.809690)),
    ]
    assert tuning.chosen_lambda(curves, "few") == 0


def test_mark_best_skips_nulls_and_picks_the_first_tie(spark):
    errors = [("a", 0, None), ("a", 1, 0.5), ("a", 2, 0.5), ("b", 0, None)]
    curve = spark.createDataFrame(errors, "grid string, lam long, rmse double")
    marked = tuning.mark_best(curve, ["lam"], within=["grid"])
    assert collect_sorted_rows(marked.filter("is_best"), "grid", "lam") == [("a", 1)]
    assert tuning.chosen_lambda(marked, "b") == additive.DEFAULT_LAMBDA


def test_saved_model_serves_the_same_predictions(spark, model, judged, tmp_path):
    model.save(str(tmp_path))
    loaded = AdditiveModel.load(spark, str(tmp_path))
    assert (loaded.mu, loaded.lam, loaded.effects) == (3.5, 2.0, model.effects)
    requests = judged.withColumnRenamed("row_key", "request_id")
    assert_same_rows(loaded.serve(requests).toArrow(), model.serve(requests).toArrow())


def test_saved_model_is_not_refitted(train, judged, tmp_path):
    additive.load_or_fit(str(tmp_path), train)
    assert additive.load_or_fit(str(tmp_path), judged).n_ratings == len(EXAMPLE_TRAIN)


def test_effect_accepts_any_key_column(train):
    df = train.withColumn("device", F.when(F.col("row_key") % 2 == 0, "phone"))
    model = additive.fit(df, [Effect("b_device", "device")], lam=0)
    residual_sums = model.residuals(df).groupBy("device").sum("residual").collect()
    assert dict(residual_sums) == {"phone": near(0), None: near(0)}


def test_fit_accepts_prejoined_genres(spark, train):
    films = spark.createDataFrame(make_arrow_table("films", EXAMPLE_FILMS))
    enriched_df = join_film_metadata(train, films)
    expected = collect_effects(additive.fit(enriched_df, [GENRE], films=films))
    assert collect_effects(additive.fit(enriched_df, [GENRE]))["b_g"] == near(
        expected["b_g"]
    )


def test_effect_rejects_incomplete_dependency_chain():
    Effect("b_device", "device", net_of=(GENRE, YEAR))
    with pytest.raises(ValueError, match="b_y"):
        Effect("b_device", "device", net_of=(YEAR,))


def test_fit_rejects_negative_regularization(train):
    with pytest.raises(ValueError, match="negative"):
        additive.fit(train, lam=-1)


@pytest.mark.parametrize("b_d", ["0.1", "2 * b_i - b_u + 1"])
def test_blend_weights_are_null_when_effects_are_collinear(spark, model, b_d):
    df = spark.range(50).selectExpr(
        "sin(id) b_i", "cos(id) b_u", "id / 9 b_f", "id % 5 rating"
    )
    weights = diagnostics.blend_weights(
        model, df.withColumn("b_d", F.expr(b_d).cast("double"))
    )
    assert collect_sorted_rows(weights, "n_rows", "weight") == [(50, None)] * 5
