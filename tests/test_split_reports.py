"""Test cold-start rows, split sizes and method rankings against hand-computed or pandas results."""

import numpy as np
import pytest

from halfstar.models import ladder
from halfstar.plans import splits
from halfstar.sources.outputs import Outputs
from tests import by_hand
from tests.by_hand import assert_rows
from tests.support import (
    rmse,
    collect_sorted_rows,
    parametrize_runs,
    usable,
    write_tables,
)

# User 3 and item 30 have only invalid stored ratings, so they are cold, like user 4 and item 40.
STORED_RATINGS = [(1, 1, 10, 4.0, 0), (2, 2, 20, 3.0, 0), (3, 2, 20, 3.0, 0)]
INVALID_RATINGS = [(8, 3, 30, 9.0, 0), (9, 3, 10, 1.0, None), (10, None, 40, 1.0, 0)]
WARM_RATINGS = [(5, 1, 20, 2.0, 7), (6, 2, 10, 0.0, 7)]
COLD_RATINGS = [
    (1, 3, 10, 5.0, 7),
    (2, 1, 30, 1.5, 7),
    (3, 4, 40, 2.5, 7),
    (4, 4, 40, 2.5, 7),
]
FILMS = [(10, "Ten", "A|B"), (30, None, "C")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "ratings": STORED_RATINGS + INVALID_RATINGS,
        "probe_ratings": COLD_RATINGS + WARM_RATINGS + INVALID_RATINGS,
        "films": FILMS,
    }
    return write_tables(tmp_path_factory.mktemp("cold"), **tables)


def test_valid_rows_are_classified_as_warm_or_cold_with_reason(spark, folder):
    assert collect_sorted_rows(splits.warm_rows(spark, folder)) == WARM_RATINGS
    assert collect_sorted_rows(splits.cold_rows(spark, folder)) == [
        (*COLD_RATINGS[0], "Ten", "A|B", "new_user"),
        (*COLD_RATINGS[1], None, "C", "new_item"),
        (*COLD_RATINGS[2], None, None, "both_new"),
        (*COLD_RATINGS[3], None, None, "both_new"),
    ]


def test_cold_rows_are_classified_independently_and_appended_without_deduplication(
    spark, folder, tmp_path
):
    training_df = splits.append_cold_rows(spark, folder, str(tmp_path))
    expected = [("probe", *row) for row in COLD_RATINGS] + [
        ("ratings", *row) for row in STORED_RATINGS
    ]
    assert collect_sorted_rows(training_df) == expected
    assert (
        collect_sorted_rows(Outputs(spark, str(tmp_path)).read("training_set"))
        == expected
    )


def test_eval_splits_are_empty_when_each_user_has_one_rating(spark, tmp_path):
    """Check split sizes when every sampled row is cold.

    The holdout row moves back to dev, test drops 3 of 10 rows, and tuning drops 4 of the 7 left.
    """
    folder = write_tables(tmp_path, ratings=[(n, n, 0, 3.5, 0) for n in range(10)])
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(splits.split_sizes(spark, folder))
    } == {
        "dev": (10, 10, 1, 3.5),
        "train": (7, 7, 1, 3.5),
        "tune_fit": (3, 3, 1, 3.5),
        **dict.fromkeys(["holdout", "test", "tune_eval"], (0, 0, 0, None)),
    }


@parametrize_runs("split_sizes", "awkward", "sample")
def test_split_sizes_match_reference(run):
    expected_splits = by_hand.nested_sets(usable(run.folder)).items()
    assert_rows(
        run,
        [
            (name, len(df), *df[by_hand.PAIR].nunique(), df.rating.mean())
            for name, df in expected_splits
        ],
    )


def test_ranking_breaks_ties_by_name_and_sorts_null_rmse_last(spark):
    rmse_by_method = {
        "mean": 1.1,
        "item": None,
        "user": 0.9,
        "genre": 0.1,
        "item_age": 0.9 + 1e-12,
    }
    schema = "method string, rmse double, n_scored long"
    baseline_rows = [(*entry, 5) for entry in rmse_by_method.items()] + [
        ("user_tenure", None, 0)
    ]
    ranking_df = ladder.rank_methods(
        spark.createDataFrame(baseline_rows, schema),
        spark.createDataFrame(
            [("regularized", 0.9 - 1e-8, 4, 4.5)], f"{schema}, lam double"
        ),
    )
    assert collect_sorted_rows(ranking_df, "rank", "method", "lam") == [
        (1, "regularized", 4.5),
        (2, "item_age", None),
        (3, "user", None),
        (4, "mean", None),
        (5, "item", None),
        (6, "user_tenure", None),
    ]


@parametrize_runs("model_comparison", "awkward")
def test_model_comparison_matches_reference(run):
    def get_predictions_and_ratings(train_split, eval_split, lam):
        scored_df = by_hand.with_final_effects(
            split_dfs[train_split], split_dfs[eval_split], lam
        )
        return scored_df.raw + scored_df.b_d, scored_df.rating

    split_dfs = by_hand.nested_sets(usable(run.folder).assign(genres=""))
    best_lam = min(
        np.linspace(4, 6, 41),
        key=lambda lam: rmse(
            *get_predictions_and_ratings("tune_fit", "tune_eval", lam)
        ),
    )
    predictions, ratings = get_predictions_and_ratings("train", "test", best_lam)
    expected_rmse = by_hand.ladder_errors(split_dfs["train"], split_dfs["test"])
    expected_rmse = {
        method.name: expected_rmse[method.name] for method in ladder.MAIN_RUNGS
    }
    expected_rmse["regularized"] = rmse(predictions.clip(0, 5), ratings)

    actual = run.result.to_pandas().sort_values("rank").set_index("method")
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5, 6]
    assert list(actual.index) == sorted(expected_rmse, key=expected_rmse.get)
    assert actual.rmse.to_dict() == pytest.approx(expected_rmse)
    assert actual.lam.dropna().to_dict() == pytest.approx({"regularized": best_lam})
