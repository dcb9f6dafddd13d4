"""Tests for rater screening and user data deletion."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from halfstar.models import additive
from halfstar.models.forgetting import ForgetfulModel
from halfstar.plans import accounts
from halfstar.plans.accounts_sql import FORGET_USERS
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from tests import by_hand
from tests.by_hand import PAIR, assert_rows
from tests.datasets import EXAMPLE_TRAIN, make_edge_case_tables
from tests.support import (
    LAMBDA,
    compute_basic_effects,
    make_ratings_df,
    collect_sorted_rows,
    parametrize_runs,
    shrunk,
    usable,
    write_tables,
)

USERS_TO_DELETE = {
    user for _, user, _ in make_edge_case_tables()["deletion_requests"]
} - {None}


def find_folders_with_users(users, folder):
    """Return the data folders, across all versions, that contain rows for any of the users."""
    return {
        Path(folder, *file.relative_to(folder).parts[:2])
        for file in Path(folder).rglob("part-*.parquet")
        if users.intersection(pq.read_table(file).to_pydict().get("user_id", ()))
    }


def test_flat_and_contrary_raters_are_quarantined(spark, tmp_path):
    base_ratings = [1 + item % 5 for item in range(20)]
    user_ratings = {user: base_ratings for user in range(4)} | {
        4: [3] * 15 + [5, 4, 2, 1, 1],
        5: [6 - value for value in base_ratings],
        6: [3] * 14 + [5, 1, 2, 2, 4, 5],
        7: [6 - value for value in base_ratings[:19]],
    }
    rows = [
        (user, item, float(value))
        for user in user_ratings
        for item, value in enumerate(user_ratings[user])
    ]
    rows += [(7, 0, 5.0)] * 3 + [
        (8, 100 + item, float(value)) for item, value in enumerate(base_ratings)
    ]
    rows = [(key, *row, 0) for key, row in enumerate(rows)]
    folder = write_tables(tmp_path, ratings=rows)
    output = str(tmp_path / "out")

    actual = (
        accounts.screen_raters(spark, folder, output).toPandas().sort_values("user_id")
    )
    assert actual.verdict.tolist() == ["ok"] * 4 + [
        "flat",
        "contrary",
        "ok",
        "too_few",
        "ok",
    ]
    assert actual.top_share.tolist()[4:8] == [0.75, 0.2, 0.7, 7 / 22]
    ratings, expected = usable(folder), []
    for user in range(7):
        other_ratings = ratings[ratings.user_id != user]
        consensus = shrunk(
            other_ratings.rating - ratings.rating.mean(), other_ratings.item_id
        )[:20]
        expected.append(np.corrcoef(user_ratings[user], consensus)[0, 1])
    np.testing.assert_allclose(actual.agreement, [*expected, np.nan, np.nan])

    flagged_users = {4: "flat", 5: "contrary"}
    quarantined = [
        (*row, flagged_users[row[1]]) for row in rows if row[1] in flagged_users
    ]
    assert (
        collect_sorted_rows(Outputs(spark, output).read("quarantined_ratings"))
        == quarantined
    )
    assert collect_sorted_rows(Dataset(spark, output).ratings) == [
        r for r in rows if r[1] not in flagged_users
    ]


@parametrize_runs("forget_users", "awkward")
def test_effects_after_user_deletion(run):
    ratings = usable(run.folder)
    fitted = by_hand.with_final_effects(ratings, ratings)
    retained = fitted[~fitted.user_id.isin(USERS_TO_DELETE)]
    effects = {
        ("b_i", "item_id"): compute_basic_effects(retained)[1],
        ("b_u", "user_id"): compute_basic_effects(ratings)[2][
            retained.user_id.unique()
        ],
        ("b_f", "age"): shrunk(retained.rating - retained.raw, retained.age),
        ("b_d", "tenure"): shrunk(
            retained.rating - retained.raw - retained.b_f, retained.tenure
        ),
    }
    expected = [
        (
            name,
            level,
            n := (retained[key] == level).sum(),
            (fitted[key] == level).sum() - n,
            value,
        )
        for (name, key), values in effects.items()
        for level, value in values.items()
    ]
    all_ratings = pd.concat([ratings, by_hand.read_valid_events(run.folder)])
    all_ratings = all_ratings.sort_values(
        ["ts", "event_id", "row_key"], na_position="first"
    )
    for name, rows in {
        "mu": ratings,
        "current": all_ratings.groupby(PAIR).tail(1),
    }.items():
        is_deleted = rows.user_id.isin(USERS_TO_DELETE)
        expected.append(
            (
                name,
                0,
                (~is_deleted).sum(),
                is_deleted.sum(),
                rows.rating[~is_deleted].mean(),
            )
        )
    assert_rows(run, expected)


def test_deleting_all_users_requires_the_original_training_ratings(spark):
    ratings = make_ratings_df(spark, EXAMPLE_TRAIN)
    fitted = additive.fit(ratings, lam=LAMBDA)
    all_users = ratings.select("user_id")
    model = ForgetfulModel(fitted, fitted)
    assert collect_sorted_rows(model.without(all_users, ratings).levels()) == [
        ("mu", 0, 0, 8, None)
    ]
    with pytest.raises(ValueError, match="other ratings"):
        model.without(all_users, ratings.filter("row_key != 2"))
