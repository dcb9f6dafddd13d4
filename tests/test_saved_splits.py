"""Nested sets that are saved once: where each rating goes, reuse, and what the sets leak."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.models.leakage import OVERLAP_TYPES, with_overlap
from halfstar.operators import saved_splits
from halfstar.operators import splits as drawing
from halfstar.operators.saved_splits import SavedSplits, get_or_create_splits
from halfstar.operators.splits import SET_NAMES
from halfstar.plans import splits, study
from halfstar.session import run_concurrently
from halfstar.sources import bundles
from halfstar.sources.dataset import Dataset
from halfstar.sources.erasure import erase_users, expire_superseded
from halfstar.sources.outputs import Outputs
from tests import by_hand
from tests.by_hand import assert_rows
from tests.support import (
    assert_same_rows,
    compute_basic_predictions,
    make_ratings_df,
    rmse,
    collect_sorted_rows,
    run_sql,
    parametrize_runs,
    usable,
    write_tables,
)
from tests.test_jobs_match_sql import get_job_sql

UNRELATED_RATINGS = [(n, n, 0, 3.5, 0) for n in range(10)]


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


@pytest.fixture(scope="module")
def saved_dir(data, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sets"))
    SavedSplits.draw(data, folder)
    return folder


def fail(*_, **__):
    raise RuntimeError("stopped")


@parametrize_runs("split_assignments", "awkward", "sample")
def test_every_rating_is_in_its_innermost_set_or_dropped_for_what_fitting_lacks(run):
    sets = by_hand.nested_sets(usable(run.folder))
    found = run.result.to_pandas()
    assert sorted(found.row_key) == sorted(usable(run.folder).row_key)
    for name in ("holdout", "test", "tune_eval", "tune_fit"):
        rows = found[found.split == name]
        assert (
            set(rows.row_key) == set(sets[name].row_key)
            and rows.dropped_as.isna().all()
        )
    for name, fitting in (
        ("test_cold", sets["train"]),
        ("tune_cold", sets["tune_fit"]),
    ):
        rows = found[found.split == name]
        known = rows.item_id.isin(fitting.item_id), rows.user_id.isin(fitting.user_id)
        assert len(rows) and not (known[0] & known[1]).any()
        assert list(rows.dropped_as) == list(
            np.select(known, ["new_user", "new_item"], "both_new")
        )
    returned = found.dropna(subset="returned_as")
    assert len(returned) and set(returned.row_key) <= set(sets["dev"].row_key)


def test_a_saved_set_reads_only_its_own_files(data, saved_dir):
    expected = by_hand.nested_sets(usable(data.folder))
    for name, rows in get_or_create_splits(data, SET_NAMES, folder=saved_dir).items():
        assert collect_sorted_rows(rows) == sorted(
            expected[name].itertuples(index=False, name=None)
        )
        stored = (
            pq.read_metadata(urlparse(uri).path).num_rows for uri in rows.inputFiles()
        )
        assert sum(stored) == len(expected[name])


def test_the_steps_give_the_same_results_without_drawing(
    spark, data, saved_dir, monkeypatch
):
    monkeypatch.setattr(drawing, "ticketed_strata", fail)
    jobs = [splits.train_test_split, splits.tuning_split, splits.split_sizes]
    jobs += [
        study.profile_dev_set,
        study.model_ladder,
        study.tune_lambda,
        study.model_final,
    ]

    def result(job):
        return job(spark, data.folder, splits_dir=saved_dir).toArrow()

    for job, rows in zip(
        jobs, run_concurrently(spark, *(partial(result, job) for job in jobs))
    ):
        assert_same_rows(rows, run_sql(get_job_sql(job.__name__), data.folder))


def test_sets_of_other_ratings_or_settings_are_refused(spark, data, saved_dir, folders):
    with pytest.raises(ValueError, match="their seed;"):
        get_or_create_splits(data, ["dev"], seed=2, folder=saved_dir)
    with pytest.raises(ValueError, match="their shares;"):
        get_or_create_splits(data, ["train"], (0.1, 0.2, 0.5), folder=saved_dir)
    with pytest.raises(ValueError, match="their ratings;"):
        get_or_create_splits(
            Dataset(spark, folders["sample"]), ["dev"], folder=saved_dir
        )
    assert get_or_create_splits(data, ["train"], (0.1, 0.3, 0.9), folder=saved_dir)


def test_a_stopped_draw_leaves_no_sets_and_the_next_job_draws_them(
    spark, tmp_path, monkeypatch
):
    data = Dataset(spark, write_tables(tmp_path, ratings=UNRELATED_RATINGS))
    folder = f"{tmp_path}/out"
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(bundles, "_publish", fail)
        SavedSplits.draw(data, folder)
    sets = get_or_create_splits(data, SET_NAMES, folder=folder)
    assert [rows.count() for rows in sets.values()] == [10, 0, 7, 0, 3, 0]


def test_forgotten_users_leave_the_saved_sets_and_their_files(spark, tmp_path):
    data = Dataset(spark, write_tables(tmp_path, ratings=UNRELATED_RATINGS))
    folder = f"{tmp_path}/out"
    before = collect_sorted_rows(SavedSplits.draw(data, folder).assignments())
    erase_users(Outputs(spark, folder), spark.range(4).toDF("user_id"))
    assert expire_superseded(Outputs(spark, folder)) == []
    assert (
        collect_sorted_rows(SavedSplits.load(spark, folder).assignments()) == before[4:]
    )
    stored = Path(folder, saved_splits.SAVED_SPLITS_NAME).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in stored) == 6


def test_only_an_equal_row_is_a_copy_and_no_row_is_multiplied(spark):
    fitting = [(1, 1, 10, 4.0, 5)] * 3 + [(2, 1, 10, 2.0, 6), (3, 2, 20, 4.0, 5)]
    expected = {
        (4, 1, 10, 4.0, 5): "copy",
        (5, 1, 10, 4.0, 6): "same_pair",
        (6, 1, 20, 4.0, 5): "new_pair",
        (7, 1, 20, 4.0, 5): "new_pair",
    }
    marked = with_overlap(
        make_ratings_df(spark, list(expected)), make_ratings_df(spark, fitting)
    )
    assert collect_sorted_rows(marked) == [
        (*row, overlap) for row, overlap in expected.items()
    ]


@parametrize_runs("split_leakage", "awkward")
def test_leakage(run):
    sets = by_hand.nested_sets(usable(run.folder))
    expected = []
    for _, fitting, judged in by_hand.SPLITS:
        rows = compute_basic_predictions(sets[fitting], sets[judged])
        seen = [
            rows.set_index(key).index.isin(sets[fitting].set_index(key).index)
            for key in ([*by_hand.PAIR, "rating", "ts"], by_hand.PAIR)
        ]
        for overlap in OVERLAP_TYPES:
            part = rows[np.select(seen, OVERLAP_TYPES[:2], OVERLAP_TYPES[2]) == overlap]
            expected.append(
                (judged, overlap, len(part), rmse(part.raw.clip(0, 5), part.rating))
            )
    assert_rows(run, expected)
