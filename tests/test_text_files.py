"""Tests for jobs that read text files. All input lines, including malformed ones, are synthetic."""

import random
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from halfstar.functions.stars import RATING_COLUMNS
from halfstar.models import additive, ladder, tuning
from halfstar.models.additive import AdditiveModel
from halfstar.operators.splits import Split
from halfstar.plans import text_files
from halfstar.plans.full_analysis import full_analysis
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.text import read_lines
from halfstar.streaming import feed
from tests import by_hand
from tests.support import (
    assert_same_rows,
    compute_basic_predictions,
    rmse,
    collect_sorted_rows,
)

ACCEPTED_LINES = {
    "1::2::4.5::99": (1, 2, 4.5, 99),
    " 007 :: 2 :: 05.00 :: 0 ": (7, 2, 5.0, 0),
    "999999999999999999::2::0::1": (999999999999999999, 2, 0.0, 1),
}
REJECTED_LINES = {
    "": "field_count",
    "1,2,3,4": "field_count",
    "1::2::3::4::": "field_count",
    "user::item::rating::time": "user_id",
    "1000000000000000000::2::3::4": "user_id",
    "\t1::2::3::4": "user_id",
    "1:::2::3::4": "item_id",
    '1::"2"::3::4': "item_id",
    "1::３７::3::4": "item_id",
    "1::2::NaN::4": "rating",
    "1::2::5.01::4": "rating",
    "1::2::.5::4": "rating",
    "1::2::4.::x": "rating",
    "1::2::3::-4": "ts",
    "1::2::3::4\u2028": "ts",
}


def write_lines(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


@pytest.fixture(scope="module")
def collection(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("collection")
    rng = random.Random(3)
    field_values = (
        range(40),
        range(20),
        [half_stars / 2 for half_stars in range(1, 11)],
        range(10**8),
    )
    lines = [
        "::".join(str(rng.choice(values)) for values in field_values)
        for _ in range(600)
    ]
    write_lines(data_dir / "ratings" / "a.dat", lines + ["not a rating"])
    write_lines(data_dir / "ratings" / "b.dat", lines[:30])
    film_lines = [
        f"{item_id}::Film {item_id}::{'AB'[item_id % 2]}" for item_id in range(1, 20)
    ]
    write_lines(
        data_dir / "films" / "a.dat", [*film_lines, "3::Another::C", "x::No id::A"]
    )
    return str(data_dir)


def test_rating_lines_are_parsed_or_rejected_with_first_validation_error(
    spark, tmp_path
):
    write_lines(tmp_path / "old.dat", [*ACCEPTED_LINES, *REJECTED_LINES], ending="\r\n")
    outputs = Outputs(spark, str(tmp_path / "out"))
    parsed_df = text_files.scan_ratings(
        spark, str(tmp_path), outputs.folder, rating_files="old.dat"
    )
    expected = [
        ("old.dat", line, *fields, None) for line, fields in ACCEPTED_LINES.items()
    ]
    expected += [
        ("old.dat", line, *[None] * 4, reason)
        for line, reason in REJECTED_LINES.items()
    ]
    assert set(collect_sorted_rows(parsed_df)) == set(expected)
    assert collect_sorted_rows(outputs.read("ratings").drop("source_file")) == sorted(
        ACCEPTED_LINES.values()
    )
    assert (
        dict(collect_sorted_rows(outputs.read("rejected_lines"), "line", "problem"))
        == REJECTED_LINES
    )


def test_film_lines_always_parse_into_three_fields(spark, tmp_path):
    expected_by_line = {
        '2::"Quoted" Start, The (1991)::A': (2, '"Quoted" Start, The (1991)', "A"),
        " 03 :: Part 2: Café 😀 ::B ": (3, " Part 2: Café 😀 ", "B "),
        "4::Short": (4, "Short", ""),
        "5::x::y::z": (5, "x", "y::z"),
        "x:::Bad id::": (None, ":Bad id", ""),
        "": (None, "", ""),
    }
    write_lines(tmp_path / "films" / "a.dat", expected_by_line)
    assert set(collect_sorted_rows(text_files.scan_items(spark, str(tmp_path)))) == set(
        expected_by_line.values()
    )


def test_part_files_take_source_name_from_partition_directory(spark, tmp_path):
    for part_name in "ab":
        write_lines(
            tmp_path / "ratings" / "source_file=007" / part_name, ["1::2::3::4"]
        )
    assert (
        collect_sorted_rows(
            text_files.scan_ratings(spark, str(tmp_path)), "source_file"
        )
        == [("007",)] * 2
    )


def test_prepare_dataset_is_idempotent_and_loads_each_valid_line_once(
    spark, collection, tmp_path
):
    first_run_table = text_files.prepare_dataset(
        spark, collection, str(tmp_path)
    ).toArrow()
    rerun_df = text_files.prepare_dataset(spark, collection, str(tmp_path))
    assert_same_rows(rerun_df.toArrow(), first_run_table)
    outputs = Outputs(spark, str(tmp_path))
    assert (
        outputs.read("dev").count() + outputs.read("holdout").count()
        == len(first_run_table)
        == 630
    )
    titles = dict(collect_sorted_rows(rerun_df, "item_id", "title"))
    assert (titles[0], titles[1], titles[3]) == (None, "Film 1", "Another")
    assert collect_sorted_rows(outputs.read("rejected_lines")) == [
        ("a.dat", "not a rating", "field_count")
    ]
    id_errors = collect_sorted_rows(
        outputs.read("film_id_problems"), "problem", "item_id", "line"
    )
    assert id_errors == [("repeated_id", 3, None), ("unusable_id", None, "x::No id::A")]


def test_stream_ingests_each_new_file_exactly_once(spark, tmp_path):
    def run_ingest():
        return collect_sorted_rows(
            text_files.stream_ingest_lines(spark, str(tmp_path), str(tmp_path / "out"))
        )

    write_lines(
        tmp_path / "ratings" / "a.dat", ["1::2::4::10", "1::2::4::10", "1::3::1::5", ""]
    )
    assert run_ingest() == [("a.dat", 3, 1, 3.0, 5, 10)]
    write_lines(tmp_path / "ratings" / "b.dat", ["not a rating"])
    assert (
        run_ingest()
        == run_ingest()
        == [("a.dat", 3, 1, 3.0, 5, 10), ("b.dat", 0, 1, None, None, None)]
    )


def test_interrupted_analysis_resumes_without_rerunning_completed_stages(
    spark, collection, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    run_analysis = partial(full_analysis, spark, collection, str(tmp_path), lam=2.5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ladder, "regularized_error", raise_interrupted)
        run_analysis()
    completed_stages = [
        (Split, "apply"),
        (tuning, "tuning_curves"),
        (ladder, "ladder_errors"),
    ]
    for target, name in [
        *completed_stages,
        (ladder, "final_predictions"),
        (AdditiveModel, "save"),
    ]:
        monkeypatch.setattr(target, name, raise_interrupted)
    summary = {row[:2]: row[2] for row in collect_sorted_rows(run_analysis())}

    outputs = Outputs(spark, str(tmp_path))
    dev, train, test = (
        outputs.read(name).toPandas() for name in ("dev", "train", "test")
    )
    assert len(summary) == 18
    assert summary["rows", "dev"] + summary["rows", "holdout"] == 630
    predictions = compute_basic_predictions(train, test, lam=0)
    assert summary["test_rmse", "user"] == pytest.approx(
        rmse(predictions.raw, predictions.rating)
    )
    model = AdditiveModel.load(spark, outputs.path("model"))
    assert (model.n_ratings, model.lam) == (len(dev), 2.5)
    expected_counts = {"tuning_curves": 82, "comparison": 6, "rating_distribution": 10}
    assert {
        name: outputs.read(name).count() for name in expected_counts
    } == expected_counts

    for overrides in (
        {"rating_files": "ratings/a.dat"},
        {"lam": additive.DEFAULT_LAMBDA},
    ):
        with pytest.raises(ValueError, match="other input"):
            run_analysis(**overrides)


@pytest.mark.parametrize("streaming", [False, True])
def test_reads_files_recursively_and_preserves_source_names(spark, tmp_path, streaming):
    ratings_dir = tmp_path / "in put" / "ratings"
    ratings_dir.mkdir(parents=True)
    file_names = ["a.dat", "jan 2024%.dat", "a+b%20c.dat", "2023/a.dat"]
    outputs = Outputs(spark, str(tmp_path / "out"))
    job = streaming and feed.ingest_lines(
        read_lines(spark, str(ratings_dir), streaming=True), outputs
    )
    for name in [*file_names, "source_file=b%2Fig+ 1/p0", "source_file=b%2Fig+ 1/p1"]:
        write_lines(ratings_dir / name, ["5::6::3::4"], ending="\r\n")
    if streaming:
        job.catch_up()
    else:
        text_files.scan_ratings(spark, str(ratings_dir.parent), outputs.folder)
    expected = [
        (name, 5, 6, 3.0, 4) for name in sorted([*file_names, "b/ig+ 1", "b/ig+ 1"])
    ]
    assert collect_sorted_rows(outputs.read("ratings")) == expected


def test_imported_surrogate_keys_are_independent_of_file_layout(spark, tmp_path):
    lines = ["2::1::4::9", "1::7::3.5::9", "1::7::3.5::9", "1::1::5::9", "junk"]
    write_lines(
        tmp_path / "films", ["1::B::X", "1::A::Y", "3::Unrated::", "?::No id::"]
    )
    write_lines(tmp_path / "one", lines)
    for index, line in enumerate(reversed(lines)):
        write_lines(tmp_path / "many" / f"{index}.dat", [line])
    outputs = Outputs(spark, str(tmp_path / "out"))
    for source in ("one", "many"):
        imported_df = text_files.import_text_dataset(
            spark, str(tmp_path), outputs.folder, source
        )
        assert collect_sorted_rows(imported_df) == [
            (1, 1, 1, 5.0, 9, "A", "Y"),
            (2, 1, 7, 3.5, 9, None, None),
            (3, 1, 7, 3.5, 9, None, None),
            (4, 2, 1, 4.0, 9, "A", "Y"),
        ]
    assert collect_sorted_rows(Dataset(spark, outputs.folder).films) == [
        (1, "A", "Y"),
        (3, "Unrated", ""),
    ]
    assert collect_sorted_rows(outputs.read("rejected_lines")) == [
        ("0.dat", "junk", "field_count")
    ]
    assert outputs.read("film_id_problems").count() == 2


def test_full_analysis_metrics_match_pandas_reference(spark, collection, tmp_path):
    summary = {
        row[:2]: row[2]
        for row in collect_sorted_rows(full_analysis(spark, collection, str(tmp_path)))
    }

    rating_paths = Path(collection, "ratings").iterdir()
    records = [
        line.split("::")
        for path in rating_paths
        for line in path.read_text().splitlines()
    ]
    ratings = (
        pd.DataFrame(records, columns=RATING_COLUMNS).dropna().apply(pd.to_numeric)
    )
    ratings["genres"] = [
        {0: "unlisted", 3: "C"}.get(item_id, "AB"[item_id % 2])
        for item_id in ratings.item_id
    ]
    splits = by_hand.nested_sets(ratings, text_files.LINE_KEY)
    expected = {("rows", name): len(split) for name, split in splits.items()}

    def compute_tuning_rmse(lam):
        predictions = by_hand.with_final_effects(
            splits["tune_fit"], splits["tune_eval"], lam
        )
        return rmse(predictions.raw + predictions.b_d, predictions.rating)

    for name, grid in tuning.GRIDS.items():
        expected["lambda", name] = min(grid, key=compute_tuning_rmse)
    rmse_by_method = by_hand.ladder_errors(splits["train"], splits["test"])
    predictions = by_hand.with_final_effects(
        splits["train"], splits["test"], expected["lambda", "narrow"]
    )
    rmse_by_method["regularized"] = rmse(
        (predictions.raw + predictions.b_d).clip(0, 5), predictions.rating
    )
    expected |= {
        ("test_rmse", method): error for method, error in rmse_by_method.items()
    }
    predictions = by_hand.with_final_effects(splits["dev"], splits["holdout"])
    expected["holdout_rmse", "final"] = rmse(predictions.pred, predictions.rating)
    assert summary == pytest.approx(expected, abs=1e-9)

    histogram = collect_sorted_rows(
        Outputs(spark, str(tmp_path)).read("activity_histogram")
    )
    assert dict(histogram) == by_hand.count_activity_bins(splits["dev"], 10, 200)


def test_bind_to_inputs_rejects_changed_input_of_same_size(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "out"))
    input_path = tmp_path / "ratings" / "a.dat"
    write_lines(input_path, ["1::2::3.5::4"])
    outputs.bind_to_inputs(str(input_path.parent), seed=1)
    outputs.bind_to_inputs(str(input_path.parent), seed=1)
    with pytest.raises(ValueError, match="other input"):
        outputs.bind_to_inputs(str(input_path.parent), seed=2)
    write_lines(input_path, ["1::2::4.5::4"])
    with pytest.raises(ValueError, match="other input"):
        outputs.bind_to_inputs(str(input_path.parent), seed=1)
