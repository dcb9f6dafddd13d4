"""Test order statistics, exact stratified sampling and splits against a sort-based reference."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators import sampling
from halfstar.operators.sampling import (
    Strata,
    nested_sample_condition,
    quartile_strata,
    with_stratified_sample,
)
from halfstar.operators.selection import OrderStatistics
from halfstar.operators.splits import SET_NAMES, nested_splits
from tests import by_hand
from tests.support import make_ratings_df, collect_sorted_rows

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
stars = st.integers(0, 10).map(lambda half_stars: half_stars / 2) | st.floats(0.001, 5)


def compute_quartile_cuts(ratings):
    return sorted(
        {cut for cut in np.quantile(ratings, [0.25, 0.5, 0.75]) if cut > min(ratings)}
    )


def sample_by_sorting(rows, fraction, get_hash_input):
    cuts = compute_quartile_cuts([row[3] for row in rows])
    sampled_rows = []
    for stratum in range(len(cuts) + 1):
        stratum_rows = [
            row for row in rows if sum(cut < row[3] for cut in cuts) == stratum
        ]
        stratum_rows.sort(
            key=lambda row: (hashlib.md5(get_hash_input(row).encode()).digest(), row[3])
        )
        sampled_rows += stratum_rows[
            : math.ceil(Fraction(fraction) * len(stratum_rows))
        ]
    return sampled_rows


def make_random_ratings(size, seed=0):
    rng = random.Random(seed)
    return [
        (
            key,
            rng.randrange(size // 3),
            rng.randrange(size // 5),
            rng.randint(1, 10) / 2,
            key,
        )
        for key in range(size)
    ]


def test_order_statistics_are_exact_with_wrong_initial_bounds_and_few_bins(spark):
    rng = random.Random(1)
    values = sorted([rng.expovariate(1) for _ in range(200)] + [0.5] * 100)
    df = spark.createDataFrame([(value,) for value in values], "value double")
    order_stats = OrderStatistics(
        df, F.lit(0), F.col("value"), {0: (50.0, 60.0)}, bins=8
    )
    for (_, rank), run in order_stats.find(
        (0, rank) for rank in (1, 40, 130, 250, 300)
    ).items():
        assert run.high == values[rank - 1]
        assert run.last == sum(value <= run.high for value in values)
    with pytest.raises(ValueError, match="rank 301"):
        order_stats.find([(0, 301)])


@few_examples
@given(st.lists(stars, min_size=1, max_size=30))
def test_strata_boundaries_match_quartiles(spark, ratings):
    strata = quartile_strata(
        make_ratings_df(spark, [(0, 0, 0, rating, 0) for rating in ratings])
    )
    assert strata.cuts == pytest.approx(compute_quartile_cuts(ratings))
    counts = Counter(sum(cut < rating for cut in strata.cuts) for rating in ratings)
    assert strata.sizes == [counts[stratum] for stratum in range(len(strata.cuts) + 1)]


def test_count_validation_accepts_only_true_quartile_cuts():
    n_accepted = 0
    for rng in map(random.Random, range(20_000)):
        ratings = rng.choices(range(5), k=rng.randint(1, 14))
        cuts = sorted(rng.sample(range(5), rng.randint(1, 3)))
        counts = Counter(sum(cut < rating for cut in cuts) for rating in ratings)
        strata = Strata(cuts, [counts[stratum] for stratum in range(len(cuts) + 1)])
        if strata.proven_by(dict(enumerate(map(ratings.count, cuts)))):
            assert cuts == compute_quartile_cuts(ratings)
            n_accepted += 1
    assert n_accepted > 50


@pytest.mark.parametrize(
    "cuts", [[1.5, 3.0, 4.0], [1.5, 2.5, 4.0], [0.5, 3.0], [3.0], []]
)
def test_quartiles_are_recomputed_only_when_estimated_cuts_are_wrong(
    spark, monkeypatch, cuts
):
    rows = make_random_ratings(501)
    key = ["row_key"]
    quartile_calls = []
    rows += [(1000 + n, 0, 0, 3.0, 0) for n in range(50)]
    hashed_df, strata = sampling.ticketed_strata(
        make_ratings_df(spark, rows), ["test"], key, 1
    )
    monkeypatch.setattr(
        sampling, "quartile_strata", lambda df: quartile_calls.append(df) or strata
    )
    is_sampled, actual_strata = nested_sample_condition(
        hashed_df, Strata(cuts, [0] * (len(cuts) + 1)), 0.3, "test", key, 1
    )
    expected = sample_by_sorting(rows, "0.3", lambda row: f"1:test:{row[0]}")
    assert collect_sorted_rows(hashed_df.filter(is_sampled), *key) == sorted(
        row[:1] for row in expected
    )
    assert actual_strata == strata and strata.cuts == [1.5, 3.0, 4.0]
    assert len(quartile_calls) == (cuts != strata.cuts)


@pytest.mark.parametrize(
    ("size", "share", "quota"),
    [(1, 0.1, 1), (10, 0.1, 1), (11, 0.1, 2), (100, 0.07, 7), (4, 1, 4)],
)
def test_sample_size_is_exact(spark, size, share, quota):
    df = make_ratings_df(spark, [(key, 0, 0, 3.0, 0) for key in range(size)])
    assert with_stratified_sample(df, share, "any").filter("sampled").count() == quota


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    rows = make_random_ratings(500)
    for seed, n_partitions in [(1, 1), (1, 7), (2, 3)]:
        df = make_ratings_df(spark, rows[::-1]).repartition(n_partitions)
        sampled_df = with_stratified_sample(df, 0.3, "test", seed=seed).filter(
            "sampled"
        )
        expected = sample_by_sorting(
            rows, "0.3", lambda row, seed=seed: f"{seed}:test:{row[0]}"
        )
        assert collect_sorted_rows(sampled_df, *df.columns) == sorted(expected)


def test_sample_cutoff_can_split_a_group_of_duplicates(spark):
    rows = (
        make_random_ratings(60)
        + [(0, 1, 1, rating, 5) for rating in (0.6, 0.7, 3.0, 5.0)] * 75
    )
    rows += [(0, 1, 1, 3.0, 5)] * 200
    key = ["user_id", "item_id", "ts"]
    sampled_df = with_stratified_sample(
        make_ratings_df(spark, rows), 0.5, "tune", key
    ).filter("sampled")
    expected = sample_by_sorting(
        rows, "0.5", lambda row: f"1:tune:{row[1]}:{row[2]}:{row[4]}"
    )
    actual = collect_sorted_rows(sampled_df, "user_id", "item_id", "rating", "ts")
    assert actual == sorted(row[1:] for row in expected)


def test_rejects_out_of_range_sample_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        with_stratified_sample(make_ratings_df(spark, []), 10, "any")


def test_nested_splits_are_disjoint_and_eval_rows_are_warm(spark):
    rows = make_random_ratings(600)
    splits = {
        name: collect_sorted_rows(df)
        for name, df in nested_splits(make_ratings_df(spark, rows)).items()
    }
    assert sorted(splits["dev"] + splits["holdout"]) == rows
    assert set(splits["train"] + splits["test"]) < set(splits["dev"])
    assert set(splits["tune_fit"] + splits["tune_eval"]) < set(splits["train"])
    for train_split, eval_split in [
        ("dev", "holdout"),
        ("train", "test"),
        ("tune_fit", "tune_eval"),
    ]:
        assert splits[eval_split] and not set(splits[train_split]) & set(
            splits[eval_split]
        )
        for column in (1, 2):
            assert {row[column] for row in splits[eval_split]} <= {
                row[column] for row in splits[train_split]
            }


@pytest.mark.parametrize(
    "wanted", [SET_NAMES, ["dev"], ["train", "holdout"], ["tune_eval"]]
)
def test_requested_nested_splits_match_reference(spark, wanted):
    ratings_df = make_ratings_df(spark, make_random_ratings(600))
    expected = by_hand.nested_sets(
        pd.DataFrame(make_random_ratings(600), columns=ratings_df.columns)
    )
    splits = nested_splits(ratings_df, wanted)
    assert list(splits) == list(wanted)
    for name, df in splits.items():
        assert collect_sorted_rows(df) == list(
            expected[name].itertuples(index=False, name=None)
        )
