"""Test boundary cases of the column expressions."""

import pytest
from pyspark.sql import functions as F

from halfstar.functions import time
from halfstar.functions.aggregates import mean, rmse, regularized_mean
from halfstar.functions.catalogue import genre_labels, release_year
from halfstar.functions.stars import clamp, is_valid_rating_row
from halfstar.sources.dataset import Dataset
from tests.support import make_ratings_df, collect_sorted_rows, write_tables


@pytest.fixture
def check(spark):
    def assert_column_values(column_fn, data_type, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_column_values


def test_rating_year_ignores_leap_days(check):
    check(
        time.rating_year,
        "long",
        {788399999: 1994, 788400000: 1995, -1: 1969, None: None},
    )


def test_rating_hour_rounds_half_to_even(check):
    hours = {
        0: 0,
        1800: 0,
        1801: 1,
        5400: 2,
        9000: 2,
        84599: 23,
        84600: 24,
        86400: 0,
        -1: 24,
    }
    check(time.rating_hour, "long", hours)


def test_age_bucket_counts_whole_months_and_is_non_negative(check):
    months = {0: 0, 2591999: 0, 2592000: 1, -5: 0, None: None}
    check(lambda ts: time.age_bucket(ts, F.lit(0)), "long", months)


def test_tenure_bucket_width_increases(check):
    buckets = {
        2591999: 0,
        2592000: 1,
        10367999: 1,
        10368000: 2,
        -(10**9): 0,
        None: None,
    }
    check(lambda ts: time.tenure_bucket(ts, F.lit(0)), "long", buckets)


def test_age_bucket_does_not_overflow_on_max_time_span(check):
    check(
        lambda ts: time.age_bucket(ts, F.lit(-(2**63))),
        "long",
        {2**63 - 1: 2**64 // time.MONTH},
    )


def test_clamp_preserves_nulls(check):
    check(clamp, "double", {-0.2: 0.0, 0.3: 0.3, 5.1: 5.0, None: None})


def test_genre_labels_are_deduplicated_without_normalization(check):
    check(
        genre_labels,
        "string",
        {"A|a|A |A||": ["A", "a", "A "], "": [], "|": [], None: []},
    )


def test_release_year_is_parsed_from_title_suffix(check):
    years = {
        "Vexlur (1994) ": 1994,
        "(1984) (2001)": 2001,
        "2001": None,
        "(1984) II": None,
    }
    check(release_year, "string", {**years, None: None})


def test_is_valid_rating_row_never_returns_null(spark):
    ratings = [0.0, 5.0, 5.01, -0.01, float("nan"), None]
    rows = [(key, 1, 1, rating, 0) for key, rating in enumerate(ratings)] + [
        (9, 1, 1, 3.0, None)
    ]
    flags = collect_sorted_rows(
        make_ratings_df(spark, rows).select(
            "row_key", is_valid_rating_row().alias("usable")
        )
    )
    assert [is_valid for _, is_valid in flags] == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_negative_zero_rating_is_valid_when_read_from_parquet(spark, tmp_path):
    assert (
        Dataset(
            spark, write_tables(tmp_path, ratings=[(1, 1, 1, -0.0, 0)])
        ).ratings.count()
        == 1
    )


def test_strict_aggregates_propagate_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0)], "pred double, rating double")
    pred = F.col("pred")
    metrics = df.agg(
        rmse(pred), rmse(pred, strict=True), mean(pred), mean(pred, strict=True)
    )
    assert tuple(metrics.first()) == (1.0, None, 1.0, None)


def test_regularized_mean_shrinks_towards_zero(spark):
    means = spark.range(1, 4).agg(
        *[regularized_mean(F.col("id"), lam) for lam in (0, 1, 3)]
    )
    assert tuple(means.first()) == (2.0, 1.5, 1.0)
