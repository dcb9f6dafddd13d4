"""Pandas reference implementations of the splits and models, complementing the SQL checks."""

from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    LAMBDA,
    compute_basic_effects,
    compute_basic_predictions,
    rmse,
    shrunk,
)

DAY = 86_400
PAIR = ["user_id", "item_id"]
SPLITS = (
    ("holdout", "dev", "holdout"),
    ("test", "train", "test"),
    ("tune", "tune_fit", "tune_eval"),
)


def assert_rows(run, expected):
    """Assert that the job returned ``expected`` in any order. Leading columns must form a key."""
    if isinstance(expected, pd.DataFrame):
        expected = expected.reset_index()[run.result.schema.names].itertuples(
            index=False
        )
    expected_rows = sorted(
        [None if pd.isna(value) else value for value in row] for row in expected
    )
    assert sorted(list(row.values()) for row in run.result.to_pylist()) == [
        pytest.approx(row, abs=1e-9) for row in expected_rows
    ]


def read_valid_events(folder):
    events = (
        pd.read_parquet(f"{folder}/rating_feed.parquet")
        .dropna()
        .drop_duplicates("event_id")
    )
    return events[events.rating.between(0, 5)].astype(
        dict.fromkeys([*PAIR, "ts"], "int64")
    )


def served(ratings, rows):
    """Return ``rows`` with the basic model's clamped ``pred`` and a ``warm`` flag."""
    mu, b_i, b_u = compute_basic_effects(ratings)
    effects = pd.DataFrame({"b_i": rows.item_id.map(b_i), "b_u": rows.user_id.map(b_u)})
    return rows.assign(
        pred=(mu + effects.sum(axis=1)).clip(0, 5), warm=effects.notna().all(axis=1)
    )


def read_films(folder):
    return pd.read_parquet(f"{folder}/films.parquet").set_index("item_id")


def nested_sets(ratings, key=("row_key",), seed=1, tenths=(1, 3, 5)):
    splits, rows = {}, ratings.reset_index(drop=True)
    for (stage, fit_name, eval_name), eval_tenths in zip(SPLITS, tenths):
        cutoffs = {
            q for q in rows.rating.quantile([0.25, 0.5, 0.75]) if q > rows.rating.min()
        }
        hash_inputs = [
            ":".join(map(str, [seed, stage, *values]))
            for values in rows[list(key)].values
        ]
        ordered = rows.assign(
            ticket=[md5(text.encode()).hexdigest() for text in hash_inputs]
        )
        ordered = ordered.sort_values(["ticket", "rating"])
        strata = ordered.rating.groupby(
            np.searchsorted(sorted(cutoffs), ordered.rating)
        )
        is_sampled = (10 * strata.cumcount() < eval_tenths * strata.transform("size"))[
            rows.index
        ]
        unsampled = rows[~is_sampled]
        is_warm = (
            is_sampled
            & rows.user_id.isin(unsampled.user_id)
            & rows.item_id.isin(unsampled.item_id)
        )
        splits[eval_name] = rows[is_warm]
        splits[fit_name] = rows = rows[~is_warm if stage == "holdout" else ~is_sampled]
    return splits


def with_time_buckets(rows, age_days=30, tenure_days=30):
    def elapsed_periods(key, period_days):
        return (rows.ts - rows.groupby(key).ts.transform("min")) / (period_days * DAY)

    return rows.assign(
        age=np.floor(elapsed_periods("item_id", age_days)),
        tenure=np.floor(np.sqrt(elapsed_periods("user_id", tenure_days))),
        year=rows.ts // (365 * DAY) + 1970,
        hour=np.rint(rows.ts % DAY / 3600),
    )


def with_final_effects(ratings, rows, lam=LAMBDA, **bucket_widths):
    """Return the warm ``rows`` with ``raw``, ``b_f``, ``b_d`` and their clamped sum, ``pred``."""
    fitted = with_time_buckets(
        compute_basic_predictions(ratings, ratings, lam), **bucket_widths
    )
    rows = with_time_buckets(
        compute_basic_predictions(ratings, rows, lam), **bucket_widths
    )
    b_f = shrunk(fitted.rating - fitted.raw, fitted.age, lam)
    b_d = shrunk(fitted.rating - fitted.raw - fitted.age.map(b_f), fitted.tenure, lam)
    rows = rows.assign(b_f=rows.age.map(b_f), b_d=rows.tenure.map(b_d))
    return rows.assign(pred=(rows.raw + rows.b_f + rows.b_d).clip(0, 5))


def predict_requests(ratings, rows, lam=LAMBDA):
    """Return ``rows`` with all four effects and ``pred``.

    Item age and user tenure are measured from each item's and user's first row in ``ratings``.
    """
    mu, b_i, b_u = compute_basic_effects(ratings, lam)
    fitted = with_final_effects(ratings, ratings, lam)
    first_timestamps = (rows[key].map(ratings.groupby(key).ts.min()) for key in PAIR)
    tenure, age = (
        (rows.ts - first_ts).clip(0) / (30 * DAY) for first_ts in first_timestamps
    )
    rows = rows.assign(
        b_i=rows.item_id.map(b_i),
        b_u=rows.user_id.map(b_u),
        b_f=np.floor(age).map(fitted.groupby("age").b_f.first()),
        b_d=np.floor(np.sqrt(tenure)).map(fitted.groupby("tenure").b_d.first()),
    )
    return rows.assign(
        pred=(mu + rows[["b_i", "b_u", "b_f", "b_d"]].sum(axis=1)).clip(0, 5)
    )


def ladder_errors(train, test):
    train, test = (
        with_time_buckets(compute_basic_predictions(train, rows, 0))
        for rows in (train, test)
    )
    residual = train.rating - train.raw
    genre_residual = residual - residual.groupby(train.genres).transform("mean")

    def group_mean(values, key):
        return test[key].map(values.groupby(train[key]).mean())

    genre_pred = test.raw + group_mean(residual, "genres")
    age_pred = test.raw + group_mean(residual, "age")
    strict_preds = {
        "mean": pd.Series(train.rating.mean(), test.index),
        "item": group_mean(train.rating, "item_id"),
        "user": test.raw,
        "genre": genre_pred,
        "year": genre_pred + group_mean(genre_residual, "year").fillna(0),
        "hour": genre_pred + group_mean(genre_residual, "hour"),
    }
    return {
        **{
            name: None if p.isna().any() else rmse(p, test.rating)
            for name, p in strict_preds.items()
        },
        "item_age": rmse(age_pred, test.rating),
        "user_tenure": rmse(age_pred + group_mean(residual, "tenure"), test.rating),
    }


def count_activity_bins(ratings, min_count, max_count, bin_width=10):
    counts = ratings.user_id.value_counts()
    bin_centers = (
        np.ceil(counts[counts.between(min_count, max_count)] / bin_width - 0.5)
        * bin_width
    )
    return bin_centers.value_counts().to_dict()
