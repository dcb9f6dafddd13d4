"""Check profiling, validation, ranking and streaming jobs against pandas reference results."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from halfstar.plans import profiles, study
from tests import by_hand
from tests.by_hand import DAY, PAIR, assert_rows, read_valid_events, read_films, served
from tests.support import (
    LAMBDA,
    compute_basic_effects,
    compute_basic_predictions,
    rmse,
    collect_sorted_rows,
    parametrize_runs,
    shrunk,
    usable,
)


@parametrize_runs("audit_ratings", "awkward")
def test_audit_ratings(run):
    rows = pd.DataFrame(
        pq.read_table(f"{run.folder}/ratings.parquet").to_pylist(), dtype=object
    )
    null_mask = rows.map(lambda value: value is None)
    rating_values = rows.rating.astype(float)
    counts = {
        "rows": len(rows),
        **{
            f"null_{name.removesuffix('_id')}": null_mask[name].sum()
            for name in rows.columns[1:]
        },
        "out_of_range": (~null_mask.rating & ~rating_values.between(0, 5)).sum(),
        "not_half_star": (rating_values[rating_values.between(0, 5)] % 0.5 > 0).sum(),
        "unlisted_item": (
            ~rows.item_id.dropna().isin(read_films(run.folder).index)
        ).sum(),
        "repeated_row": rows.drop(columns="row_key").map(repr).duplicated().sum(),
        "repeated_pair": rows[PAIR].dropna().duplicated().sum(),
    }
    assert_rows(run, counts.items())


@parametrize_runs("dataset_overview", "awkward")
def test_dataset_overview(run):
    rows = usable(run.folder)
    genre_sets = rows.item_id.map(read_films(run.folder).genres)
    counts = len(rows), *rows[PAIR].nunique(), genre_sets.nunique()
    rating_stats = rows.rating.mean(), (rows.rating % 1 == 0).mean()
    assert_rows(run, [(*counts, *rating_stats, rows.ts.min(), rows.ts.max())])


@parametrize_runs("rating_distribution", "awkward")
def test_rating_distribution(run):
    counts = usable(run.folder).rating.value_counts()
    assert_rows(run, [(rating, n, n / 1000) for rating, n in counts.items()])


@parametrize_runs("user_activity", "awkward")
def test_user_activity(run):
    by_user = usable(run.folder).groupby("user_id")
    aggregations = {
        "row_key": "size",
        "item_id": "nunique",
        "rating": "mean",
        "ts": ["min", "max"],
    }
    assert_rows(run, by_user.agg(aggregations).itertuples())


@parametrize_runs("item_activity", "awkward")
def test_item_activity(run):
    ratings = usable(run.folder)
    films = read_films(run.folder)
    expected = []
    for item in {*ratings.item_id, *films.index}:
        rows = ratings[ratings.item_id == item]
        stats = len(rows), rows.user_id.nunique(), rows.rating.mean(), rows.ts.min()
        expected.append((item, item in films.index, films.title.get(item), *stats))
    assert_rows(run, expected)


@parametrize_runs("genre_year_profile", "awkward")
def test_genre_year_profile(run):
    labels = (
        read_films(run.folder)
        .genres.dropna()
        .map(lambda text: set(text.split("|")) - {""})
    )
    rows = by_hand.with_time_buckets(usable(run.folder)).join(
        labels.explode(), "item_id"
    )
    aggregations = {"row_key": "size", "user_id": "nunique", "rating": "mean"}
    assert_rows(
        run, rows.groupby(["genres", "year"]).agg(aggregations).reset_index().values
    )


def test_activity_histogram_respects_options(spark, folders):
    bins = profiles.activity_histogram(
        spark, folders["sample"], limits=(3, 40), width=4
    )
    assert dict(collect_sorted_rows(bins)) == by_hand.count_activity_bins(
        usable(folders["sample"]), 3, 40, 4
    )


def test_tune_final_lambda_respects_options(spark, folders):
    options = {
        "wide": (0, 20, 3),
        "narrow": (7, 7, 1),
        "shares": (0.2, 0.1, 0.4),
        "seed": 5,
    }
    curves = study.tune_final_lambda(spark, folders["awkward"], **options)
    splits = by_hand.nested_sets(usable(folders["awkward"]), seed=5, tenths=(2, 1, 4))
    expected = []
    for lam in (0, 7, 10, 20):
        rows = by_hand.with_final_effects(splits["tune_fit"], splits["tune_eval"], lam)
        metrics = lam, len(rows), rows.pred.count(), rmse(rows.pred, rows.rating)
        expected.append(pytest.approx(metrics))
    assert collect_sorted_rows(curves, "lam", "n_rows", "n_scored", "rmse") == expected


@parametrize_runs("cross_validate_lambda", "awkward")
def test_cross_validate_lambda(run):
    ratings, expected = usable(run.folder), []
    for lam in range(11):
        fold_masks = [ratings.row_key % 5 == fold for fold in range(5)]
        folds = [
            compute_basic_predictions(ratings[~mask], ratings[mask], lam)
            for mask in fold_masks
        ]
        pooled_rmse = rmse(pd.concat(folds).raw, pd.concat(folds).rating)
        expected += [
            (i, lam, len(df), rmse(df.raw, df.rating), pooled_rmse)
            for i, df in enumerate(folds)
        ]
    assert_rows(run, expected)


@parametrize_runs("yearly_backtest", "awkward")
def test_yearly_backtest(run):
    ratings = by_hand.with_time_buckets(usable(run.folder))
    expected = []
    for year, rows in list(ratings.groupby("year"))[1:]:
        train = ratings[ratings.year < year]
        rows = served(train, rows)
        errors = rmse(rows.pred, rows.rating), rmse(rows.pred[rows.warm], rows.rating)
        expected.append((year, len(train), len(rows), rows.warm.sum(), *errors))
    assert_rows(run, expected)


@parametrize_runs("bin_width_sweep", "awkward")
def test_bin_width_sweep(run):
    ratings = usable(run.folder)
    probe = usable(run.folder, "probe_ratings")
    expected = []
    for age_days, tenure_days in product([1, 7, 30, 365], repeat=2):
        rows = by_hand.with_final_effects(
            ratings, probe, age_days=age_days, tenure_days=tenure_days
        )
        error = rmse(rows[["raw", "b_f", "b_d"]].sum(axis=1).clip(0, 5), rows.rating)
        expected.append(
            (age_days, tenure_days, len(rows), rows.pred.isna().sum(), error)
        )
    assert_rows(run, expected)


@parametrize_runs("lambda_pair_grid", "awkward")
def test_lambda_pair_grid(run):
    ratings, errors = usable(run.folder), {}
    rows = compute_basic_predictions(ratings, usable(run.folder, "probe_ratings"))
    for item_lam, user_lam in product(range(11), repeat=2):
        mu, b_i, _ = compute_basic_effects(ratings, item_lam)
        b_u = shrunk(
            ratings.rating - mu - ratings.item_id.map(b_i), ratings.user_id, user_lam
        )
        predictions = mu + rows.item_id.map(b_i) + rows.user_id.map(b_u)
        errors[item_lam, user_lam] = rmse(predictions, rows.rating)
    best = min(errors, key=errors.get)
    assert_rows(
        run, [(*pair, len(rows), error, pair == best) for pair, error in errors.items()]
    )


@parametrize_runs("ranking_quality", "awkward")
def test_ranking_quality(run):
    def compute_dcg(relevances):
        return sum(
            value / np.log2(position)
            for position, value in enumerate(list(relevances)[:10], 2)
        )

    ratings, expected = usable(run.folder), []
    rows = compute_basic_predictions(ratings, usable(run.folder, "probe_ratings"))
    rows["place"] = -rows.item_id.map(compute_basic_effects(ratings)[1]).round(9)
    for user, relevances in (
        rows.sort_values(["place", "row_key"]).groupby("user_id").rating
    ):
        ideal_dcg = compute_dcg(sorted(relevances, reverse=True))
        expected.append(
            (
                user,
                len(relevances),
                compute_dcg(relevances),
                compute_dcg(relevances) / ideal_dcg if ideal_dcg else None,
            )
        )
    assert_rows(run, expected)


@parametrize_runs("as_of_effects", "awkward")
def test_as_of_effects(run):
    rows = usable(run.folder).sort_values("ts", ignore_index=True)
    users, items, ratings, timestamps = (
        rows[name].to_numpy() for name in (*PAIR, "rating", "ts")
    )
    residuals, expected = np.zeros(len(rows)), []
    for i, row in enumerate(rows.itertuples(index=False)):
        past_mask = timestamps < row.ts
        mu = ratings[past_mask].mean() if past_mask.any() else np.nan
        item_mask = past_mask & (items == row.item_id)
        user_mask = past_mask & (users == row.user_id)
        b_i = (ratings[item_mask] - mu).sum() / (item_mask.sum() + LAMBDA)
        b_u = residuals[user_mask].sum() / (user_mask.sum() + LAMBDA)
        residuals[i] = np.nan_to_num(row.rating - mu - b_i)
        expected.append((*row, mu, item_mask.sum(), b_i, user_mask.sum(), b_u))
    assert_rows(run, expected)


@parametrize_runs("stream_latest_ratings", "awkward")
def test_stream_latest_ratings(run):
    by_user_item = (
        read_valid_events(run.folder).sort_values(["ts", "event_id"]).groupby(PAIR)
    )
    assert_rows(run, by_user_item.last().assign(n_events=by_user_item.size()))


@parametrize_runs("stream_rating_distribution", "awkward")
def test_stream_rating_distribution(run):
    events = read_valid_events(run.folder)
    is_late = (
        events.received_at.map(lambda received_at: received_at.timestamp() // 1)
        - events.ts
        > DAY
    )
    daily_counts = is_late.groupby([events.ts // DAY, events.rating]).agg(
        ["size", "sum"]
    )
    assert_rows(run, daily_counts.reset_index().itertuples(index=False))


@parametrize_runs("stream_user_activity", "awkward")
def test_stream_user_activity(run):
    by_user = pd.concat([usable(run.folder), read_valid_events(run.folder)]).groupby(
        "user_id"
    )
    activity = by_user.ts.agg(n_ratings="size", first_ts="min", last_ts="max")
    tenure = np.floor(np.sqrt((activity.last_ts - activity.first_ts) / (30 * DAY)))
    expected = activity.assign(n_new=by_user.event_id.count(), user_tenure=tenure)
    assert_rows(run, expected.query("n_new > 0"))


@parametrize_runs("stream_item_effects", "awkward")
def test_stream_item_effects(run):
    rows = pd.concat(
        [usable(run.folder), read_valid_events(run.folder)], ignore_index=True
    )
    mu, b_i, _ = compute_basic_effects(rows)
    counts = rows.groupby("item_id").event_id.agg(n="size", n_new="count")
    assert_rows(run, counts.assign(mu=mu, b_i=b_i))


@parametrize_runs("stream_daily_rmse", "awkward")
def test_stream_daily_rmse(run):
    events = served(usable(run.folder), read_valid_events(run.folder))
    expected = []
    for day, rows in events.groupby(events.ts // DAY):
        errors = (rows.pred - rows.rating).mean(), rmse(rows.pred, rows.rating)
        expected.append((day, len(rows), (~rows.warm).sum(), *errors))
    assert_rows(run, expected)


@parametrize_runs("stream_score_requests", "awkward")
def test_stream_score_requests(run):
    ratings, expected = usable(run.folder), []
    mu, b_i, b_u = compute_basic_effects(ratings)
    fitted = by_hand.with_final_effects(ratings, ratings)
    b_f = fitted.groupby("age").b_f.first()
    b_d = fitted.groupby("tenure").b_d.first()

    def months_since_first_rating(request, key):
        first_ts = ratings.ts[ratings[key] == request[key]].min()
        return np.maximum(np.float64(request["ts"]) - first_ts, 0) / (30 * DAY)

    for request in pq.read_table(f"{run.folder}/score_requests.parquet").to_pylist():
        age, tenure = np.floor(
            [
                months_since_first_rating(request, "item_id"),
                np.sqrt(months_since_first_rating(request, "user_id")),
            ]
        )
        effects = [b_i.get(request["item_id"]), b_u.get(request["user_id"])]
        effects += [b_f.get(age), b_d.get(tenure)]
        matched_effects = [effect for effect in effects if effect is not None]
        expected.append(
            (
                *list(request.values())[:3],
                len(matched_effects),
                np.clip(mu + sum(matched_effects), 0, 5),
            )
        )
    assert_rows(run, expected)


@parametrize_runs("stream_request_outcomes", "awkward")
def test_stream_request_outcomes(run):
    requests = (
        pq.read_table(f"{run.folder}/score_requests.parquet").drop_null().to_pandas()
    )
    rows = served(usable(run.folder), read_valid_events(run.folder)).merge(
        requests, on=PAIR
    )
    rows["wait_seconds"] = rows.ts_x - rows.ts_y
    assert_rows(run, rows[rows.wait_seconds.between(0, DAY)])
