"""Check loss differences from the best candidate and their standard errors.

Expected values come from manual calculation, pandas and bootstrap resampling.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.models.gaps import paired_loss_differences
from tests import by_hand
from tests.support import collect_sorted_rows, parametrize_runs, usable


def test_loss_differences_use_only_rows_scored_by_both_candidates(spark):
    """For ``a - b``, user 1 sums to 4 over two rows and user 2 to 8 over one row.

    The mean is 4 per row, so each user's sum deviates from its expected value by 4.
    """
    rows = [
        (1, 2.0, 1.0, 3.0, None),
        (1, 4.0, 1.0, None, None),
        (2, 9.0, 1.0, None, None),
        (3, 7.0, None, 7.0, 7.0),
    ]
    losses_df = spark.createDataFrame(
        rows, "user_id long, a double, b double, c double, d double"
    )
    assert collect_sorted_rows(
        paired_loss_differences(losses_df, list(map(F.col, "abcd")), best=1)
    ) == [
        (0, 3, 4.0, pytest.approx(8 / 3)),
        (1, 3, 0.0, 0.0),
        (2, 1, 2.0, None),
        (3, 0, None, None),
    ]


def test_standard_error_is_clustered_by_user(spark):
    rng = np.random.default_rng(0)
    user_ids = rng.integers(0, 300, 9000)
    rows = pd.DataFrame(
        {"user_id": user_ids, "loss": rng.normal(size=300)[user_ids] + rng.random(9000)}
    )
    _, (*_, std_error) = collect_sorted_rows(
        paired_loss_differences(
            spark.createDataFrame(rows), [F.lit(0.0), F.col("loss")], best=0
        )
    )
    user_stats = rows.groupby("user_id").loss.agg(["sum", "size"]).to_numpy()
    totals, sizes = user_stats[rng.integers(0, 300, (4000, 300))].sum(axis=1).T
    assert std_error == pytest.approx((totals / sizes).std(), rel=0.05)
    assert std_error > 4 * rows.loss.sem()


@parametrize_runs("lambda_gaps", "awkward")
def test_selects_largest_lambda_within_one_standard_error(run):
    splits = by_hand.nested_sets(usable(run.folder))
    losses = {}
    for lam in np.linspace(0, 10, 41):
        rows = by_hand.with_final_effects(splits["tune_fit"], splits["tune_eval"], lam)
        losses[lam] = (rows.raw + rows.b_d - rows.rating).dropna() ** 2
    losses = pd.DataFrame(losses)
    loss_diffs = losses.sub(losses[losses.mean().idxmin()], axis=0)
    user_deviations = (loss_diffs - loss_diffs.mean()).groupby(rows.user_id).sum()
    std_errors = user_deviations.std() * np.sqrt(len(user_deviations)) / len(loss_diffs)
    lambdas_within_one_se = list(loss_diffs.columns[loss_diffs.mean() <= std_errors])

    actual = run.result.to_pandas().sort_values("lam")
    expected = np.column_stack([losses.mean() ** 0.5, loss_diffs.mean(), std_errors])
    np.testing.assert_allclose(
        actual[["rmse", "gap", "std_error"]], expected, atol=1e-9
    )
    assert list(actual.lam[actual.is_close]) == lambdas_within_one_se
    assert list(actual.lam[actual.is_safest]) == lambdas_within_one_se[-1:]


@parametrize_runs("method_gaps", "sample")
def test_mean_baseline_is_flagged_worse_and_best_method_is_not(run):
    actual = run.result.to_pandas().sort_values("rank").set_index("method")
    best = actual.iloc[0]
    baseline = actual.loc["mean"]
    assert (best.gap, best.std_error, best.is_worse) == (0, 0, False)
    assert baseline.is_worse and baseline.gap == pytest.approx(
        baseline.rmse**2 - best.rmse**2, abs=0.01
    )
