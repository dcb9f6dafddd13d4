"""Point-in-time effects as of just before each rating: model features without future leakage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.models.additive import DEFAULT_LAMBDA
from halfstar.operators.history import with_running_totals
from halfstar.operators.tallies import RunningTotal

_EFFECTS_SCHEMA = "mu double, n_item long, b_i double, n_user long, b_u double"


def with_point_in_time_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Add ``mu``, ``n_item``, ``b_i``, ``n_user`` and ``b_u`` from strictly earlier ratings.

    The item effect is relative to the current row's ``mu``. The user effect sums each earlier
    rating's residual as of that rating's own timestamp. With no earlier ratings, ``mu`` is null
    and effects are 0. All input ratings must be valid.
    """

    def get_ratings(table: pa.Table) -> np.ndarray:
        return table["rating"].to_numpy().astype(float)

    def compute_residuals(table: pa.Table) -> np.ndarray:
        return get_ratings(table) - table["mu"].to_numpy() - table["b_i"].to_numpy()

    def compute_regularized_mean(residual_sum: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.divide(
            residual_sum, n + float(lam), out=np.zeros(len(n)), where=n > 0
        )

    def compute_global_mean(_: pa.Table, n: np.ndarray, total: np.ndarray) -> dict:
        return {"mu": total / np.where(n > 0, n, np.nan)}

    def compute_item_effect(table: pa.Table, n: np.ndarray, total: np.ndarray) -> dict:
        return {
            "n_item": n,
            "b_i": compute_regularized_mean(total - n * table["mu"].to_numpy(), n),
        }

    def compute_user_effect(_: pa.Table, n: np.ndarray, total: np.ndarray) -> dict:
        return {"n_user": n, "b_u": compute_regularized_mean(total, n)}

    steps = [
        RunningTotal(None, get_ratings, compute_global_mean),
        RunningTotal("item_id", get_ratings, compute_item_effect),
        RunningTotal("user_id", compute_residuals, compute_user_effect),
    ]
    return with_running_totals(ratings, steps, _EFFECTS_SCHEMA)
