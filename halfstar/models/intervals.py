"""Prediction intervals from split conformal calibration, grouped by support (rating count).

Predictions are more accurate for a film with thousands of ratings than for a new one. Hold-out
ratings are therefore grouped by the order of magnitude of their film's and user's rating counts,
and each group's margin is a quantile of its absolute errors. For requests exchangeable with those
ratings, the intervals reach at least the stated coverage, whatever the error distribution.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import MAX_RATING, MIN_RATING, clamp
from halfstar.models.additive import AdditiveModel
from halfstar.operators.selection import OrderStatistics
from halfstar.sources.bundles import Bundle
from halfstar.sources.scratch import materialize, scratch_scope

DEFAULT_COVERAGE = 0.9
RATING_RANGE_WIDTH = float(MAX_RATING - MIN_RATING)

# A count has 0 to 19 digits, so there are at most 400 groups.
_N_MAGNITUDES = 20
_N_BINS = 1024


@dataclass(frozen=True)
class CalibratedModel:
    """A model with a ``(group, n_calibration, margin)`` tuple for each calibration group."""

    model: AdditiveModel
    coverage: float
    margins: list[tuple[int, int, float]]

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return support buckets, a prediction and an interval for each request independently."""
        groups = F.array(*(F.lit(group) for group, _, _ in self.margins)).cast(
            "array<long>"
        )
        group_index = F.array_position(groups, _calibration_group())
        counts = F.lit([0, *(n for _, n, _ in self.margins)]).cast("array<long>")
        margins = F.lit(
            [RATING_RANGE_WIDTH, *(margin for _, _, margin in self.margins)]
        )
        pred, margin = F.col("pred"), F.col("margin")
        return (
            self.model.attach(requests)
            .select(
                "request_id",
                "user_id",
                "item_id",
                _support_bucket("item_n").alias("item_support"),
                _support_bucket("user_n").alias("user_support"),
                self.model.stars(fallback=True).alias("pred"),
                counts[group_index].alias("n_calibration"),
                margins[group_index].alias("margin"),
            )
            .withColumns(
                {"pred_low": clamp(pred - margin), "pred_high": clamp(pred + margin)}
            )
        )

    def save(self, path: str) -> None:
        """Overwrite the model and margins together. The model can still be loaded on its own."""
        bundle = self.model.to_bundle()
        calibration = {"ranges": {"coverage": self.coverage, "margins": self.margins}}
        Bundle(bundle.parameters | calibration, bundle.tables).save(
            self.model.items.sparkSession, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedModel | None":
        """Load the model, or return None if it is missing or not calibrated since it changed."""
        bundle = Bundle.load(spark, path) if Bundle.exists(spark, path) else Bundle()
        calibration = bundle.parameters.get("ranges")
        return calibration and cls(AdditiveModel.from_bundle(bundle), **calibration)


def calibrate(
    model: AdditiveModel, holdout: DataFrame, coverage: float = DEFAULT_COVERAGE
) -> CalibratedModel:
    """Set each group's margin to rank ``ceil(coverage * (n + 1))`` of its ``n`` absolute errors.

    The order statistic is found by counting, so a skewed group holding most of the rows is never
    sorted. A group too small to have that rank gets the full rating range as its margin.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must be between 0 and 1, not {coverage}")
    error = F.abs(model.stars(fallback=True) - F.col("rating")).alias("error")
    with scratch_scope():
        errors = materialize(
            model.attach(holdout).select(_calibration_group().alias("group"), error)
        )
        sizes = dict(errors.groupBy("group").count().collect())
        ranks = {
            group: math.ceil(Fraction(str(coverage)) * (n + 1))
            for group, n in sizes.items()
        }
        target_ranks = [
            (group, rank) for group, rank in ranks.items() if rank <= sizes[group]
        ]
        margins = dict.fromkeys(sizes, RATING_RANGE_WIDTH)
        if target_ranks and model.n_ratings:
            expected_bounds = {
                group: (0, RATING_RANGE_WIDTH) for group, _ in target_ranks
            }
            order_stats = OrderStatistics(
                errors, F.col("group"), F.col("error"), expected_bounds, _N_BINS
            )
            margins |= {
                group: result.high
                for (group, _), result in order_stats.find(target_ranks).items()
            }
    return CalibratedModel(
        model, coverage, [(g, sizes[g], margins[g]) for g in sorted(sizes)]
    )


def _digits(count_col: str) -> Column:
    """Return the number of digits in a count column, or 0 for an unseen id."""
    return F.coalesce(F.length(F.col(count_col).cast("string")), F.lit(0))


def _support_bucket(count_col: str) -> Column:
    return F.lit([0, *(10**power for power in range(_N_MAGNITUDES - 1))])[
        _digits(count_col)
    ]


def _calibration_group() -> Column:
    return (_digits("item_n") * _N_MAGNITUDES + _digits("user_n")).cast("long")
