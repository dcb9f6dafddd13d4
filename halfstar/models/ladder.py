"""Additive methods of increasing complexity, and their comparison on a test set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import rmse, row_count
from halfstar.functions.stars import clamp
from halfstar.models import additive
from halfstar.models.additive import (
    FINAL_CONTEXT,
    GENRE,
    HOUR,
    ITEM,
    ITEM_AGE,
    TENURE,
    INDEPENDENT_TENURE,
    USER,
    YEAR,
    AdditiveModel,
    Effect,
)
from halfstar.operators.grids import aggregate_to_rows
from halfstar.operators.joins import union_all
from halfstar.operators.ranking import round_score


@dataclass(frozen=True)
class Method:
    """A prediction method: the terms added to ``mu``, and whether the sum is clamped.

    The error of a ``strict`` method is null if any prediction is null. Methods with elapsed-time
    buckets are expected to produce a few null predictions, which are skipped.
    """

    name: str
    terms: tuple[Effect, ...]
    strict: bool = True
    clamped: bool = False

    def prediction(self, model: AdditiveModel) -> Column:
        total = model.prediction(self.terms)
        return clamp(total) if self.clamped else total


BY_MEAN = Method("mean", ())
BY_ITEM = Method("item", (ITEM,))
BY_USER = Method("user", (ITEM, USER))
BY_GENRE = Method("genre", (ITEM, USER, GENRE))
BY_YEAR = Method("year", (ITEM, USER, GENRE, YEAR))
BY_HOUR = Method("hour", (ITEM, USER, GENRE, HOUR))
BY_ITEM_AGE = Method("item_age", (ITEM, USER, ITEM_AGE), strict=False)
BY_TENURE = Method(
    "user_tenure", (ITEM, USER, ITEM_AGE, INDEPENDENT_TENURE), strict=False
)
LADDER = (BY_MEAN, BY_ITEM, BY_USER, BY_GENRE, BY_YEAR, BY_HOUR, BY_ITEM_AGE, BY_TENURE)

# Both regularized methods fit the item-age effect, but only the final one uses it to predict.
REGULARIZED = Method("regularized", (ITEM, USER, TENURE), strict=False, clamped=True)
FINAL = Method("final", (ITEM, USER, ITEM_AGE, TENURE), strict=False, clamped=True)

MAIN_RUNGS = (BY_MEAN, BY_ITEM, BY_USER, BY_ITEM_AGE, BY_TENURE)


def fit_methods(
    ratings: DataFrame,
    methods: Sequence[Method],
    films: DataFrame | None = None,
    lam: float = 0,
) -> AdditiveModel:
    """Fit one model with every effect that the methods use, unregularized by default."""
    terms = dict.fromkeys(term for method in methods for term in method.terms)
    if set(terms) <= {ITEM}:
        return additive.fit_item_effects(ratings, lam)
    context = [term for term in terms if term not in (ITEM, USER)]
    return additive.fit(ratings, context, lam, films)


def method_errors(
    model: AdditiveModel, enriched_df: DataFrame, methods: Sequence[Method]
) -> DataFrame:
    """Return ``(method, n_rows, n_scored, rmse)`` for each method, computed in a single pass.

    ``enriched_df`` must already be joined to the model's effects.
    """
    metrics = [
        {
            "method": F.lit(method.name),
            "n_rows": row_count(),
            "n_scored": F.count(method.prediction(model)),
            "rmse": rmse(method.prediction(model), method.strict),
        }
        for method in methods
    ]
    return aggregate_to_rows(enriched_df, metrics)


def ladder_errors(
    train: DataFrame,
    test: DataFrame,
    films: DataFrame | None = None,
    methods: Sequence[Method] = LADDER,
) -> DataFrame:
    """Return :func:`method_errors` for unregularized methods that share one fit on ``train``."""
    model = fit_methods(train, methods, films)
    return method_errors(model, _attach_test_effects(model, test), methods)


def regularized_error(train: DataFrame, test: DataFrame, lam: float) -> DataFrame:
    """Return :func:`method_errors` for the regularized method, with the ``lam`` used to fit it."""
    model = additive.fit(train, FINAL_CONTEXT, lam)
    errors = method_errors(model, _attach_test_effects(model, test), [REGULARIZED])
    return errors.withColumn("lam", F.lit(model.lam))


def rank_methods(unregularized: DataFrame, regularized: DataFrame) -> DataFrame:
    """Rank the main methods and the regularized method by ascending RMSE."""
    main_errors = unregularized.filter(
        F.col("method").isin([method.name for method in MAIN_RUNGS])
    )
    rank = rmse_rank().alias("rank")
    return union_all([main_errors, regularized]).select(
        "method", "lam", "n_scored", "rmse", rank
    )


def rmse_rank() -> Column:
    """Rank a small set of methods by RMSE, with nulls last and ties broken by name."""
    window = Window.orderBy(round_score("rmse").asc_nulls_last(), "method")
    return F.row_number().over(window).cast("long")


def final_predictions(model: AdditiveModel, holdout: DataFrame) -> DataFrame:
    """Return the hold-out rows with the final method's prediction in ``pred``."""
    enriched_df = model.anchored_on(holdout).attach(holdout)
    return enriched_df.select(*holdout.columns, FINAL.prediction(model).alias("pred"))


def final_error(model: AdditiveModel, predictions: DataFrame) -> DataFrame:
    """Summarize :func:`final_predictions` as one ``(mu, n_fit, n_rows, n_scored, rmse)`` row."""
    return predictions.agg(
        model.prediction(terms=()).alias("mu"),
        F.lit(model.n_ratings).cast("long").alias("n_fit"),
        row_count().alias("n_rows"),
        F.count("pred").alias("n_scored"),
        rmse(F.col("pred")).alias("rmse"),
    )


def _attach_test_effects(model: AdditiveModel, test: DataFrame) -> DataFrame:
    return model.anchored_on(test).attach_stored(test.drop("row_key"))
