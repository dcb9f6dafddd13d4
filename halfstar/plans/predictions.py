"""Batch prediction jobs, one for each method in the study.

Each job fits on the stored ratings and returns the warm-start probe rows with a ``pred`` column.
Only the regularized method applies shrinkage and clamps its predictions. Predictions are written
to ``predictions``, and the error is reported in ``errors`` alongside the global mean baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import ladder
from halfstar.models.additive import DEFAULT_LAMBDA, GENRE
from halfstar.models.ladder import Method
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs

# Columns that identify a predicted row, included in every job's output.
PREDICTION_BASE_COLUMNS = ("row_key", "user_id", "item_id", "rating")


def model_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the global mean rating for every row, as the baseline for all other methods."""
    return _predict(spark, data_dir, output_dir, ladder.BY_MEAN, [])


def model_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each film's mean rating and include the global mean ``mu`` for comparison."""
    return _predict(spark, data_dir, output_dir, ladder.BY_ITEM, ["mu"])


def model_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the film's mean rating plus the user effect (the user's rating bias)."""
    return _predict(spark, data_dir, output_dir, ladder.BY_USER, [])


def model_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from film and user effects plus an effect for the film's genre combination."""
    return _predict(spark, data_dir, output_dir, ladder.BY_GENRE, ["b_g"])


def model_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the genre method with a rating-year effect. Years unseen in training contribute 0."""
    return _predict(spark, data_dir, output_dir, ladder.BY_YEAR, ["rating_year", "b_y"])


def model_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the genre method with an hour-of-day effect. Unseen hours get a null prediction."""
    return _predict(spark, data_dir, output_dir, ladder.BY_HOUR, ["rating_hour", "b_h"])


def model_item_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from film, user and item age (months since the film's first rating) effects."""
    return _predict(
        spark, data_dir, output_dir, ladder.BY_ITEM_AGE, ["item_age", "b_f"]
    )


def model_user_tenure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the item age method with a tenure effect (time since the user's first rating)."""
    return _predict(
        spark, data_dir, output_dir, ladder.BY_TENURE, ["item_age", "user_tenure"]
    )


def model_regularized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Predict from regularized film, user and tenure effects, the model used to tune ``lam``."""
    return _predict(
        spark, data_dir, output_dir, ladder.REGULARIZED, ["user_tenure"], lam
    )


def _predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    method: Method,
    extra_columns: Sequence[str],
    lam: float = 0,
) -> DataFrame:
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    films = data.films if GENRE in method.terms else None
    model = ladder.fit_methods(data.ratings, [method], films, lam)
    columns = dict.fromkeys(
        [
            *PREDICTION_BASE_COLUMNS,
            *extra_columns,
            *(term.name for term in method.terms),
            "pred",
        ]
    )
    predictions = outputs.write(
        "predictions",
        model.attach_warm(data.probe)
        .withColumns(
            {"mu": model.prediction(terms=()), "pred": method.prediction(model)}
        )
        .select(*columns),
    )
    methods_to_compare = list(dict.fromkeys([ladder.BY_MEAN, method]))
    outputs.report(
        "errors", ladder.method_errors(model, predictions, methods_to_compare)
    )
    return predictions.select(*PREDICTION_BASE_COLUMNS, *extra_columns, "pred")
