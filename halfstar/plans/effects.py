"""Jobs that fit effects on the stored ratings and return the effect tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import additive
from halfstar.models.additive import (
    DEFAULT_LAMBDA,
    FINAL_CONTEXT,
    GENRE,
    HOUR,
    YEAR,
    AdditiveModel,
)
from halfstar.models.joint import fit_jointly
from halfstar.operators.grids import single_row
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs


def plain_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unregularized item, user, genre, year and hour effects as ``(effect, level, n, b)``.

    Year and hour are alternatives: each is fitted on the residuals after the genre effect.
    """
    data = Dataset(spark, data_dir)
    model = additive.fit(data.ratings, (GENRE, YEAR, HOUR), lam=0, films=data.films)
    return Outputs(spark, output_dir).write(
        "plain_effects", model.effect_table("string")
    )


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit the final model on all stored ratings and save it as ``model``.

    Returns the saved effects as ``(effect, level, n, b)``, with the global mean as effect ``mu``.
    """
    path = Outputs(spark, output_dir).path("model")
    additive.fit(Dataset(spark, data_dir).ratings, FINAL_CONTEXT, lam).save(path)
    return AdditiveModel.load(spark, path).levels()


def joint_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit item and user effects jointly and return them as ``(kind, id, n, b)``.

    A single sequential pass overestimates films rated by lenient users; iterating removes that
    bias. The job runs to convergence, writes a ``convergence`` report, and fails if the fit stalls.
    """
    result = fit_jointly(Dataset(spark, data_dir).ratings, lam)
    status = single_row(
        spark, converged=result.converged, iterations=result.iterations, gap=result.gap
    )
    Outputs(spark, output_dir).report("convergence", status)
    return result.effects
