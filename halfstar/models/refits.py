"""Compare a saved model with one refitted on data that includes newer ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import rmse, row_count
from halfstar.models.additive import AdditiveModel, is_warm
from halfstar.operators.grids import complete_grid
from halfstar.operators.joins import union_all


def level_changes(old_model: AdditiveModel, new_model: AdditiveModel) -> DataFrame:
    """Full outer join the effect levels of two models.

    Returns ``(effect, level, old_n, old_b, new_n, new_b)``, with nulls where a model lacks a level.
    """
    join_keys = ["effect", "level"]
    old_df, new_df = (
        model.levels().dropna(subset="b") for model in (old_model, new_model)
    )
    return old_df.toDF(*join_keys, "old_n", "old_b").join(
        new_df.toDF(*join_keys, "new_n", "new_b"), join_keys, "full"
    )


def drift(changes: DataFrame, model: AdditiveModel) -> DataFrame:
    """Summarize the count and size of :func:`level_changes` for each effect of ``model``.

    The unweighted shift metrics cover the levels present in both models. ``row_rms_shift`` weights
    every level of the new model by its rating count, and treats a missing old effect as 0.
    """
    old_b = F.col("old_b")
    new_b = F.col("new_b")
    new_n = F.col("new_n")
    shift = new_b - old_b
    effective_shift = new_b - F.coalesce(old_b, F.lit(0.0))
    metrics = changes.groupBy("effect").agg(
        F.count(shift).alias("n_common"),
        F.count_if(old_b.isNull()).alias("n_added"),
        F.count_if(new_b.isNull()).alias("n_dropped"),
        F.avg(shift).alias("mean_shift"),
        F.sqrt(F.avg(shift * shift)).alias("rms_shift"),
        F.max(F.abs(shift)).alias("max_abs_shift"),
        F.sqrt(F.sum(new_n * effective_shift * effective_shift) / F.sum(new_n)).alias(
            "row_rms_shift"
        ),
    )
    effects = [
        {"effect": name} for name in ("mu", *(effect.name for effect in model.effects))
    ]
    return complete_grid(metrics, effects, counts=["n_common", "n_added", "n_dropped"])


def serving_errors(models: Mapping[str, AdditiveModel], events: DataFrame) -> DataFrame:
    """Evaluate each model by scoring every event as a serving request.

    Returns ``(model, n_fit, n_rows, n_cold, rmse)``.
    """
    return union_all(
        model.attach(events).agg(
            F.lit(name).alias("model"),
            F.lit(model.n_ratings).cast("long").alias("n_fit"),
            row_count().alias("n_rows"),
            F.count_if(~is_warm()).alias("n_cold"),
            rmse(model.stars(fallback=True)).alias("rmse"),
        )
        for name, model in models.items()
    )
