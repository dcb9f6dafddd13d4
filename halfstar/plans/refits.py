"""Model drift and promotion jobs. Refits append the feed events to the stored ratings."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models import additive, refits
from halfstar.models.additive import DEFAULT_LAMBDA, FINAL_CONTEXT, AdditiveModel
from halfstar.operators.joins import union_all
from halfstar.operators.ranking import round_score, with_rank
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize


def refit_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the drift in the global mean and each effect between the saved model and a refit.

    ``model`` is fitted only if it is missing from ``output_dir``, and is never overwritten. Writes
    the old and new effect for each level to ``level_changes``, and the summary to ``drift``.
    """
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    old_model = additive.load_or_fit(outputs.path("model"), data.ratings, FINAL_CONTEXT)
    new_model = additive.fit(
        union_all([data.ratings, materialize(data.events)]),
        FINAL_CONTEXT,
        old_model.lam,
    )
    changes = outputs.write("level_changes", refits.level_changes(old_model, new_model))
    return outputs.report("drift", refits.drift(changes, new_model))


def refit_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Refit with the feed, evaluate on its latest events, and promote the better model to serving.

    The most recently received ``share`` of events is held out from both fits. ``current_model`` is
    trained on the stored ratings only, and ``candidate_model`` also on the remaining events. The
    candidate is promoted to ``model`` only if its RMSE is strictly lower. The comparison is written
    to ``promotion``. Both fits use regularization ``lam``, so pass the tuned value if you have one.
    """
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    events = with_rank(data.events, [F.desc("received_at"), F.desc("event_id")])
    is_holdout = F.col("rank") <= math.ceil(Fraction(str(share)) * events.count())
    candidate_train_df = union_all([data.ratings, events.filter(~is_holdout)])

    models = {}
    for name, train_df in {
        "current": data.ratings,
        "candidate": candidate_train_df,
    }.items():
        additive.fit(train_df, FINAL_CONTEXT, lam).save(outputs.path(f"{name}_model"))
        models[name] = AdditiveModel.load(spark, outputs.path(f"{name}_model"))
    errors = materialize(refits.serving_errors(models, events.filter(is_holdout)))
    sort_keys = round_score("rmse").asc_nulls_last(), F.col("model") != "current"
    best_model_name = errors.orderBy(*sort_keys).first()["model"]
    models[best_model_name].save(outputs.path("model"))
    return outputs.report(
        "promotion", errors.withColumn("published", F.col("model") == best_model_name)
    )
