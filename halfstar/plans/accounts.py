"""Jobs that remove user accounts: processing deletion requests and quarantining suspect raters."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.models import additive, screening
from halfstar.models.additive import DEFAULT_LAMBDA, FINAL_CONTEXT
from halfstar.models.forgetting import ForgetfulModel
from halfstar.models.screening import ScreeningConfig
from halfstar.operators import current
from halfstar.operators.joins import lookup
from halfstar.session import run_concurrently
from halfstar.sources import erasure
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def screen_raters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_items: int = ScreeningConfig.min_items,
    flat_share: float = ScreeningConfig.flat_share,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Flag users whose ratings are mostly identical or negatively correlated with the consensus.

    Returns each user's metrics and verdict. Ratings from ``flat`` and ``contrary`` users are
    written to ``quarantined_ratings``. The rest are written to ``ratings.parquet``, so that
    ``output_dir`` can be used as the input of the training jobs.
    """
    ratings = Dataset(spark, data_dir).ratings
    outputs = Outputs(spark, output_dir)
    with scratch_scope():
        verdicts = ScreeningConfig(min_items, flat_share, lam).verdicts(ratings)
        verdicts = outputs.write("rater_verdicts", verdicts)
        trusted, suspect = screening.split_suspect_ratings(ratings, verdicts)
        outputs.write_all({"ratings.parquet": trusted, "quarantined_ratings": suspect})
    return verdicts


def forget_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the users in ``deletion_requests`` from the current ratings and the saved model.

    ``current_ratings`` and ``model`` are created first if they are missing from ``output_dir``.
    The users' contributions are subtracted from the effects without refitting, and their rows are
    deleted from every other table there. The job is idempotent and safe to rerun if interrupted.
    Returns ``(effect, level, n, n_removed, b)``, with the counts and mean of the current ratings
    reported as the effect ``current``.

    Superseded versions written by this run are deleted. Those from previous runs are listed in
    ``folders_to_expire`` and must be deleted manually to complete the erasure. Input tables and
    streaming state are not modified.
    """
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    with scratch_scope():
        requests = (
            data.table("deletion_requests").dropna(subset="user_id").groupBy("user_id")
        )
        requests = materialize(requests.agg(F.min("deletion_id").alias("deletion_id")))
        run_concurrently(
            spark,
            lambda: _record_deletion_counts(data, outputs, requests),
            lambda: _remove_users_from_model(data, outputs.path("model"), requests),
        )
        erasure.erase_users(outputs, requests.select("user_id"))
    if stale_paths := erasure.expire_superseded(outputs):
        log.warning(
            "%d folders of earlier runs may still hold erased users", len(stale_paths)
        )
    folder_col = F.explode(F.lit(stale_paths).cast("array<string>")).alias("folder")
    outputs.report(
        "folders_to_expire", spark.range(1, numPartitions=1).select(folder_col)
    )

    n_removed = (
        outputs.read("deletion_receipts").agg(F.sum("n_ratings")).first()[0] or 0
    )
    current_stats = outputs.read("current_ratings").agg(
        F.lit("current"), F.lit(0), row_count(), F.lit(n_removed), F.avg("rating")
    )
    return (
        ForgetfulModel.load(spark, outputs.path("model")).levels().union(current_stats)
    )


def _record_deletion_counts(
    data: Dataset, outputs: Outputs, requests: DataFrame
) -> None:
    """Upsert the number of current ratings per ``deletion_id``. Must run before they are deleted."""
    table = outputs.table("current_ratings", key=current.USER_ITEM_KEY)
    if not table.exists():
        table.replace(current.latest(data.ratings, data.events))
    by_request = lookup(table.read(), requests, "user_id", "inner").groupBy(
        "deletion_id"
    )
    receipts = outputs.table("deletion_receipts", key=["deletion_id"])
    receipts.upsert(by_request.agg(row_count().alias("n_ratings")))


def _remove_users_from_model(data: Dataset, path: str, requests: DataFrame) -> None:
    additive.load_or_fit(path, data.ratings, FINAL_CONTEXT)
    model = ForgetfulModel.load(data.spark, path)
    if (updated := model.without(requests, data.ratings)) is not model:
        updated.save(path)
