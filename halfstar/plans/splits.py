"""Jobs that split ratings into training and evaluation sets.

If ``splits_dir`` is given, a job loads the nested splits saved there instead of resampling them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import leakage
from halfstar.models.additive import DEFAULT_LAMBDA
from halfstar.operators import joins, profiles
from halfstar.operators.joins import join_film_metadata, union_with_label
from halfstar.operators.sampling import SEED, with_stratified_sample
from halfstar.operators.saved_splits import SavedSplits, get_or_create_splits
from halfstar.operators.splits import HOLDOUT, SET_NAMES, SHARES, TEST, TUNE
from halfstar.sources.dataset import Dataset
from halfstar.sources.outputs import Outputs


def stratified_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Deterministically flag an exact fraction of each rating quartile stratum as ``sampled``."""
    flagged_df = with_stratified_sample(
        Dataset(spark, data_dir).ratings, share, "sample", seed=seed
    )
    return flagged_df.select("row_key", "rating", "stratum", "sampled")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT.share,
    seed: int = SEED,
) -> DataFrame:
    """Split the ratings 90/10 into ``dev`` and ``holdout`` and write both. No rows are dropped."""
    splits = replace(HOLDOUT, share=share).apply(
        Dataset(spark, data_dir).ratings, seed=seed
    )
    return union_with_label("split", **Outputs(spark, output_dir).write_all(splits))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Split ``dev`` 70/30 into ``train`` and ``test``, dropping cold-start test rows."""
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TEST.names, shares, seed, splits_dir
    )
    return union_with_label("split", **splits)


def tuning_split(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Split ``train`` 50/50 into ``tune_fit`` and ``tune_eval``, so tuning never uses test rows."""
    splits = get_or_create_splits(
        Dataset(spark, data_dir), TUNE.names, shares, seed, splits_dir
    )
    return union_with_label("split", **splits)


def split_sizes(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the row, user and item counts and mean rating for each of the six nested splits."""
    splits = get_or_create_splits(
        Dataset(spark, data_dir), SET_NAMES, shares, seed, splits_dir
    )
    return profiles.set_sizes(splits)


def split_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Create and save all nested splits, and return the split assignment of every valid rating.

    ``split`` is the row's innermost split, or ``test_cold`` or ``tune_cold`` if it was sampled for
    evaluation and then dropped. ``dropped_as`` gives the cold-start reason: ``new_user``,
    ``new_item`` or ``both_new``. ``returned_as`` gives the same for holdout rows moved back to
    ``dev``. Writes ``nested_sets``, so later jobs can use ``output_dir`` as their ``splits_dir``.
    """
    splits_dir = Outputs(spark, output_dir).folder
    return SavedSplits.draw(
        Dataset(spark, data_dir), splits_dir, shares, seed
    ).assignments()


def split_leakage(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    splits_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Count evaluation rows that overlap their training set and show how the leakage biases RMSE.

    ``overlap`` is ``copy`` if the training set has the same user, film, rating and timestamp,
    ``same_pair`` if it has another rating for that user and film, and ``new_pair`` otherwise.
    ``rmse`` is computed on clamped predictions from regularized film and user effects.
    """
    splits = get_or_create_splits(
        Dataset(spark, data_dir), SET_NAMES, shares, seed, splits_dir
    )
    return leakage.nested_overlap_errors(splits, lam)


def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and film both appear in the stored ratings."""
    data = Dataset(spark, data_dir)
    return joins.warm_rows(data.probe, data.ratings)


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probe ratings with an unseen user or film, with film metadata and a ``reason``."""
    data = Dataset(spark, data_dir)
    cold_start_df = join_film_metadata(
        joins.cold_rows(data.probe, data.ratings), data.films
    )
    return cold_start_df.select(*data.probe.columns, "title", "genres", "reason")


def append_cold_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``training_set``: the stored ratings plus the unscorable cold-start probe ratings."""
    data = Dataset(spark, data_dir)
    cold_start_df = joins.cold_rows(data.probe, data.ratings).drop("reason")
    train_df = union_with_label(
        "source", ratings=data.ratings, probe=cold_start_df
    ).select("source", *cold_start_df.columns)
    return Outputs(spark, output_dir).write("training_set", train_df)
