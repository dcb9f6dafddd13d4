"""Split ratings into training and evaluation sets.

A sampled row is *warm* if both its user and its item appear in the unsampled rows, and *cold*
otherwise. Only warm rows are evaluated, because a model has no effects for unseen users or items::

    ratings -+- dev -+- train -+- tune_fit
             |       |         +- tune_eval   half of train
             |       +- test                  30% of dev
             +- holdout                       10% of the ratings
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.blocks import UserBlocks
from halfstar.operators.joins import cold_start_status
from halfstar.operators.sampling import (
    SEED,
    Strata,
    sample_condition,
    nested_sample_condition,
    ticketed_strata,
    drop_sampling_columns,
)
from halfstar.sources.scratch import PartitionedScratchTable, materialize, scratch_scope

ROW_KEY = ("row_key",)


@dataclass(frozen=True)
class Split:
    """A split defined by its sampling stage, its sample share and the names of its two sets.

    Cold-start rows return to the training set if ``keeps_cold`` is true and are otherwise dropped.
    """

    stage: str
    share: float
    fit_name: str
    eval_name: str
    keeps_cold: bool = False

    def apply(
        self, rows: DataFrame, key: Sequence[str] = ROW_KEY, seed: int = SEED
    ) -> dict[str, DataFrame]:
        """Return the training and evaluation sets by name, each with the columns of ``rows``.

        The training set is cheap to read. Materialize the evaluation set if it is reused.
        """
        keyed_df, strata = ticketed_strata(rows, [self.stage], key, seed)
        split_dfs = self.divide(
            keyed_df,
            sample_condition(keyed_df, strata, self.share, self.stage, key, seed),
        )
        return {
            name: df.select(rows.columns) for name, df in zip(self.names, split_dfs)
        }

    def divide(
        self, rows: DataFrame, is_sampled: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into training and evaluation sets using the ``is_sampled`` condition.

        Both have ``_returned``: the reason a sampled row returned to the training set, or null.
        """
        sampled_df = _sampled_rows_with_cold_reason(
            rows.withColumn("_depth", (~is_sampled).cast("int")), n_draws=1
        )
        sampled_df = sampled_df.select(*rows.columns, F.col("_cold").alias("_returned"))
        train_df = rows.filter(~is_sampled).withColumn(
            "_returned", F.lit(None).cast("string")
        )
        if self.keeps_cold:
            sampled_df = materialize(sampled_df)
            train_df = train_df.unionByName(sampled_df.filter(F.isnotnull("_returned")))
        return train_df, sampled_df.filter(F.isnull("_returned"))

    @property
    def names(self) -> tuple[str, str]:
        return self.fit_name, self.eval_name

    @property
    def cold_name(self) -> str:
        return f"{self.stage}_cold"


HOLDOUT = Split("holdout", 0.1, "dev", "holdout", keeps_cold=True)
TEST = Split("test", 0.3, "train", "test")
TUNE = Split("tune", 0.5, "tune_fit", "tune_eval")
NESTED = (HOLDOUT, TEST, TUNE)
SHARES = tuple(split.share for split in NESTED)
SET_NAMES = tuple(name for split in NESTED for name in split.names)

# Every rating belongs to exactly one leaf set. Cold rows are in neither set of their own split.
INNERMOST = ("holdout", "test", "test_cold", "tune_eval", "tune_cold", "tune_fit")


def nested_splits(
    ratings: DataFrame,
    set_names: Sequence[str] = SET_NAMES,
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
    shares: Sequence[float] = SHARES,
) -> dict[str, DataFrame]:
    """Return the requested sets by name. Each split divides the previous split's training set.

    Once every sampling cutoff is known, each row is written once, partitioned by leaf set, and the
    materialized sample keys are released. Reading a set therefore scans only its own rows. Splits
    and rows that no requested set needs are skipped.
    """
    splits = build_nested_splits(shares)[: count_required_splits(set_names)]
    leaf_sets = {name: leaf_sets_of(name, splits) for name in set_names}
    scratch_table = PartitionedScratchTable(ratings.sparkSession, ratings.schema)
    with scratch_scope():
        labelled_df = assign_sets(ratings, splits, key, seed)
        scratch_table.store(
            labelled_df, F.col("_folder"), sorted(set().union(*leaf_sets.values()))
        )
    return {name: scratch_table.read(leaf_sets[name]) for name in set_names}


def assign_sets(
    ratings: DataFrame,
    splits: Sequence[Split],
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Apply the splits in order and return each rating once, with its leaf set in ``_folder``.

    The cold-start reason (``new_user``, ``new_item`` or ``both_new``) is in ``_returned`` for the
    first split and in ``_dropped`` for later splits. These columns are otherwise null.
    """
    outer_split, *inner_splits = splits
    keyed_df, strata = ticketed_strata(
        ratings, [split.stage for split in splits], key, seed
    )
    is_sampled = sample_condition(
        keyed_df, strata, outer_split.share, outer_split.stage, key, seed
    )
    train_df, eval_df = outer_split.divide(keyed_df, is_sampled)
    last_fit_name = splits[-1].fit_name
    labelled_df = _with_leaf_sets(
        train_df,
        strata.after(outer_split.share),
        inner_splits,
        last_fit_name,
        key,
        seed,
    )
    labelled_df = labelled_df.unionByName(
        _assign_to_leaf_set(eval_df, outer_split.eval_name)
    )
    return labelled_df.select(*ratings.columns, "_folder", "_returned", "_dropped")


def count_required_splits(set_names: Sequence[str]) -> int:
    """Return how many nested splits, starting from the outermost, the named sets depend on."""
    return max(map(SET_NAMES.index, set_names)) // 2 + 1


def build_nested_splits(shares: Sequence[float]) -> list[Split]:
    """Return the holdout, test and tuning splits with the given sample shares."""
    return [
        replace(split, share=share) for split, share in zip(NESTED, shares, strict=True)
    ]


def leaf_sets_of(name: str, splits: Sequence[Split]) -> list[str]:
    """Return the leaf sets that make up a set. A training set includes all later splits' sets."""
    for outer, inner in pairwise(splits):
        if name == outer.fit_name:
            return [
                inner.eval_name,
                inner.cold_name,
                *leaf_sets_of(inner.fit_name, splits),
            ]
    return [name]


def _assign_to_leaf_set(rows: DataFrame, folder: str) -> DataFrame:
    label_columns = {"_folder": F.lit(folder), "_dropped": F.lit(None).cast("string")}
    return drop_sampling_columns(rows).withColumns(label_columns)


def _with_leaf_sets(
    rows: DataFrame,
    estimated_strata: Strata,
    splits: Sequence[Split],
    last_fit_name: str,
    key: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``_folder``, each row's leaf set after successive splits that drop their cold rows.

    None of these samples depends on which rows of an earlier one were cold, so the cold rows of
    all splits are identified together at the end.
    """
    depth = F.lit(0)
    is_unsampled = F.lit(True)
    n_rows = sum(estimated_strata.sizes)
    for split in splits:
        remaining_df = rows.filter(is_unsampled)
        is_sampled, strata = nested_sample_condition(
            remaining_df, estimated_strata, split.share, split.stage, key, seed
        )
        is_unsampled = is_unsampled & ~is_sampled
        estimated_strata = strata.after(split.share)
        depth += is_unsampled.cast("int")
    train_df = _assign_to_leaf_set(rows.filter(is_unsampled), last_fit_name)
    if not splits:
        return train_df
    leaf_names = F.lit(
        [name for split in splits for name in (split.eval_name, split.cold_name)]
    )
    folder = leaf_names[2 * F.col("_depth") + F.isnotnull("_cold").cast("int")].alias(
        "_folder"
    )
    rows = drop_sampling_columns(rows.withColumn("_depth", depth))
    sampled_df = _sampled_rows_with_cold_reason(
        rows, len(splits), n_rows - sum(estimated_strata.sizes)
    )
    drop_reason = F.col("_cold").alias("_dropped")
    return train_df.unionByName(
        sampled_df.select(*rows.drop("_depth").columns, folder, drop_reason)
    )


def _sampled_rows_with_cold_reason(
    rows: DataFrame, n_draws: int, n_sampled: int = 0
) -> DataFrame:
    """Return the sampled rows with their cold-start reason in ``_cold``, or null if warm.

    ``_depth`` is the number of sampling stages a row passed without being selected. A row is cold
    if its user or its item has no row at a greater depth. Rows are joined to the fully sampled
    users and items, which are far fewer than the rest. If the estimated number of sampled rows,
    ``n_sampled``, is large, the join runs in user blocks.
    """
    depth = F.col("_depth")
    max_depth_columns = {key: f"_deepest_{key}" for key in ("item_id", "user_id")}
    fully_sampled_dfs = [
        rows.groupBy(key).agg(F.max(depth).alias(name)).filter(F.col(name) < n_draws)
        for key, name in max_depth_columns.items()
    ]
    sampled_df = rows.filter(depth < n_draws)
    sampled_df = UserBlocks(sampled_df, n_sampled).lookup(
        fully_sampled_dfs, [*sampled_df.columns, *max_depth_columns.values()]
    )
    is_new_item, is_new_user = (
        depth.eqNullSafe(F.col(name)) for name in max_depth_columns.values()
    )
    return sampled_df.withColumn(
        "_cold",
        F.when(is_new_user | is_new_item, cold_start_status(is_new_user, is_new_item)),
    )
