"""Detect data leakage between the training and evaluation sets.

Splits are sampled by row, and a user may rate a film twice or a row may be exported twice. One
duplicate can then end up in training and the other in evaluation, which overstates accuracy.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import rmse, row_count
from halfstar.functions.stars import RATING_COLUMNS
from halfstar.models import additive
from halfstar.models.additive import DEFAULT_LAMBDA
from halfstar.operators.grids import complete_grid
from halfstar.operators.joins import materialize_distinct_keys, lookup, union_with_label
from halfstar.operators.splits import NESTED
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, outcome_of

OVERLAP_TYPES = ("copy", "same_pair", "new_pair")

_USER_ITEM_KEY = ("user_id", "item_id")


def with_overlap(judged: DataFrame, fitting: DataFrame) -> DataFrame:
    """Add ``overlap``, classifying each evaluation row by its match in the training set.

    The value is ``copy`` if ``fitting`` has an exact duplicate, ``same_pair`` if only the user and
    item match, and ``new_pair`` otherwise.

    Both sets are shuffled once, as pre-aggregated id pairs. All later steps join on the shared
    pairs, which are materialized so that Spark can broadcast them when they are small enough.
    """
    pairs = union_with_label(
        "side",
        judged=judged.select(*_USER_ITEM_KEY),
        fitting=fitting.select(*_USER_ITEM_KEY),
    )
    is_eval = F.col("side") == "judged"
    in_both_sets = (F.max(is_eval) & ~F.min(is_eval)).alias("_same_pair")
    shared_pairs = materialize(
        pairs.groupBy(*_USER_ITEM_KEY).agg(in_both_sets).filter("_same_pair")
    )
    train_matches = materialize_distinct_keys(
        lookup(fitting, shared_pairs, _USER_ITEM_KEY, "left_semi"), *RATING_COLUMNS
    )
    flagged = lookup(judged, shared_pairs, _USER_ITEM_KEY)
    flagged = lookup(
        flagged, train_matches.withColumn("_copy", F.lit(True)), RATING_COLUMNS
    )
    overlap = F.when(F.col("_copy"), "copy").when(F.col("_same_pair"), "same_pair")
    return flagged.select(
        *judged.columns, overlap.otherwise("new_pair").alias("overlap")
    )


def overlap_errors(
    fitting: DataFrame, judged: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``(overlap, n_rows, rmse)`` of the clamped item and user model per overlap type."""
    model, flagged = run_concurrently(
        fitting.sparkSession,
        partial(additive.fit, fitting, lam=lam),
        partial(with_overlap, judged, fitting),
    )
    metrics = row_count().alias("n_rows"), rmse(model.stars()).alias("rmse")
    errors = model.attach(flagged).groupBy("overlap").agg(*metrics)
    return complete_grid(
        errors, [{"overlap": name} for name in OVERLAP_TYPES], counts=["n_rows"]
    )


def nested_overlap_errors(
    datasets: Mapping[str, DataFrame], lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return :func:`overlap_errors` for each nested evaluation set, labelled by ``split``."""
    spark = datasets[NESTED[0].fit_name].sparkSession
    tasks = [
        partial(overlap_errors, *map(datasets.get, split.names), lam)
        for split in NESTED
    ]
    errors = run_concurrently(
        spark, *(partial(outcome_of, spark, task) for task in tasks)
    )
    errors_by_split = {split.eval_name: df for split, df in zip(NESTED, errors)}
    return union_with_label("split", **errors_by_split).select(
        "split", "overlap", "n_rows", "rmse"
    )
