"""Nested splits that are computed once, saved and shared by every step of a study.

Computing them aggregates, joins and rewrites all ratings. Once they are saved, later jobs read
only the files of the sets they need, and every job is guaranteed to hold out the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.joins import union_with_label, union_all
from halfstar.operators.sampling import SEED
from halfstar.operators.splits import (
    HOLDOUT,
    INNERMOST,
    NESTED,
    SHARES,
    assign_sets,
    leaf_sets_of,
    nested_splits,
    count_required_splits,
    build_nested_splits,
)
from halfstar.sources import files
from halfstar.sources.bundles import Bundle
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import scratch_scope

SAVED_SPLITS_NAME = "nested_sets"

_LABEL_COLUMNS = {
    "_folder": "split",
    "_returned": "returned_as",
    "_dropped": "dropped_as",
}


@dataclass(frozen=True)
class SavedSplits:
    """Ratings partitioned by leaf set, with the source fingerprint and sampling parameters."""

    source: str
    seed: int
    shares: list[float]
    parts: dict[str, DataFrame]

    @classmethod
    def draw(
        cls,
        dataset: Dataset,
        folder: str,
        shares: Sequence[float] = SHARES,
        seed: int = SEED,
    ) -> "SavedSplits":
        """Compute all splits and save them in one pass, overwriting any already in ``folder``."""
        parameters = {
            "source": dataset.fingerprint("ratings"),
            "seed": seed,
            "shares": list(shares),
        }
        with scratch_scope():
            labelled_df = assign_sets(
                dataset.ratings, build_nested_splits(shares), seed=seed
            )
            labelled_df = labelled_df.withColumnsRenamed(_LABEL_COLUMNS)
            Bundle.save_divided(
                files.join(folder, SAVED_SPLITS_NAME),
                parameters,
                labelled_df,
                "split",
                INNERMOST,
            )
        return cls.load(dataset.spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedSplits":
        bundle = Bundle.load(spark, files.join(folder, SAVED_SPLITS_NAME))
        return cls(**bundle.parameters, parts=bundle.divided_by("split"))

    def read(self, name: str) -> DataFrame:
        """Return one of the six sets with the ratings schema, reading only that set's files."""
        df = union_all(self.parts[leaf_set] for leaf_set in leaf_sets_of(name, NESTED))
        return df.drop(*_LABEL_COLUMNS.values())

    def assignments(self) -> DataFrame:
        """Return every rating with its leaf ``split``, ``returned_as`` and ``dropped_as``."""
        df = union_with_label("split", **self.parts)
        return df.select(
            *df.drop(*_LABEL_COLUMNS.values()).columns, *_LABEL_COLUMNS.values()
        )


def get_or_create_splits(
    dataset: Dataset,
    set_names: Sequence[str],
    shares: Sequence[float] = SHARES,
    seed: int = SEED,
    folder: str | None = None,
) -> dict[str, DataFrame]:
    """Return the requested sets by name, loaded from ``folder`` or computed if it is ``None``.

    If ``folder`` has no saved splits, they are created first. A mismatch in source files, seed or
    shares raises ``ValueError``, because resampling would change the holdout rows mid-study.
    The shares of splits nested deeper than the requested sets are ignored.
    """
    if folder is None:
        return nested_splits(dataset.ratings, set_names, seed=seed, shares=shares)
    if not Bundle.exists(dataset.spark, files.join(folder, SAVED_SPLITS_NAME)):
        SavedSplits.draw(dataset, folder, shares, seed)
    saved = SavedSplits.load(dataset.spark, folder)
    n_splits = count_required_splits(set_names)
    checks = {
        "ratings": saved.source == dataset.fingerprint("ratings"),
        "seed": saved.seed == seed,
        "shares": saved.shares[:n_splits] == list(shares[:n_splits]),
    }
    if mismatches := ", ".join(name for name, matches in checks.items() if not matches):
        raise ValueError(
            f"the sets in {folder} differ in their {mismatches}; choose a new folder"
        )
    return {name: saved.read(name) for name in set_names}


def get_or_create_holdout_splits(
    dataset: Dataset,
    share: float = HOLDOUT.share,
    seed: int = SEED,
    folder: str | None = None,
) -> dict[str, DataFrame]:
    """Return the ``dev`` and ``holdout`` sets, as :func:`get_or_create_splits` does.

    Without a ``folder``, the split is applied directly, as these two sets need no second write.
    """
    if folder is None:
        return replace(HOLDOUT, share=share).apply(dataset.ratings, seed=seed)
    return get_or_create_splits(
        dataset, HOLDOUT.names, (share, *SHARES[1:]), seed, folder
    )
