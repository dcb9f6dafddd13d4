"""Erasure of user data from an output directory, including earlier versions.

The library only deletes directories that it created in the current run. Data written by earlier
runs is also superseded, but its paths are only reported, for the owner to delete.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from halfstar.sources import files
from halfstar.sources.bundles import Bundle
from halfstar.sources.outputs import Outputs
from halfstar.sources.tables import VersionLog

_DATA_PREFIXES = ("rows-", "model-")


def erase_users(outputs: Outputs, user_ids: DataFrame) -> None:
    """Commit a new version of each affected table and model without the given users' rows."""

    def contains_users(df: DataFrame) -> bool:
        return (
            "user_id" in df.columns
            and not df.join(user_ids, "user_id", "semi").isEmpty()
        )

    def exclude_users(df: DataFrame) -> DataFrame:
        return df.join(user_ids, "user_id", "left_anti").select(df.columns)

    for name, version in _iter_latest_versions(outputs):
        if "parts" not in version:
            bundle = Bundle.load(outputs.spark, outputs.path(name))
            if updated_tables := {
                key: exclude_users(t)
                for key, t in bundle.tables.items()
                if contains_users(t)
            }:
                bundle = replace(bundle, tables=bundle.tables | updated_tables)
                bundle.save(outputs.spark, outputs.path(name))
        elif contains_users(df := outputs.read(name)):
            outputs.table(name, version["key"]).replace(exclude_users(df))


def expire_superseded(outputs: Outputs) -> list[str]:
    """Delete this run's superseded data and return the superseded directories of other runs.

    Data is superseded if the latest version no longer references it. DataFrames that read an
    earlier version become invalid.
    """
    superseded = {
        files.join(outputs.path(name), folder)
        for name, version in _iter_latest_versions(outputs)
        for folder in files.list_names(outputs.spark, outputs.path(name))
        if folder.startswith(_DATA_PREFIXES)
        and folder not in version.get("parts", [version.get("folder")])
    }
    for owned_folder in files.list_owned_folders(outputs.spark):
        if owned_folder.path in superseded:
            owned_folder.remove()
            superseded.remove(owned_folder.path)
    return sorted(superseded)


def _iter_latest_versions(outputs: Outputs) -> Iterator[tuple[str, dict]]:
    """Yield the name and latest version of each table and model."""
    for name in files.list_names(outputs.spark, outputs.folder):
        version_log = VersionLog(outputs.spark, outputs.path(name))
        if not name.startswith("_") and version_log.exist():
            yield name, version_log.latest()
