"""Versioned output tables with atomic commits.

Each commit writes plain Parquet to a new subdirectory (a part) and then adds a numbered JSON
manifest (a version) listing the parts that make up the table. Readers use the latest version.
A job that fails mid-write therefore leaves the table unchanged, and a rerun overwrites rows instead
of duplicating them. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.sources import files
from halfstar.sources.files import NewFolder

MAX_PENDING_CHANGES = 8
KEPT_VERSIONS = 3


class VersionLog:
    """A log of numbered JSON manifests describing a directory's contents.

    A writer retains its last ``KEPT_VERSIONS`` manifests and never deletes those of earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._folder = files.join(path, "_versions")
        self._removers: deque[Callable[[], object]] = deque()

    def exist(self) -> bool:
        return bool(self._numbers())

    def latest(self) -> dict:
        version_numbers = self._numbers()
        if not version_numbers:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        manifest_path = files.join(self._folder, f"{max(version_numbers)}.json")
        return json.loads(files.read_text(self._spark, manifest_path))

    def add(self, description: dict) -> None:
        name = f"{max(self._numbers(), default=0) + 1}.json"
        text = json.dumps(description)
        self._removers.append(
            files.create_text_atomically(self._spark, self._folder, name, text)
        )
        if len(self._removers) > KEPT_VERSIONS:
            self._removers.popleft()()

    def _numbers(self) -> list[int]:
        names = files.list_names(self._spark, self._folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]


class Table:
    """A versioned table that supports overwrite, and either append or, if it has a key, upsert.

    A write may include its streaming batch id, which makes it idempotent: a batch that is already
    committed is skipped, such as when a restarted stream replays it. ``compression`` defaults to
    the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._compression = compression
        self._versions = VersionLog(spark, path)
        self._own_parts: list[NewFolder] = []

    def exists(self) -> bool:
        return self._versions.exist()

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the latest version, optionally semi-joined with ``filter_df``.

        ``filter_df`` must be materialized and contain only columns that upserts never change. If it
        is small enough to broadcast, the table is scanned but not shuffled.
        """
        version = self._versions.latest()
        return _merge_parts(
            self._read_parts(version, version["parts"], filter_df), version["key"]
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        self._commit(rows, batch, keep_parts=False)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._commit(rows, batch, keep_parts=True)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Only the changed rows are written."""
        if not self.key:
            raise ValueError("only a table with a key takes upserts")
        self._commit(rows, batch, keep_parts=True)

    def _read_parts(
        self, version: dict, names: Sequence[str], filter_df: DataFrame | None = None
    ) -> list[DataFrame]:
        reader = self.spark.read.schema(StructType.fromJson(version["schema"]))
        parts = [reader.parquet(files.join(self.path, name)) for name in names]
        if filter_df is None:
            return parts
        return [
            part.join(filter_df, filter_df.columns, "left_semi").select(part.columns)
            for part in parts
        ]

    def _parts_to_keep(self, parts: list[str]) -> list[str]:
        """Return the parts that the next commit should retain without compacting.

        Above ``MAX_PENDING_CHANGES`` parts, the newest are compacted. An older part is included
        only if it is at most twice their combined size, so a large table is rewritten once its
        deltas reach a comparable size, and never for a few small ones.
        """
        retained, compacted_bytes = list(parts), 0
        while retained and len(parts) > MAX_PENDING_CHANGES:
            part_bytes = files.total_bytes(
                self.spark, files.join(self.path, retained[-1])
            )
            if compacted_bytes and part_bytes > 2 * compacted_bytes:
                break
            compacted_bytes += part_bytes
            retained.pop()
        return retained

    def _commit(self, rows: DataFrame, batch: int | None, keep_parts: bool) -> None:
        previous = (
            self._versions.latest() if self.exists() else {"parts": [], "batch": -1}
        )
        if batch is not None and batch <= previous["batch"]:
            return
        retained = self._parts_to_keep(previous["parts"]) if keep_parts else []
        if keep_parts and (to_compact := previous["parts"][len(retained) :]):
            rows = _merge_parts(
                [*self._read_parts(previous, to_compact), rows], self.key
            ).hint("rebalance")
        part = NewFolder(self.spark, self.path, "rows")
        rows.write.parquet(part.path, compression=self._compression)
        self._versions.add(
            {
                "schema": rows.schema.jsonValue(),
                "key": self.key,
                "parts": [*retained, part.name],
                "batch": previous["batch"] if batch is None else batch,
            }
        )
        # A long-running writer deletes its own stale parts, but retains the previous version for
        # in-flight readers. Parts written by earlier runs are never deleted.
        in_use = set(previous["parts"])
        for stale_part in [p for p in self._own_parts if p.name not in in_use]:
            stale_part.remove()
            self._own_parts.remove(stale_part)
        self._own_parts.append(part)


def _merge_parts(parts: Sequence[DataFrame], key: list[str]) -> DataFrame:
    """Union the parts. If a key is given, keep only the row from the latest part for each key."""
    base, *deltas = parts
    if not key or not deltas:
        return reduce(DataFrame.unionByName, parts)
    sequenced = [df.withColumn("_change", F.lit(i)) for i, df in enumerate(deltas)]
    updates = reduce(DataFrame.unionByName, sequenced)
    latest = updates.groupBy(*key).agg(
        F.max_by(F.struct(*base.columns), "_change").alias("row")
    )
    unchanged = base.join(updates, key, "left_anti")
    return latest.select("row.*").unionByName(unchanged)
