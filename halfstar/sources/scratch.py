"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage. It also gives Spark accurate
size statistics, so the table is broadcast only if it is below the session's broadcast threshold.
Upstream shuffle files are cleaned up as soon as the table is written.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.session import defaults, is_local
from halfstar.sources import files
from halfstar.sources.files import NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Most columns are ids and timestamps, for which delta encoding is faster and more compact than
# dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Without this, shuffle files stay on the executors until garbage collection triggers their cleanup.
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# With few partitions, one open writer per partition lets a task skip the sort by partition column.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_roots: dict[tuple[str, str], NewFolder] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[list[NewFolder]] = ContextVar("scratch_scope")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> NewFolder:
    """Allocate a shared directory that is deleted on scope exit, or else on application exit."""
    with _roots_lock:
        parent = checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _roots:
            root = NewFolder(spark, parent, "halfstar")
            root.remove_at_exit()
            if not is_local(spark) and files.is_local_path(spark, parent):
                require_shared_storage(root)
            _roots[key] = root
    folder = NewFolder(spark, _roots[key].path, prefix)
    _scope.get([]).append(folder)
    return folder


def require_shared_storage(folder: NewFolder) -> None:
    """A path on this machine may be a network mount. Refuse it if the executors cannot read it."""
    spark = folder.spark
    marker_path = files.join(folder.path, "shared")
    files.create_text_atomically(spark, folder.path, "shared", "yes")
    paths = [marker_path] * spark.sparkContext.defaultParallelism
    try:
        spark.read.option("ignoreMissingFiles", False).text(paths).collect()
    except Py4JJavaError as error:
        hint = f"set {CHECKPOINT_SETTING} to a shared folder"
        raise RuntimeError(f"executors cannot read {folder.path}; {hint}") from error


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Write anything needed later elsewhere."""
    folders: list[NewFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "table"))


def materialize_together(*tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several DataFrames in one job, so that shared shuffles run only once."""
    names = [str(i) for i in range(len(tables))]
    tagged = [
        table.withColumn("_table", F.lit(name)) for name, table in zip(names, tables)
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    scratch_table = PartitionedScratchTable(
        combined.sparkSession, combined.drop("_table").schema
    )
    scratch_table.store(combined, F.col("_table"), names)
    return [
        scratch_table.read([name]).select(table.columns)
        for name, table in zip(names, tables)
    ]


def outcome_of(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, "table")
    with scratch_scope():
        return _write_and_reload(compute(), folder)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that keeps only the latest state on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: NewFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidates DataFrames built on the previous checkpoint."""
        previous, self._folder = self._folder, scratch_folder(self._spark, "loop")
        checkpointed = _write_and_reload(rows, self._folder)
        if previous:
            previous.remove()
        return checkpointed


class PartitionedScratchTable:
    """A scratch table with a small number of named partitions, one subdirectory each.

    It belongs to the scope in which it is created, so it outlives an inner scope that writes to it.
    """

    def __init__(self, spark: SparkSession, schema: StructType):
        self._folder = scratch_folder(spark, "parts")
        self._schema = schema

    def store(
        self, rows: DataFrame, partition_col: Column, names: Sequence[str]
    ) -> None:
        """Write the rows whose ``partition_col`` value is in ``names``, in a single pass."""
        rows = rows.filter(partition_col.isin(*names)).select(
            *self._schema.names, partition_col.alias("_part")
        )
        write_partitioned(rows, self._folder, "_part", len(names))

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the named partitions without opening any files from other partitions."""
        spark = self._folder.spark
        folder = self._folder.path
        existing_dirs = {f"_part={name}" for name in names}.intersection(
            files.list_names(spark, folder)
        )
        paths = [files.join(folder, name) for name in sorted(existing_dirs)]
        return spark.read.schema(self._schema).parquet(*paths)


def write_partitioned(
    rows: DataFrame, folder: NewFolder, column: str, n_values: int
) -> None:
    """Write ``rows`` partitioned by a low-cardinality ``column``, without sorting."""
    settings = {_CLEANUP_SETTING: "true", _OPEN_FILES_SETTING: str(n_values + 1)}
    with defaults(rows.sparkSession, settings):
        rows.write.options(**_WRITE_OPTIONS).partitionBy(column).parquet(folder.path)


def _write_and_reload(rows: DataFrame, folder: NewFolder) -> DataFrame:
    with defaults(rows.sparkSession, {_CLEANUP_SETTING: "true"}):
        rows.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
