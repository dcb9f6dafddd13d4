"""Output storage for a job's tables, reports and models."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import scratch_folder, scratch_scope
from halfstar.sources.tables import Table, VersionLog

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


class Outputs:
    """Named outputs stored under ``folder``, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "output").path

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.path(name), key)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        table = Table(self.spark, self.path(name), compression=compression)
        table.replace(rows)
        log.info("wrote %s", table.path)
        return table.read()

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def bind_to_inputs(self, *paths: str, **settings: object) -> None:
        """Record the input fingerprints and settings, and raise if a previous run's differ."""
        inputs = {"files": [files.fingerprint(self.spark, path) for path in paths]}
        inputs = json.loads(json.dumps(inputs | settings))
        input_log = VersionLog(self.spark, self.path("_inputs"))
        if not input_log.exist():
            input_log.add(inputs)
        elif input_log.latest() != inputs:
            raise ValueError(
                f"{self.folder} holds results of other input; choose a new folder"
            )

    def stage(
        self, names: Sequence[str], compute: Callable[[], Mapping[str, DataFrame]]
    ) -> list[DataFrame]:
        """Return the named tables, calling ``compute`` only if any of them has not been written."""
        missing = [name for name in names if not self.table(name).exists()]
        if missing:
            with scratch_scope():
                tables = compute()
                self.write_all({name: tables[name] for name in missing})
        else:
            log.info("kept %s", ", ".join(names))
        return [self.read(name) for name in names]

    def write_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run :meth:`stage` for a single table."""
        return self.stage([name], lambda: {name: compute()})[0]

    def report(self, name: str, metrics: DataFrame) -> DataFrame:
        """Write a small metrics table and log its first rows."""
        written = self.write(name, metrics)
        if log.isEnabledFor(logging.INFO):
            for row in written.take(MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return written
