"""Model persistence: bundles of tables and parameters that are replaced atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.files import NewFolder
from halfstar.sources.scratch import write_partitioned
from halfstar.sources.tables import VersionLog


@dataclass(frozen=True)
class Bundle:
    """A model's JSON-serialisable parameters and its tables."""

    parameters: Mapping[str, object] = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        folder = NewFolder(spark, path, "model")
        writes = [
            partial(df.write.parquet, files.join(folder.path, name))
            for name, df in self.tables.items()
        ]
        run_concurrently(spark, *writes)
        schemas = {name: df.schema for name, df in self.tables.items()}
        _publish(path, folder, self.parameters, schemas)

    @staticmethod
    def save_divided(
        path: str,
        parameters: Mapping,
        rows: DataFrame,
        partition_col: str,
        values: Sequence[str],
    ) -> None:
        """Save one table per partition value in a single pass. ``values`` must be path-safe."""
        folder = NewFolder(rows.sparkSession, path, "model")
        write_partitioned(rows, folder, partition_col, len(values))
        partition_dirs = [f"{partition_col}={value}" for value in values]
        for name in partition_dirs:
            files.make_folder(folder.spark, files.join(folder.path, name))
        _publish(
            path,
            folder,
            parameters,
            dict.fromkeys(partition_dirs, rows.drop(partition_col).schema),
        )

    def divided_by(self, partition_col: str) -> dict[str, DataFrame]:
        """Return the tables written by :meth:`save_divided`, keyed by partition value."""
        return {
            name.removeprefix(f"{partition_col}="): df
            for name, df in self.tables.items()
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        version = VersionLog(spark, path).latest()
        folder = files.join(path, version["folder"])
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                files.join(folder, name)
            )
            for name, schema in version["schemas"].items()
        }
        return cls(version["parameters"], tables)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return VersionLog(spark, path).exist()


def _publish(
    path: str, folder: NewFolder, parameters: Mapping, schemas: Mapping[str, StructType]
) -> None:
    json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
    version = {"folder": folder.name, "parameters": parameters, "schemas": json_schemas}
    VersionLog(folder.spark, path).add(version)
