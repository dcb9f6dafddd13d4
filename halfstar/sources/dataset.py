"""Input tables of a rating service, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import is_valid_rating_row
from halfstar.sources import files
from halfstar.sources.tables import Table

_RATING_COLUMNS_DDL = "user_id bigint, item_id bigint, rating double, ts bigint"

SCHEMAS = {
    "ratings": f"row_key bigint, {_RATING_COLUMNS_DDL}",
    "probe_ratings": f"row_key bigint, {_RATING_COLUMNS_DDL}",
    "films": "item_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {_RATING_COLUMNS_DDL}, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
    "deletion_requests": "deletion_id bigint, user_id bigint, ts bigint",
}

MAX_BYTES_PER_BATCH = 16 * 1024**3


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as ``<name>.parquet``.

    Each can be a single file, a directory of files, or a versioned table written by this library.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without filtering."""
        path = self._path(name)
        versioned_table = Table(self.spark, path)
        if versioned_table.exists():
            return versioned_table.read()
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes when a file in the table is added, removed or rewritten."""
        return files.fingerprint(self.spark, self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        # The streaming file source rejects a single-file path, but accepts a glob matching it.
        pattern = files.join(self.folder, f"{{{name}}}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)

    @property
    def ratings(self) -> DataFrame:
        """Valid ratings, used for model training."""
        return self.table("ratings").filter(is_valid_rating_row())

    @property
    def probe(self) -> DataFrame:
        """Valid held-out ratings, used for model evaluation."""
        return self.table("probe_ratings").filter(is_valid_rating_row())

    @property
    def events(self) -> DataFrame:
        """Valid feed events, deduplicated by ``event_id``."""
        return (
            self.table("rating_feed")
            .filter(is_valid_rating_row())
            .dropDuplicates(["event_id"])
        )

    @property
    def films(self) -> DataFrame:
        """The catalogue, one row per item."""
        return self.table("films")

    def _path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")
