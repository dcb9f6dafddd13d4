"""Write a stream to tables with exactly-once semantics.

Spark replays an uncommitted micro-batch from its checkpoint with the same rows and batch id, and
table writes are idempotent per batch id. No row is lost or duplicated, wherever a run stops.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.session import defaults, shuffle_partitions
from halfstar.sources import files
from halfstar.sources.scratch import IterationCheckpoint, scratch_scope
from halfstar.sources.tables import Table

# State is never evicted, because events can be arbitrarily late. RocksDB keeps it on disk instead
# of on the heap, and changelog checkpointing keeps each commit proportional to the batch size.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, ``rows``, and the function that writes each micro-batch to ``table``.

    The checkpoint is stored in the table's directory, so the two are kept or deleted together.
    The optional ``view`` transforms the table's rows on read.
    """

    rows: DataFrame
    table: Table
    write: Callable[[DataFrame, int | None], None]
    output_mode: str = "append"
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime="1 minute"``."""
        spark = self.rows.sparkSession

        # Spark commits a batch's state only when the batch is fully computed. Materializing it does
        # that exactly once, whether ``write`` then reads it several times or, on a replay, never.
        # It is read back in the caller's session, because a stateful stream's own session has
        # adaptive query execution disabled and would not split skewed partitions.
        def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.write(IterationCheckpoint(spark).store(batch_df), batch_id)

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.table.path, "_checkpoint"))
            .foreachBatch(materialize_and_write)
        )
        # A query captures the session configuration when it starts.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions(spark))}
        with defaults(spark, _STATE_STORE_CONF | shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table's rows."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            self.write(
                self.rows.sparkSession.createDataFrame([], self.rows.schema), None
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return the rows as of the last completed micro-batch."""
        return self.view(self.table.read()) if self.view else self.table.read()
