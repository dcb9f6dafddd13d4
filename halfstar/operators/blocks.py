"""Block joins of large ratings datasets to item and user tables, without shuffling by item.

Once an item table is too large to broadcast, a regular join shuffles and sorts every rating by
item. That skews a popular item's ratings into one task, and scatters each user's ratings so that
aggregating them needs a second full shuffle. Here ratings are partitioned into blocks by user, as
compressed columnar batches, and each item row is replicated once to every block that references
it. The block count grows with the number of ratings, so task size stays constant.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from halfstar.functions.spread import salt_bucket
from halfstar.operators import parcels
from halfstar.operators.joins import lookup, union_all
from halfstar.sources.scratch import materialize

BLOCK_ROWS = 4_000_000

# Fraction of BLOCK_ROWS. Smaller datasets are not worth partitioning, and users with more rows are
# treated as hot keys that do not fit in a block.
_NOTABLE_SHARE = 0.25


@dataclass(frozen=True)
class UserBlocks:
    """Rows with a ``user_id`` and an ``item_id``, partitioned into blocks by user.

    ``n_rows`` is a size estimate and does not affect results. A lookup table must be unique on
    ``item_id`` if it has that column, and otherwise on ``user_id``. The ``resident`` tables are
    co-partitioned with the users' rows, so they are also shuffled only once.
    """

    rows: DataFrame
    n_rows: int
    resident: Sequence[DataFrame] = ()

    @cached_property
    def n_blocks(self) -> int:
        """A multiple of the core count, or 0 if the dataset is small enough for regular joins."""
        if self.n_rows <= _NOTABLE_SHARE * BLOCK_ROWS:
            return 0
        return choose_block_count(self.rows.sparkSession, self.n_rows)

    def lookup(
        self, tables: Sequence[DataFrame], columns: Collection[str]
    ) -> DataFrame:
        """Left join the rows to all ``tables`` and select ``columns``.

        Table columns take precedence on a name conflict. All of a user's rows come from one task,
        so a later group by user shuffles only the aggregates. Each task holds its partition of the
        tables in memory and streams its rows.
        """
        tables = [
            _select_existing_columns(table, {_key(table), *columns}) for table in tables
        ]
        join_keys = [_key(table) for table in tables]
        lookup_fields = [
            field for table in tables for field in table.drop(_key(table)).schema
        ]
        rows = _select_existing_columns(
            self.rows, {*join_keys, *columns} - {field.name for field in lookup_fields}
        )
        if not self.n_blocks:
            for table, key in zip(tables, join_keys):
                rows = lookup(rows, table, key)
            return _select_existing_columns(rows, columns)

        row_schema = _select_existing_columns(rows, columns).schema
        empty_tables = list(map(_empty_arrow_table, tables))
        row_columns = row_schema.names
        schema = StructType(
            [
                *row_schema,
                *(StructField(field.name, field.dataType) for field in lookup_fields),
            ]
        )
        parts = [
            *map(self._addressed, tables),
            _assign_user_blocks(rows, self.n_blocks),
        ]
        return (
            _union_and_repartition(parts, self.n_blocks)
            .sortWithinPartitions("block", "part")
            .mapInArrow(
                lambda batches: parcels.join(
                    batches, empty_tables, join_keys, row_columns
                ),
                schema,
            )
        )

    def reduce(
        self,
        tables: Sequence[DataFrame],
        block_fn: Callable[..., pa.Table],
        fallback_fn: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Run a computation on each block and union the results, without shuffling per-user state.

        ``block_fn`` receives, in memory, all rows of a block's users and the block's partition of
        each resident table and each of ``tables``. ``fallback_fn`` computes the same result with
        joins, for hot users that do not fit in a block and for all rows of a small dataset.
        """
        packed_df, fallback_df = self._whole_users
        results = [] if fallback_df is None else [fallback_fn(fallback_df)]
        if packed_df is not None:
            empty_lookups = list(map(_empty_arrow_table, tables))
            empty_block_tables = list(
                map(_empty_arrow_table, [self.rows, *self.resident])
            )
            empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

            def process_block(block_data: pa.Table, lookup_data: pa.Table) -> pa.Table:
                rows, *resident = parcels.parts(block_data, empty_block_tables)
                if not len(rows):
                    return empty_result
                return block_fn(
                    rows, *resident, *parcels.parts(lookup_data, empty_lookups)
                )

            lookup_df = _union_and_repartition(
                list(map(self._addressed, tables)), self.n_blocks
            )
            cogrouped = packed_df.groupBy("block").cogroup(lookup_df.groupBy("block"))
            results.append(cogrouped.applyInArrow(process_block, schema))
        return union_all(results)

    @property
    def holds_all_users(self) -> bool:
        """Whether the dataset is partitioned into blocks and no user is too large for one."""
        return self._whole_users[1] is None

    def stream(
        self, block_fn: Callable[..., Iterator[pa.RecordBatch]], schema: StructType
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's rows and resident tables, and return what it yields.

        Multiple streams in one job reuse a single shuffle.
        """
        if not self.holds_all_users:
            raise ValueError("some users are in no block")
        empty_tables = list(map(_empty_arrow_table, [self.rows, *self.resident]))

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if packed_batches := list(batches):
                yield from block_fn(
                    *parcels.parts(pa.Table.from_batches(packed_batches), empty_tables)
                )

        return self._whole_users[0].mapInArrow(process_block, schema)

    @contextmanager
    def kept(self) -> Iterator["UserBlocks"]:
        """Persist the blocks to executor disk, so :meth:`reduce` shuffles only lookup tables."""
        packed_df, _ = self._whole_users
        try:
            if packed_df is not None:
                packed_df.persist(StorageLevel.DISK_ONLY).count()
            yield self
        finally:
            if packed_df is not None:
                packed_df.unpersist()

    @cached_property
    def _whole_users(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The packed blocks of users that fit in one, and the remaining users' unpacked rows."""
        if not self.n_blocks:
            return None, self.rows
        counts = self.rows.groupBy("user_id").count()
        hot_users = materialize(
            counts.filter(F.col("count") > _NOTABLE_SHARE * BLOCK_ROWS)
        )
        regular_df, fallback_df = self.rows, None
        if not hot_users.isEmpty():
            regular_df, fallback_df = (
                lookup(self.rows, hot_users, "user_id", how) for how in ("anti", "semi")
            )
        parts = [
            _assign_user_blocks(regular_df, self.n_blocks),
            *map(self._addressed, self.resident),
        ]
        return _union_and_repartition(parts, self.n_blocks), fallback_df

    @cached_property
    def _routes(self) -> DataFrame:
        """Item-to-block routing table; ``_mask`` is a bitmask of 64 blocks from ``_block`` on."""
        return materialize(
            _assign_user_blocks(self.rows, self.n_blocks)
            .selectExpr(
                "item_id", "_block - _block % 64 AS _block", "_block % 64 AS bit"
            )
            .groupBy("item_id", "_block")
            .agg(F.expr("bit_or(shiftleft(1L, bit)) AS _mask"))
        )

    def _addressed(self, table: DataFrame) -> DataFrame:
        if _key(table) == "item_id":
            return lookup(self._routes, table, "item_id", "inner")
        return _assign_user_blocks(table, self.n_blocks)


def choose_block_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough blocks to hold ``n_rows``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / (cores * BLOCK_ROWS)), 1)


def partition_by_user(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Pack the rows as ``(block, part, parcel)``, with one partition per user block."""
    return _union_and_repartition([_assign_user_blocks(rows, n_blocks)], n_blocks)


def _assign_user_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn(
        "_block", salt_bucket(F.lit(n_blocks), "user_id").cast("int")
    )


def _union_and_repartition(parts: Sequence[DataFrame], n_blocks: int) -> DataFrame:
    packed = (
        part.mapInArrow(parcels.pack, "block int, parcel binary") for part in parts
    )
    indexed = (
        part.withColumn("part", F.lit(index)) for index, part in enumerate(packed)
    )
    return union_all(indexed).repartitionById(n_blocks, "block")


def _key(table: DataFrame) -> str:
    return "item_id" if "item_id" in table.columns else "user_id"


def _select_existing_columns(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    return rows.select([name for name in rows.columns if name in columns])


def _empty_arrow_table(table: DataFrame) -> pa.Table:
    return to_arrow_schema(table.schema).empty_table()
