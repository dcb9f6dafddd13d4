"""Serialize rows for a shuffle. A parcel is a compressed Arrow payload of rows for one block.

These functions run on executors and are pickled by value, like :mod:`halfstar.operators.kernels`.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "block int, parcel binary, part int"

_MAX_BUFFER_BYTES = 1 << 25
_JOIN_BATCH_ROWS = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition rows by ``_block`` and serialize them into ``(block, parcel)`` batches.

    If ``_mask`` is present, a row is instead copied to ``_block + i`` for each set bit ``i``.
    """
    for table in _coalesce_batches(batches):
        row_indices = np.arange(len(table))
        blocks = table["_block"].to_numpy()
        if "_mask" in table.column_names:
            masks = table["_mask"].to_numpy().astype("<i8").view(np.uint8)
            row_indices, bits = np.divmod(
                np.flatnonzero(np.unpackbits(masks, bitorder="little")), 64
            )
            table = table.drop_columns("_mask")
            blocks = blocks[row_indices] + bits
        table = table.drop_columns("_block")
        order = np.argsort(
            blocks.astype(np.min_scalar_type(blocks.max())), kind="stable"
        )
        for positions in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            block = blocks[positions[:1]].astype(np.int32)
            yield pa.record_batch(
                {
                    "block": block,
                    "parcel": [serialize_rows(table.take(row_indices[positions]))],
                }
            )


def pack_part(table: pa.Table, part: int) -> pa.Table:
    """Apply :func:`pack` to a table computed within a task and return ``(block, parcel, part)``."""
    schema = pa.schema({"block": pa.int32(), "parcel": pa.binary()})
    packed = pa.Table.from_batches(pack(table.to_batches()), schema)
    return packed.append_column("part", pa.array(np.full(len(packed), part, np.int32)))


def pack_by_key(table: pa.Table, key: str, n_blocks: int, part: int) -> pa.Table:
    """Hash-partition rows into blocks by the integer column ``key`` and apply :func:`pack_part`."""
    hashes = (
        table[key].fill_null(0).to_numpy().astype(np.uint64) * _HASH_MULTIPLIER >> 32
    )
    return pack_part(
        table.append_column("_block", pa.array(hashes % n_blocks, pa.int32())), part
    )


def serialize_rows(table: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream.

    IDs and timestamps are byte-transposed before compression because their high bytes rarely vary.
    """
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_batch(_transpose_bytes(batch, (-1, 8)))
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.Table | pa.RecordBatch) -> pa.Table:
    """Deserialize one or more parcels into a single table."""
    batches = [_deserialize_batch(payload.as_py()) for payload in packed["parcel"]]
    return pa.Table.from_batches(batches).combine_chunks()


def parts(packed: pa.Table, empty_tables: Sequence[pa.Table]) -> Iterator[pa.Table]:
    """Yield each ``part`` as a table, falling back to ``empty_tables`` if it has no parcels."""
    for part_index, empty_table in enumerate(empty_tables):
        packed_part = packed.filter(pc.equal(packed["part"], part_index))
        yield unpack(packed_part) if len(packed_part) else empty_table


def join(
    batches: Iterable[pa.RecordBatch],
    empty_tables: Sequence[pa.Table],
    join_keys: Sequence[str],
    left_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Within each block, left-join the last part's ``left_columns`` to the preceding parts."""
    packed_rows = (row for batch in batches for row in batch.to_pylist())
    for _, block_rows in groupby(packed_rows, itemgetter("block")):
        lookup_tables = list(empty_tables)
        for part_index, part_rows in groupby(block_rows, itemgetter("part")):
            unpacked = (_deserialize_batch(row["parcel"]) for row in part_rows)
            if part_index < len(lookup_tables):
                lookup_tables[part_index] = pa.Table.from_batches(
                    unpacked
                ).combine_chunks()
            else:
                for left in _coalesce_batches(unpacked):
                    yield from _join_in_batches(
                        left, lookup_tables, join_keys, left_columns
                    )


def _join_in_batches(
    left: pa.Table,
    lookup_tables: Sequence[pa.Table],
    join_keys: Sequence[str],
    left_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    match_indices = [
        pc.index_in(left[key], table[key])
        for table, key in zip(lookup_tables, join_keys)
    ]
    for start in range(0, len(left), _JOIN_BATCH_ROWS):
        columns = {
            name: left[name].slice(start, _JOIN_BATCH_ROWS) for name in left_columns
        }
        for table, key, indices in zip(lookup_tables, join_keys, match_indices):
            matched = table.drop_columns(key).take(
                indices.slice(start, _JOIN_BATCH_ROWS)
            )
            columns.update(zip(matched.column_names, matched.columns))
        yield from pa.table(columns).to_batches()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    return _transpose_bytes(pa.ipc.open_stream(payload).read_next_batch(), (8, -1))


def _transpose_bytes(batch: pa.RecordBatch, shape: tuple[int, int]) -> pa.RecordBatch:
    """Reshape the bytes of each int64 column to ``shape`` and transpose them."""
    columns = list(batch.columns)
    for index, column in enumerate(columns):
        if pa.types.is_int64(column.type) and len(column):
            validity, data = (
                pa.concat_arrays([column]) if column.offset else column
            ).buffers()
            transposed = (
                np.frombuffer(data, np.uint8, 8 * len(column)).reshape(shape).T.ravel()
            )
            buffers = [validity, pa.py_buffer(transposed)]
            columns[index] = pa.Array.from_buffers(column.type, len(column), buffers)
    return pa.record_batch(columns, schema=batch.schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
