"""Helpers for running NumPy and Arrow code on Spark record batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12


def split_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling under ``budget`` plus its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``budget`` text bytes and at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + budget // SLICE_ROWS + 1
        for row_slice in split_by_size(sizes, budget):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans a batch boundary."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        if last_group_start := len(keys) and int(np.searchsorted(keys, keys[-1])):
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered:
        yield buffered


def map_rows_in_arrow(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    text: Column,
    budget: int = SLICE_BYTES,
    **extra_cols: Column,
) -> Column:
    """Compute a ``schema`` struct per row in an Arrow UDF, sending only the given columns to Python.

    ``func`` is called once per task. It receives batch slices containing ``text`` and
    ``extra_cols``, and must yield one batch with the same row count for each slice.
    """

    @F.arrow_udf(schema)
    def map_batches_udf(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, structs)
        for batch in func(slice_batches(batches, budget=budget)):
            yield batch.to_struct_array()

    input_cols = {"text": text, **extra_cols}
    return map_batches_udf(
        F.struct(*(column.alias(name) for name, column in input_cols.items()))
    )


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build one list per row from flat values and their row indices, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def group_ids_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and position in its group, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]
