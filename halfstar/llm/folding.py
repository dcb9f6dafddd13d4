"""Tree aggregation of per-partition arrays, with bounded fan-in for each task."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, scratch_scope

FAN_IN = 32
CHUNK_VALUES = 1 << 15

Batches = Iterator[pa.RecordBatch]

_PARTIAL = "key long, task long, array binary"


def fold(
    rows: DataFrame,
    partition_fn: Callable[[Batches], Iterable[tuple[int, np.ndarray]]],
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Reduce the arrays that ``partition_fn`` yields for each partition by key, in partition order.

    The number of keys and the size of their arrays must not grow with the row count.
    """

    def compute_partials(batches: Batches) -> Batches:
        for key, array in partition_fn(batches):
            yield _partial_sum_batch(key, TaskContext.get().partitionId(), array)

    def merge_partials(group: pa.Table) -> pa.Table:
        arrays = (from_bytes(array.as_py()) for array in group.sort_by("task")["array"])
        key = group["key"][0].as_py()
        parent = group["parent"][0].as_py()
        return pa.table(_partial_sum_batch(key, parent, reduce(combine_fn, arrays)))

    partials = rows.mapInArrow(compute_partials, _PARTIAL)
    n_tasks = rows.rdd.getNumPartitions()
    while n_tasks > 1:
        partials = partials.withColumn("parent", F.expr(f"task div {FAN_IN}"))
        partials = partials.groupBy("key", "parent").applyInArrow(
            merge_partials, _PARTIAL
        )
        n_tasks = -(-n_tasks // FAN_IN)

    results = {}
    with scratch_scope():
        for key, _, data in sorted(materialize(partials).collect()):
            array = from_bytes(data)
            results[key] = combine_fn(results[key], array) if key in results else array
    return results


def sum_arrays(
    rows: DataFrame, terms: Callable[[Batches], Iterable[np.ndarray]], start: np.ndarray
) -> np.ndarray:
    """Return ``start`` plus all arrays that ``terms`` yields in any partition, summed in chunks."""

    def sum_partition(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        values = np.ravel(sum(terms(batches)))
        for offset in range(0, len(values), CHUNK_VALUES):
            if (chunk := values[offset : offset + CHUNK_VALUES]).any():
                yield offset, chunk

    total = start.flatten()
    for offset, chunk in fold(rows, sum_partition, np.add).items():
        total[offset : offset + CHUNK_VALUES] += chunk
    return total.reshape(start.shape)


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array, including its dtype and shape, with zstd compression."""
    uncompressed = BytesIO()
    sink = pa.BufferOutputStream()
    np.save(uncompressed, array, allow_pickle=False)
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(uncompressed.getbuffer())
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes | pa.Buffer) -> np.ndarray:
    return np.load(
        BytesIO(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read())
    )


def _partial_sum_batch(key: int, task: int, array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": [key], "task": [task], "array": [to_bytes(array)]})
