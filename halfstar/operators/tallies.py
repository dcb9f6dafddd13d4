"""Executor-side functions for :mod:`halfstar.operators.history`, pickled by value with each task."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.operators.parcels import pack, pack_by_key, pack_part, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_ROWS = 1 << 14


class RunningTotal(NamedTuple):
    """A running total of ``value``, grouped by the integer column ``key`` or global if it is None.

    ``columns`` receives a block's rows and, for each row, the count and total of strictly earlier
    rows in its group. NaN values are counted but add nothing to the total, and NaN in an output
    column becomes null.
    """

    key: str | None
    value: Callable[[pa.Table], np.ndarray]
    columns: Callable[[pa.Table, np.ndarray, np.ndarray], Mapping[str, np.ndarray]]


def partition_by_time(
    batches: Iterable[pa.RecordBatch], boundaries: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Range-partition rows into packed blocks by ``ts``, with ``boundaries`` as inclusive upper bounds.

    A skewed timestamp that appears as several boundaries is distributed by ``_salt`` across the
    blocks between them.
    """

    def assign_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        timestamps = batch["ts"].to_numpy()
        block = np.searchsorted(boundaries, timestamps)
        n_salted_blocks = np.searchsorted(boundaries, timestamps, "right") - block - 1
        is_skewed = n_salted_blocks > 0
        block[is_skewed] += (
            1 + batch["_salt"].to_numpy()[is_skewed] % n_salted_blocks[is_skewed]
        )
        return batch.drop_columns("_salt").append_column("_block", pa.array(block))

    for packed in pack(map(assign_block, batches)):
        yield packed.append_column("part", pa.array([0], pa.int32()))


def block_sums(
    packed_rows: pa.Table,
    packed_offsets: pa.Table | None,
    steps: Sequence[RunningTotal],
    n_blocks: int,
) -> pa.Table:
    """Aggregate a block to ``(key, n, total, origin)`` for the last of ``steps``, packed by key."""
    *prior_steps, step = steps
    rows = (
        apply_running_totals(packed_rows, packed_offsets, prior_steps)
        if prior_steps
        else unpack(packed_rows)
    )
    keys, group_ids, n = np.unique(
        _keys(rows, step), return_inverse=True, return_counts=True
    )
    totals = np.bincount(group_ids, np.nan_to_num(step.value(rows)))
    origin = pa.repeat(packed_rows["block"][0], len(keys))
    sums = pa.table({"key": keys, "n": n, "total": totals, "origin": origin})
    return pack_by_key(sums, "key", n_blocks, len(prior_steps))


def compute_block_offsets(packed_sums: pa.Table, boundaries: Sequence[int]) -> pa.Table:
    """For each row of :func:`block_sums`, compute ``(key, n, total)`` over all earlier blocks."""
    sums = unpack(packed_sums).sort_by("origin")
    # Blocks with identical bounds hold the same timestamp, so they must be ranked as ties.
    ranges = list(zip([None, *boundaries], [*boundaries, None]))
    block_ranks = np.cumsum(
        [bounds != previous for previous, bounds in zip([None, *ranges], ranges)]
    )
    group_ids = np.unique(sums["key"].to_numpy(), return_inverse=True)[1]
    measures = sums["n"].to_numpy(), sums["total"].to_numpy()
    n, total = _exclusive_prefix_sums(
        group_ids, block_ranks[sums["origin"].to_numpy()], *measures
    )
    offsets = pa.table(
        {"key": sums["key"], "n": n, "total": total, "_block": sums["origin"]}
    )
    return pack_part(offsets, packed_sums["part"][0].as_py())


def apply_running_totals(
    packed_rows: pa.Table, packed_offsets: pa.Table, steps: Sequence[RunningTotal]
) -> pa.Table:
    """Append each step's columns to a block's rows, using the offsets from earlier blocks."""
    rows = unpack(packed_rows)
    rows = rows.take(np.argsort(rows["ts"].to_numpy()))
    for step_index, step in enumerate(steps):
        offsets = unpack(
            packed_offsets.filter(pc.equal(packed_offsets["part"], step_index))
        )
        group_ids = pc.index_in(_keys(rows, step), offsets["key"]).to_numpy()
        measures = np.ones(len(rows), np.int8), np.nan_to_num(step.value(rows))
        n, total = _exclusive_prefix_sums(group_ids, rows["ts"].to_numpy(), *measures)
        n += offsets["n"].to_numpy()[group_ids]
        total += offsets["total"].to_numpy()[group_ids]
        for name, values in step.columns(rows, n, total).items():
            rows = rows.append_column(name, pa.array(values, from_pandas=True))
    return pa.Table.from_batches(rows.to_batches(_MAX_BATCH_ROWS))


def _keys(rows: pa.Table, step: RunningTotal) -> np.ndarray:
    return rows[step.key].to_numpy() if step.key else np.zeros(len(rows), np.int64)


def _exclusive_prefix_sums(
    group_ids: np.ndarray, times: np.ndarray, counts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` and ``values`` over strictly earlier entries in each entry's group.

    The inputs must be sorted by time.
    """
    order = np.argsort(group_ids, kind="stable")
    is_new_group, is_new_time = (
        np.append(True, np.diff(x[order]) != 0) for x in (group_ids, times)
    )
    group_start, tie_start = (
        np.maximum.accumulate(np.arange(len(order), dtype=np.int32) * is_start)
        for is_start in (is_new_group, is_new_group | is_new_time)
    )

    def sum_preceding(terms: np.ndarray) -> np.ndarray:
        cumulative = np.append(0, terms[order].cumsum())
        sums = np.empty(len(order), cumulative.dtype)
        sums[order] = cumulative[tie_start] - cumulative[group_start]
        return sums

    # Multiples of 1/1024 sum exactly, so large totals in other groups cause no loss of precision.
    quantized = np.round(values * 1024) / 1024
    return sum_preceding(counts), sum_preceding(quantized) + sum_preceding(
        values - quantized
    )
