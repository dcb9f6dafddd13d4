"""Best-fit packing of documents into training sequences, planned from a length histogram.

The histogram has at most ``capacity`` entries, regardless of corpus size. The plan describes runs
of sequences with the same layout, and pieces are assigned to its slots by their rank among pieces
of the same length.
"""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import group_ids_and_positions, slice_batches
from halfstar.llm.corpus import DOC_FIELD, select_keyed_texts
from halfstar.llm.ranks import with_rank_within
from halfstar.llm.tokens import TEXT_BYTES_PER_BATCH, TokenEncoder, read_tokenizer_json
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

_PIECE_SCHEMA = f"{DOC_FIELD}, piece int, start long, length long, ids_crc32 long"


class SlotRange(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` equal-length pieces from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    one piece of length 1. Only documents longer than ``capacity`` are split, into full pieces and a
    remainder. Duplicate rows are all packed. Pieces of equal length are assigned to slots in
    document hash order, and ties between equally full sequences go to the lowest ``sequence_id``.
    """
    pieces = _tokenize_into_pieces(
        select_keyed_texts(docs), capacity, end_id, tokenizer_file, with_ids=False
    )
    return _assign_sequences(pieces, capacity).select(
        "doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def build_packed_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build training sequences ``(sequence_id, ids, doc_ids, offsets)``.

    The layout is that of :func:`pack_documents`. ``doc_ids`` and ``offsets`` give each piece's
    source document and start position, for building attention masks.
    """
    pieces = _tokenize_into_pieces(
        select_keyed_texts(docs), capacity, end_id, tokenizer_file, with_ids=True
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc.doc_id", "ids"))
    )
    return (
        _assign_sequences(pieces, capacity)
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit-decreasing bin packing from the number of pieces of each length.

    A sequence that receives a piece remains the best fit until no more pieces of that length fit,
    so whole runs of equally full sequences are filled in one step. Each length splits at most one
    run, so the plan size is bounded by the capacity alone.
    """
    plan, n_sequences = [], 0
    runs: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free tokens, first sequence, sequence count)
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            best_fit = bisect_left(runs, (length,))
            if best_fit == len(runs):
                n_needed = -((n_placed - n_pieces) // (capacity // length))
                runs.append((capacity, n_sequences, n_needed))
                n_sequences += n_needed
            free_tokens, first_sequence, n_available = runs.pop(best_fit)
            per_sequence = min(free_tokens // length, n_pieces - n_placed)
            n_used = min(n_available, (n_pieces - n_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    n_placed + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            n_placed += n_used * per_sequence
            insort(runs, (free_tokens - per_sequence * length, first_sequence, n_used))
            if n_used < n_available:
                insort(
                    runs, (free_tokens, first_sequence + n_used, n_available - n_used)
                )
    return plan


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. The plan is broadcast, as ``capacity`` bounds its size."""
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").agg(row_count()).collect())
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(SlotRange._fields))
        .T
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=SlotRange._fields)
    )

    ranked = with_rank_within(pieces, "length", ["doc", "piece"])
    in_rank_range = (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    return lookup(ranked, F.broadcast(plan), "length", "inner", in_rank_range).select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("offset + (rank - first_rank) % per_sequence * length").alias("offset"),
    )


def _tokenize_into_pieces(
    texts: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_file: str | None,
    with_ids: bool,
) -> DataFrame:
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = read_tokenizer_json(tokenizer_file)
    chunk_batches = partial(
        _cut, definition=definition, capacity=capacity, end_id=end_id, with_ids=with_ids
    )
    return texts.mapInArrow(
        chunk_batches, f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    )


def _cut(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = TokenEncoder(definition)
    for batch in slice_batches(batches, budget=TEXT_BYTES_PER_BATCH):
        docs = batch["doc"]
        for tokens in encoder.encode(batch["text"]):
            pieces = _chunk_documents(docs[: len(tokens)], tokens, capacity, end_id)
            yield pieces if with_ids else pieces.drop_columns("ids")
            docs = docs[len(tokens) :]


def _chunk_documents(
    docs: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values.to_numpy(), tokens.offsets[1:], end_id).astype("<i4")
    doc_lengths = tokens.value_lengths().to_numpy().astype(np.int64) + 1
    rows, piece_indices = group_ids_and_positions(-(-doc_lengths // capacity))
    piece_lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
    offsets = np.concatenate([[0], np.cumsum(piece_lengths)])
    return pa.record_batch(
        {
            "doc": docs.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
            ],
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )
