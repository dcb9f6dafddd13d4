"""Exact substring deduplication using a sparse suffix array.

Each window of ``min_words`` words is assigned a **seed** (a minimiser): its n-gram of
``seed_words`` words with the lowest hash. Identical windows have the same seed, so only the
suffixes that start at a seed need to be indexed, about one in eighteen.

1. Count the seeds and drop suffixes whose seed is unique.
2. Sort the remaining suffixes and compare adjacent ones. Extending their matches to the right and
   left finds exactly the windows that occur more than once.
3. To handle skew, salt very frequent seeds into buckets of bounded size. Windows with no earlier
   match in their own bucket are then compared across buckets by aggregating on a fingerprint.

Each suffix is truncated to the words of the windows that selected its seed. Longer matches are
chains of overlapping windows, so document pairs are never generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import (
    group_ids_and_positions,
    build_list_array,
    map_rows_in_arrow,
    slice_batches,
    align_batches_to_groups,
)
from halfstar.llm.corpus import (
    DOC_FIELD,
    attach,
    select_keyed_texts,
    sanitize_text,
    expand_struct,
)
from halfstar.llm.words import Words, ngram_hashes, sliding_reduce
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

_SUFFIX_SCHEMA = (
    f"{DOC_FIELD}, seed long, n_parts long, position long, before binary, suffix binary"
)
_MATCH_SCHEMA = (
    f"{DOC_FIELD}, start long, stop long, later boolean, seed long, fingerprint long"
)
_RESULT_SCHEMA = (
    "n_words long, n_repeated_words long, n_removed_words long, "
    "repeated_spans array<struct<start: long, stop: long>>, clean_text string"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16, bucket_size: int = 256
) -> DataFrame:
    """Add each document's repeated spans and its text with all but first occurrences removed.

    Words are split on ASCII whitespace and compared without normalisation. A word is repeated if it
    is part of ``min_words`` consecutive words that also occur elsewhere, in the same or another
    document. ``repeated_spans`` lists those words as ``[start, stop)`` ranges, including first
    occurrences, and ``n_repeated_words`` counts them out of ``n_words``. ``clean_text`` keeps only
    the first occurrence, by ``doc_id`` then position; ``n_removed_words`` counts the words dropped.

    Null text gives an empty ``clean_text``. Texts shorter than ``min_words`` have no repeats, and
    duplicate rows do not match each other. ``seed_words`` and ``bucket_size`` affect only
    performance.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    sampler = Sampler(min_words, seed_words)
    matches_df = _find_repeated_spans(
        _build_sorted_suffixes(select_keyed_texts(docs), sampler, bucket_size), sampler
    )
    doc_spans_df = matches_df.groupBy("doc").agg(
        F.collect_list(F.struct("start", "stop", "later")).alias("repeated_spans")
    )
    results = map_rows_in_arrow(
        _cut, _RESULT_SCHEMA, sanitize_text(), matches=F.col("repeated_spans")
    )
    return expand_struct(attach(docs, doc_spans_df), results)


def _find_repeated_spans(suffixes_df: DataFrame, sampler: "Sampler") -> DataFrame:
    """Return ``(doc, start, stop, later)`` for each span of repeated words. Spans may overlap."""
    matches_df = materialize(suffixes_df.mapInArrow(sampler.compare, _MATCH_SCHEMA))
    output_cols = ["doc", "start", "stop", "later"]
    key_cols = ["seed", "fingerprint"]
    location = F.struct("doc", "start")

    candidates_df = matches_df.filter(F.col("fingerprint").isNotNull())
    repeated_windows_df = (
        candidates_df.groupBy(*key_cols)
        .agg(row_count().alias("n"), F.min(location).alias("first"))
        .filter("n > 1")
    )
    cross_bucket_df = lookup(candidates_df, repeated_windows_df, key_cols, "inner")
    cross_bucket_df = cross_bucket_df.withColumn("later", location != F.col("first"))
    within_bucket_df = matches_df.filter(F.col("fingerprint").isNull())
    return within_bucket_df.select(output_cols).union(
        cross_bucket_df.select(output_cols)
    )


def _build_sorted_suffixes(
    texts_df: DataFrame, sampler: "Sampler", bucket_size: int
) -> DataFrame:
    """Return the suffixes of repeated seeds, sorted within each ``bucket`` (a salted seed)."""
    seeds_df = materialize(
        texts_df.mapInArrow(sampler.seeds, f"{DOC_FIELD}, seeds array<long>")
    )
    seeds_df = seeds_df.select("doc", F.posexplode("seeds").alias("number", "seed"))
    repeated_seeds_df = (
        seeds_df.groupBy("seed")
        .agg(row_count().alias("n"))
        .filter("n > 1")
        .select("seed", F.ceil(F.col("n") / bucket_size).alias("n_parts"))
    )
    retained_seeds_df = materialize(
        lookup(seeds_df, repeated_seeds_df, "seed", "inner")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("number", "n_parts")).alias("retained"))
    )
    salt = F.pmod(F.xxhash64("doc", "position"), F.col("n_parts"))
    return (
        texts_df.join(retained_seeds_df, "doc")
        .dropDuplicates(["doc"])
        .mapInArrow(sampler.suffixes, _SUFFIX_SCHEMA)
        .withColumn("bucket", F.xxhash64("seed", salt))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "suffix")
    )


@dataclass(frozen=True)
class Sampler:
    """Executor-side steps: seed selection, suffix extraction and suffix comparison."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """The number of possible seed positions within a window."""
        return self.min_words - self.seed_words + 1

    def _minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each seed's row, hash and position, and the first and last window selecting it."""
        hashes = ngram_hashes(words.hashes(), self.seed_words)
        packed_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        rows, starts = group_ids_and_positions(
            np.maximum(words.counts - self.min_words + 1, 0)
        )
        min_keys = sliding_reduce(packed_keys, self.reach, np.minimum)[
            words.first[rows] + starts
        ]
        seed_indices = (min_keys & 0xFFFFFFFF).astype(np.int64)
        first_windows = np.flatnonzero(np.diff(seed_indices, prepend=-1))
        last_windows = np.flatnonzero(np.diff(seed_indices, append=-1))
        rows = rows[first_windows]
        seed_indices = seed_indices[first_windows]
        seeds = hashes[seed_indices].view(np.int64)
        return (
            rows,
            seeds,
            seed_indices - words.first[rows],
            starts[first_windows],
            starts[last_windows],
        )

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, seeds, *_ = self._minimisers(Words(batch["text"]))
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "seeds": build_list_array(seeds, rows, len(batch)),
                }
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            seed_rows, *columns = self._minimisers(words)
            rows, _ = group_ids_and_positions(
                batch["retained"].value_lengths().to_numpy()
            )
            seed_numbers, n_parts = batch["retained"].flatten().flatten()
            retained_indices = (
                np.searchsorted(seed_rows, rows) + seed_numbers.to_numpy()
            )
            seeds, positions, first_starts, last_starts = (
                column[retained_indices] for column in columns
            )
            row_offsets = words.first[rows]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "seed": seeds,
                    "n_parts": n_parts,
                    "position": positions,
                    "before": _extract_word_ranges(
                        words, row_offsets + first_starts, row_offsets + positions
                    ),
                    "suffix": _extract_word_ranges(
                        words,
                        row_offsets + positions,
                        row_offsets + last_starts + self.min_words,
                    ),
                }
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            slice_batches(batches, "suffix"), "bucket"
        ):
            left_context = Words(batch["before"])
            suffix = Words(batch["suffix"])
            left_hashes = _table(left_context, self.reach - 1, backwards=True)
            right_hashes = _table(suffix, self.min_words)
            repeated, later = self._extend(batch, left_hashes, right_hashes)
            yield self._ranges(batch, repeated & ~later, later=False)
            yield self._ranges(batch, later, later=True)

            seed_offsets = np.arange(self.reach)
            in_bounds = (seed_offsets <= left_context.counts[:, None]) & (
                self.min_words - seed_offsets <= suffix.counts[:, None]
            )
            salted_rows = np.flatnonzero(batch["n_parts"].to_numpy() > 1)
            context_hashes = np.hstack(
                [left_hashes[salted_rows, ::-1], right_hashes[salted_rows]]
            )
            fingerprints = ngram_hashes(context_hashes, self.min_words)[:, ::-1]
            yield self._windows(
                batch.take(salted_rows), (in_bounds & ~later)[salted_rows], fingerprints
            )

    def _extend(
        self, batch: pa.RecordBatch, left_hashes: np.ndarray, right_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the windows that are repeated and of those with an earlier occurrence.

        Entry ``[i, k]`` refers to the window starting ``k`` words before suffix ``i``. Two sorted
        suffixes share ``n`` words if the longest common prefix (LCP) of every adjacent pair between
        them is at least ``n``. The same holds to the left after sorting by reversed left context.
        """
        right_lcp = _common_prefix_lengths(right_hashes)
        right_lcp[1:][np.diff(batch["bucket"].to_numpy()) != 0] = 0
        left_order = np.lexsort([np.zeros(len(left_hashes)), *left_hashes.T[::-1]])
        left_lcp = _common_prefix_lengths(left_hashes[left_order])
        left_rank = np.argsort(left_order)

        doc_ids, contents = batch["doc"].flatten()
        sort_keys = (
            batch["position"],
            contents,
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        occurrence_order = np.lexsort(
            [key.to_numpy(zero_copy_only=False) for key in sort_keys]
        )
        repeated, later = np.zeros((2, len(batch), self.reach), bool)
        for seed_offset in range(self.reach):
            right_group_ids = np.cumsum(right_lcp < self.min_words - seed_offset)
            left_group_ids = np.cumsum(left_lcp < seed_offset)[left_rank]
            groups = np.unique_all(
                (right_group_ids << 32 | left_group_ids)[occurrence_order]
            )
            repeated[occurrence_order, seed_offset] = (
                groups.counts[groups.inverse_indices] > 1
            )
            later[np.delete(occurrence_order, groups.indices), seed_offset] = True
        return repeated, later

    def _ranges(
        self, batch: pa.RecordBatch, window_mask: np.ndarray, later: bool
    ) -> pa.RecordBatch:
        """Merge each suffix's selected windows into one span. They all overlap at the seed."""
        rows = np.flatnonzero(window_mask.any(axis=1))
        positions = batch["position"].to_numpy()[rows]
        max_seed_offset = self.reach - 1 - window_mask[rows, ::-1].argmax(axis=1)
        return pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "start": positions - max_seed_offset,
                "stop": positions - window_mask[rows].argmax(axis=1) + self.min_words,
                "later": np.full(len(rows), later),
                "seed": pa.nulls(len(rows), pa.int64()),
                "fingerprint": pa.nulls(len(rows), pa.int64()),
            }
        )

    def _windows(
        self, batch: pa.RecordBatch, window_mask: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per selected window, for comparison across the seed's buckets."""
        rows, seed_offsets = np.nonzero(window_mask)
        starts = batch["position"].to_numpy()[rows] - seed_offsets
        return pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "start": starts,
                "stop": starts + self.min_words,
                "later": np.zeros(len(rows), bool),
                "seed": batch["seed"].take(rows),
                "fingerprint": fingerprints[rows, seed_offsets].view(np.int64),
            }
        )


def _extract_word_ranges(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract word ranges with one space after each word, so equal word prefixes have equal bytes."""
    tokens = words.data.split()
    ranges = zip(starts.tolist(), stops.tolist(), strict=True)
    return pa.array(
        [b" ".join(tokens[start:stop]) + b" " for start, stop in ranges], pa.binary()
    )


def _table(words: Words, width: int, backwards: bool = False) -> np.ndarray:
    """Build a zero-padded matrix of word hashes with one row per text."""
    rows, positions = group_ids_and_positions(words.counts)
    hash_matrix = np.zeros((len(words.counts), width), np.uint64)
    hash_matrix[
        rows, words.counts[rows] - 1 - positions if backwards else positions
    ] = words.hashes()
    return hash_matrix


def _common_prefix_lengths(hash_matrix: np.ndarray) -> np.ndarray:
    """Return the length, in words, of each row's longest common prefix with the previous row."""
    equal = (hash_matrix[1:] == hash_matrix[:-1]) & (hash_matrix[1:] != 0)
    return np.concatenate([[0], np.logical_and.accumulate(equal, axis=1).sum(axis=1)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"])
        texts = batch["text"].to_pylist()
        repeated_spans, removed_spans = [], []
        for row, matches in enumerate(batch["matches"].to_pylist()):
            repeated_spans.append(_merged(matches or []))
            removed_spans.append(
                _merged([match for match in matches or [] if match["later"]])
            )
            if removed_spans[-1]:
                texts[row] = _remove_spans(words, row, removed_spans[-1])
        yield pa.record_batch(
            {
                "n_words": words.counts,
                "n_repeated_words": list(map(_total_length, repeated_spans)),
                "n_removed_words": list(map(_total_length, removed_spans)),
                "repeated_spans": pa.array(repeated_spans, _SPANS_TYPE),
                "clean_text": texts,
            }
        )


def _merged(matches: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for start, stop in sorted((match["start"], match["stop"]) for match in matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], stop)
        else:
            spans.append((start, stop))
    return spans


def _total_length(spans: list[tuple[int, int]]) -> int:
    return sum(stop - start for start, stop in spans)


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    """Return the row's text with the given word spans and their trailing whitespace removed."""
    end = words.offsets[row + 1] - 1
    word_boundaries = np.append(
        words.starts[words.first[row] : words.first[row + 1]], end
    )
    split_offsets = [words.offsets[row], *word_boundaries[np.ravel(spans)], end]
    retained_ranges = zip(split_offsets[::2], split_offsets[1::2], strict=True)
    return b"".join(words.data[start:stop] for start, stop in retained_ranges).decode()
