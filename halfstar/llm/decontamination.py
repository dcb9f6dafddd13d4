"""Benchmark contamination detection using a positional inverted index.

The index is partitioned by document. Each **segment** covers a few megabytes of text and has one
posting list per term, so even the most frequent term has a short list. A search reads only the
posting lists of the benchmark's terms, and a join routes each phrase to the segments that contain
its rarest term. Within a segment, matching starts from the phrase's locally rarest term and
intersects the other terms' posting lists, shifted by their offsets in the phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    group_ids_and_positions,
    build_list_array,
    slice_batches,
    split_by_size,
)
from halfstar.llm.corpus import (
    DOC_FIELD,
    attach,
    select_keyed_texts,
    sanitize_text,
    without,
)
from halfstar.llm.words import ALPHANUMERIC, Words
from halfstar.operators.joins import lookup, union_all
from halfstar.sources.scratch import materialize, outcome_of

SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19

# Broadcast the benchmark's distinct terms up to this size; use a shuffle join above it.
BROADCAST_TERM_BYTES = 64 << 20

_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CASES = ascii_uppercase, ascii_lowercase
_BYTES_PER_ROW = 40
_CANDIDATES_AT_ONCE = 1 << 18

# Each segment has one row per term, plus a row with a null term that lists its documents in order.
_POSTINGS = (
    "segment long, term string, positions array<int>, "
    f"documents array<struct<{DOC_FIELD}, n_words long>>"
)
_MATCH = f"{DOC_FIELD}, item_id string, start long, stop long, gaps long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    index: "PositionalIndex | None" = None,
) -> DataFrame:
    """Add columns measuring each document's overlap with ``benchmark``, an ``(item_id, text)`` table.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A phrase
    is any ``window`` consecutive words of an item, or the whole item if it is shorter. ``n_hit``
    counts how many of a document's ``n_words`` are covered by an exact phrase match, and any hit
    marks it as ``contaminated``. ``item_ids`` lists the exactly matched items, sorted as strings.
    ``near_item_ids`` lists those that match only with up to ``slop`` intervening words.

    Null and empty texts have no words in either table. An id shared by several items is listed
    once; an item with a null id counts towards ``n_hit`` but is not listed. Pass a prebuilt
    ``index`` of ``docs`` to reuse it across benchmarks.
    """
    index = index or PositionalIndex.build(docs)
    is_exact = F.col("gaps") == 0
    matches_by_doc = (
        index.search(benchmark, window, slop)
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(is_exact, F.struct("start", "stop"))).alias("spans"),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact"),
            F.collect_set("item_id").alias("near"),
        )
    )
    n_hit = F.coalesce(_count_covered_positions(F.col("spans")), F.lit(0))
    summary_df = index.documents().join(matches_by_doc, "doc", "left")
    return attach(
        docs,
        summary_df.select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            _sorted_or_empty(F.col("exact")).alias("item_ids"),
            _sorted_or_empty(F.array_except("near", "exact")).alias("near_item_ids"),
            (n_hit > 0).alias("contaminated"),
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, keeping the schema of ``docs``."""

    def find_contaminated_keys() -> DataFrame:
        return (
            PositionalIndex.build(docs)
            .search(benchmark, window)
            .select("doc")
            .distinct()
        )

    return without(docs, outcome_of(docs.sparkSession, find_contaminated_keys))


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized inverted index holding the position of every word in a corpus."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index ``docs`` without a shuffle, writing to a new ``folder`` or else to scratch space."""
        postings = select_keyed_texts(docs).mapInArrow(
            partial(_build_inverted_index, budget=segment_bytes), _POSTINGS
        )
        if folder is None:
            return cls(materialize(postings))
        postings.write.parquet(folder)
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``(doc, n_words)`` for each indexed document."""
        return self.postings.select(F.inline("documents")).distinct()

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``(doc, item_id, start, stop, gaps)`` for each position where a phrase match starts.

        The phrase's words appear in order in ``[start, stop)`` with ``gaps`` intervening words,
        which is minimal and at most ``slop``. The index is scanned twice regardless of the number
        of items: once for each segment's terms and once for their positions. Each segment processes
        its phrases in blocks of about ``block_bytes``.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop not negative")
        words = F.regexp_extract_all(
            F.translate(sanitize_text(), *_CASES), F.lit(_TERM), 0
        )
        items = items.select(
            F.col("item_id").cast("string"), words.alias("words")
        ).distinct()
        items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
        posting_lists = lookup(
            self.postings, _distinct_terms(items), "term", "left_semi"
        )
        term_segments = materialize(posting_lists.select("term", "segment"))
        routed_passages = lookup(
            term_segments,
            _build_query_passages(items, term_segments, window),
            "term",
            "inner",
        ).drop("term")
        matches = (
            union_all([posting_lists, routed_passages])
            .repartition("segment")
            .sortWithinPartitions("segment", F.col("text").isNotNull())
            .mapInArrow(
                partial(_search_segments, window=window, slop=slop, budget=block_bytes),
                _MATCH,
            )
        )
        return materialize(matches).distinct()


@dataclass(frozen=True)
class Phrases:
    """Benchmark phrases encoded as rows of indices into ``terms``, padded with -1."""

    terms: pa.Array
    words: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> "Phrases":
        words = _words(items["text"])
        encoded = words.strings().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        rows, starts = group_ids_and_positions(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        word_indices = (words.first[rows] + starts)[:, None] + np.arange(window)
        in_phrase = np.arange(window) < lengths[rows, None]
        term_ids = np.full(word_indices.shape, -1, np.int32)
        term_ids[in_phrase] = encoded.indices.to_numpy()[word_indices[in_phrase]]
        return cls(encoded.dictionary, term_ids, items["item_id"].take(rows))


class IndexSegment:
    """A subset of a segment's posting lists, as one sorted array of ``list_id << 32 | position``."""

    def __init__(self, postings: pa.Table):
        self._docs, n_words = postings["documents"].combine_chunks().flatten().flatten()
        self._first_words = np.concatenate([[0], np.cumsum(n_words)])
        postings = postings.filter(pc.field("term").is_valid())
        self._terms = postings["term"].combine_chunks()
        positions = postings["positions"].combine_chunks()
        self._sizes = np.append(positions.value_lengths().to_numpy(), 0)
        self._firsts = np.cumsum(self._sizes) - self._sizes
        keys = (
            group_ids_and_positions(self._sizes)[0] << 32
            | positions.flatten().to_numpy()
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def find(self, phrases: Phrases, slop: int) -> pa.Table:
        missing_id = len(self._terms)
        term_to_list_id = (
            pc.index_in(phrases.terms, self._terms).fill_null(missing_id).to_numpy()
        )
        list_ids = np.append(term_to_list_id, -1)[phrases.words]
        candidate_phrases = np.flatnonzero((list_ids != missing_id).all(axis=1))
        list_ids = list_ids[candidate_phrases].astype(np.int64)
        list_sizes = np.where(list_ids < 0, len(self._keys), self._sizes[list_ids])

        match_chunks = [np.zeros((3, 0), np.int64)]
        for chunk in split_by_size(
            list_sizes.min(axis=1) * (slop + 1), _CANDIDATES_AT_ONCE
        ):
            phrase_idx, start = self._intersect(
                list_ids[chunk], np.argsort(list_sizes[chunk], axis=1), slop
            )
            stop = self._earliest_stop(list_ids[chunk][phrase_idx], start)
            match_chunks.append(
                np.stack([candidate_phrases[chunk][phrase_idx], start, stop])
            )
        phrase_idx, start, stop = np.hstack(match_chunks)

        doc_idx = np.searchsorted(self._first_words, start, "right") - 1
        gaps = stop - start - (phrases.words[phrase_idx] >= 0).sum(axis=1)
        matches = {
            "doc": self._docs.take(doc_idx),
            "item_id": phrases.item_ids.take(phrase_idx),
            "start": start - self._first_words[doc_idx],
            "stop": stop - self._first_words[doc_idx],
            "gaps": gaps,
        }
        return pa.table(matches).filter(
            (gaps <= slop) & (stop <= self._first_words[doc_idx + 1])
        )

    def _intersect(
        self, list_ids: np.ndarray, offsets_by_rarity: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term is within ``slop`` of its offset."""
        rarest_list_ids = list_ids[np.arange(len(list_ids)), offsets_by_rarity[:, 0]]
        phrase_idx, posting_idx = group_ids_and_positions(self._sizes[rarest_list_ids])
        positions = (
            self._keys[self._firsts[rarest_list_ids[phrase_idx]] + posting_idx]
            & 0xFFFFFFFF
        )
        starts = (positions - offsets_by_rarity[phrase_idx, 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx = candidates >> 32
        start = candidates & 0xFFFFFFFF
        for offsets in offsets_by_rarity.T:
            offset = offsets[phrase_idx]
            list_id = list_ids[phrase_idx, offset]
            expected_pos = start + offset
            within_slop = (list_id < 0) | (
                self._next(list_id, expected_pos) <= expected_pos + slop * (offset > 0)
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _earliest_stop(self, list_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        stop = start
        for list_id in list_ids.T:
            stop = np.where(list_id < 0, stop, self._next(list_id, stop) + 1)
        return stop

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first posting at or after the position, or a large sentinel if none."""
        base = np.maximum(list_ids, 0) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + positions)] - base, 1 << 31
        )


def _distinct_terms(items: DataFrame) -> DataFrame:
    """Return the items' distinct terms, plus null to match each segment's document list row."""
    term = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("term")
    terms = materialize(items.select(term).distinct())
    estimated_bytes = (
        terms.agg(F.sum(F.octet_length("term") + _BYTES_PER_ROW)).first()[0] or 0
    )
    return F.broadcast(terms) if estimated_bytes <= BROADCAST_TERM_BYTES else terms


def _build_query_passages(
    items: DataFrame, term_segments: DataFrame, window: int
) -> DataFrame:
    """Return ``(term, item_id, text)``, keying each phrase by its term found in the fewest segments.

    Adjacent phrases usually share the same rarest word, and are then merged into one passage.
    """
    segment_counts = term_segments.groupBy("term").count()
    words = items.select("item", F.size("words").alias("n"), F.posexplode("words"))
    phrase_window = Window.partitionBy("item").orderBy("pos").rowsBetween(0, window - 1)
    rarity_key = F.struct(F.coalesce("count", F.lit(0)), "pos", "term")
    spans = (
        lookup(words.withColumnRenamed("col", "term"), segment_counts, "term")
        .withColumn("rarest", F.min(rarity_key).over(phrase_window))
        .filter(f"pos <= greatest(n - {window}, 0)")
        .groupBy("item", "rarest")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    )
    text = F.expr(
        f"array_join(slice(words, first + 1, last - first + {window}), ' ') AS text"
    )
    return materialize(
        spans.join(items, "item").select("rarest.term", "item_id", text).distinct()
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], window: int, slop: int, budget: int
) -> Iterator[pa.RecordBatch]:
    """Load each segment's posting lists, which arrive first, then stream its passages against them."""
    for (_, is_passage), group in groupby(
        _split_batches_by_segment(batches), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if not is_passage:
            segment = IndexSegment(pa.Table.from_batches(group_batches))
            continue
        for passages in slice_batches(group_batches, budget=budget):
            yield from segment.find(Phrases.of(passages, window), slop).to_batches()


def _split_batches_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches at segment boundaries and between a segment's posting lists and passages."""
    for batch in filter(len, batches):
        segments = np.array(batch["segment"])
        is_passage = np.array(batch["text"].is_valid())
        boundaries = np.flatnonzero(np.diff(segments) | np.diff(is_passage)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (segments[start], is_passage[start]), batch[start:end]


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        slice_batches(batches, budget=budget), first_segment_id
    ):
        words = _words(batch["text"])
        encoded = words.strings().dictionary_encode()
        keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words))
        )
        documents = pa.StructArray.from_arrays(
            [batch["doc"], words.counts], ["doc", "n_words"]
        )
        n_terms = len(encoded.dictionary)
        yield pa.record_batch(
            {
                "segment": np.full(n_terms + 1, segment_id),
                "term": pa.concat_arrays(
                    [encoded.dictionary, pa.nulls(1, pa.string())]
                ),
                "positions": build_list_array(
                    keys.astype(np.int32), keys >> 32, n_terms + 1
                ),
                "documents": build_list_array(
                    documents, np.full(len(batch), n_terms), n_terms + 1
                ),
            }
        )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one ``[start, stop)`` span."""

    def make_state(total: Column, max_stop: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_stop.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc.reached, span.stop)
        return make_state(
            acc.total + max_stop - F.greatest(acc.reached, span.start), max_stop
        )

    return F.aggregate(
        F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span
    ).total


def _sorted_or_empty(values: Column) -> Column:
    return F.coalesce(F.sort_array(values), F.array())
