"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two texts are linked if they share a band of their signatures and their exact probability Jaccard
similarity reaches the threshold. A duplicate class is a connected component of the resulting graph.
Bucket sizes are not capped, so no edge that would merge two classes is lost to a size limit:

1. Exact duplicates are collapsed into one node before any comparison.
2. The members of a bucket are compared only with its most central member.
3. A bucket that still contains several classes is unresolved. Cross-class edges among its members
   are found by prefix filtering on their rarest shingles. An exact upper bound on the similarity
   prunes documents that only share a passage or fall just below the threshold for a large group.
4. Where even those shingles are frequent, as in templated pages, the search continues in
   :mod:`halfstar.llm.crowds`. It emits only likely pairs, but its compute cost is quadratic in the
   size of a dense group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import build_list_array, slice_batches
from halfstar.llm.corpus import DOC_FIELD, attach, select_keyed_texts, only, without
from halfstar.llm.crowds import find_dense_groups, find_candidate_pairs
from halfstar.llm.probminhash import Shingles, similarity, compute_signatures
from halfstar.llm.words import ngram_hashes, mix64
from halfstar.operators.graph import connected_components
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, outcome_of

_ROUNDING = 1e-9
_PROFILE = ("node", "label", "total", "distinct", "repeats", "top_weight")


@dataclass(frozen=True)
class MinHashMatcher:
    """Near-duplicate matching parameters and the ``mapInArrow`` functions that run on executors.

    The default bands miss a pair at the threshold with probability ``(1 - 0.8**5)**32``, or 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 5

    def bands(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n = len(batch)
            shingles = Shingles(batch["text"], self.shingle_words)
            signatures = compute_signatures(shingles, self.n_bands * self.band_size)
            bands = ngram_hashes(signatures, self.band_size)[:, :: self.band_size]
            buckets = mix64(
                mix64(bands) + np.arange(self.n_bands, dtype=np.uint64)
            ).view(np.int64)
            hash_counts = np.column_stack(
                [shingles.hashes, shingles.counts.astype(np.uint64)]
            )
            text_spans = pairwise(np.searchsorted(shingles.rows, np.arange(n + 1)))
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "digest": [
                        xxhash.xxh3_128_digest(hash_counts[a:b]) for a, b in text_spans
                    ],
                    "buckets": build_list_array(
                        buckets.ravel(), np.arange(n).repeat(self.n_bands), n
                    ),
                }
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(slice_batches(batches), "other_text"):
            sides = (
                Shingles(batch[name], self.shingle_words)
                for name in ("text", "other_text")
            )
            is_match = similarity(*sides) >= self.threshold - _ROUNDING
            yield batch.select(["node", "other"]).filter(is_match)

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = Shingles(batch["text"], self.shingle_words)
            repeats = shingles.totals - np.bincount(shingles.rows)
            yield (
                batch.select(["node", "label"])
                .take(shingles.rows)
                .append_column("shingle", pa.array(shingles.hashes.view(np.int64)))
                .append_column("n", pa.array(shingles.counts))
                .append_column("total", pa.array(shingles.totals[shingles.rows]))
                .append_column("repeats", pa.array(repeats[shingles.rows]))
            )


def with_duplicate_classes(
    docs: DataFrame, matching: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_representative`` to every row.

    The smallest ``doc_id`` in a class is its representative and its ``class_id``. The size counts
    distinct documents, so duplicate rows do not increase it. The threshold is inclusive. Null,
    empty and blank texts are duplicates of one another, and a text shorter than one shingle matches
    only texts with the same words.
    """
    return attach(
        docs,
        _compute_duplicate_classes(select_keyed_texts(docs), matching).drop("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Keep one row for the representative of each class, preserving the schema of ``docs``."""

    def find_duplicates() -> DataFrame:
        classes = _compute_duplicate_classes(select_keyed_texts(docs), matching)
        return classes.filter("n_rows > 1 OR NOT is_representative")[
            "doc", "is_representative"
        ]

    duplicates = outcome_of(docs.sparkSession, find_duplicates)
    unique_docs = without(docs, duplicates)
    repeated_representatives = duplicates.filter("is_representative")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, repeated_representatives).dropDuplicates(["doc_id", "text"])
    )


def _compute_duplicate_classes(texts: DataFrame, matching: MinHashMatcher) -> DataFrame:
    schema = f"{DOC_FIELD}, digest binary, buckets array<long>"
    sketches = materialize(texts.mapInArrow(matching.bands, schema))
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(F.min("doc").alias("doc"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_find_shared_buckets(nodes))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "doc", "node"
    )
    candidates = materialize(
        texts.join(candidates, "doc").dropDuplicates(["doc"]).select("node", "text")
    )

    edges = _verified(_pair_with_bucket_centres(members), candidates, matching)
    labels = connected_components(edges)
    unresolved = candidates.join(
        _find_unresolved_nodes(_with_component_labels(members, labels)), "node"
    )
    cross_class_edges = _verified(
        _find_cross_class_pairs(unresolved, matching), candidates, matching
    )
    if not cross_class_edges.isEmpty():
        labels = connected_components(
            labels.toDF("node", "other").union(cross_class_edges)
        )

    digest_labels = _with_component_labels(nodes, labels).select("digest", "label")
    documents = sketches.groupBy("doc", "digest").agg(row_count().alias("n_rows"))
    documents = materialize(
        lookup(documents, digest_labels, "digest", "inner").drop("digest")
    )
    classes = documents.groupBy("label").agg(
        F.min("doc").alias("first"), row_count().alias("n")
    )
    return lookup(documents, classes, "label", "inner").select(
        "doc",
        "n_rows",
        F.col("first.doc_id").alias("class_id"),
        F.col("n").alias("class_size"),
        (F.col("doc") == F.col("first")).alias("is_representative"),
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(node, bucket, size, centrality)`` for buckets with more than one node.

    A node's centrality is the sum of the sizes of its shared buckets.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(row_count().alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return lookup(members, shared_buckets, "bucket", "inner").withColumn(
        "centrality", centrality
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    centre = F.max(F.struct("centrality", "node"))["node"].alias("other")
    centres = members.groupBy("bucket").agg(centre)
    return lookup(members, centres, "bucket", "inner", F.col("node") != F.col("other"))


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the members of buckets that span several classes.

    Buckets of two are skipped because the comparison with the centre already resolved them.
    """
    members = members.filter("size > 2")
    buckets = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    unresolved = lookup(members, buckets.filter("mixed"), "bucket", "left_semi")
    return unresolved.select("node", "label").distinct()


def _find_cross_class_pairs(texts: DataFrame, matching: MinHashMatcher) -> DataFrame:
    """Generate cross-class candidate pairs from ``(node, label, text)`` rows.

    The pairs include at least one edge between any two classes that have one. Only one class is the
    largest at a join key (``point``), so only texts outside that class need to probe the index.
    Pairs are also pruned by weight: similarity is at most 1 minus any difference in shingle weight.
    """
    index = materialize(_build_prefix_index(texts, matching))
    threshold = matching.threshold - _ROUNDING
    dense_groups = find_dense_groups(index.filter("meets"))
    sparse_index = materialize(
        lookup(index.filter("meets"), dense_groups, "point", "left_anti")
    )
    probes = sparse_index.filter("label != largest").select(
        "point", *(F.col(name).alias(f"other_{name}") for name in _PROFILE)
    )
    is_canonical_order = (F.col("label") == F.col("largest")) | (
        F.col("label") < F.col("other_label")
    )
    max_overlap = F.least("distinct", "other_distinct")
    can_match = _can_reach_threshold(
        max_overlap, "other_total", "other_repeats", matching
    )
    can_match &= F.expr("1 - abs(top_weight - other_top_weight)") >= threshold
    pairs = lookup(
        sparse_index, probes, "point", "inner", is_canonical_order & can_match
    )
    pairs = pairs.select("node", F.col("other_node").alias("other"))
    if not dense_groups.isEmpty():
        pairs = pairs.union(
            find_candidate_pairs(
                _select_dense_group_texts(index, dense_groups), threshold
            )
        )
    return pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )


def _build_prefix_index(texts: DataFrame, matching: MinHashMatcher) -> DataFrame:
    """Index each text's shared shingles, with ``meets`` flagging those that pass the prefix filter.

    Shingles are ordered from frequent to rare, and those that occur in exactly the same texts share
    one join key, ``point``. The overlap of two texts is bounded by the running totals at their
    rarest common key: ``distinct`` shingles and their ``repeats``. That bound reaches the threshold
    only in roughly the rarest fifth of a text.
    """
    schema = "node long, label long, shingle long, n long, total long, repeats long"
    shingles = materialize(texts.mapInArrow(matching.shingles, schema))
    node_window = Window.partitionBy("node")
    running_window = node_window.orderBy(F.desc("texts"), "point")
    profile_columns = {
        "distinct": F.sum("shingles").over(running_window),
        "repeats": F.sum(F.col("mass") - F.col("shingles")).over(running_window),
        "top_weight": F.max("most").over(node_window) / F.col("total"),
    }
    return (
        lookup(shingles, _find_shared_shingles(shingles), "shingle", "inner")
        .groupBy(
            "node",
            "label",
            "total",
            "point",
            "texts",
            "largest",
            "shortest",
            "most_repeats",
        )
        .agg(
            row_count().alias("shingles"),
            F.sum("n").alias("mass"),
            F.max("n").alias("most"),
        )
        .withColumns(profile_columns)
        .withColumn(
            "meets",
            _can_reach_threshold(
                F.col("distinct"), "shortest", "most_repeats", matching
            ),
        )
        .select("point", "largest", "mass", "meets", *_PROFILE)
    )


def _select_dense_group_texts(index: DataFrame, dense_groups: DataFrame) -> DataFrame:
    """Return one row per dense group and member text, with all of that text's index entries."""
    members = lookup(index.filter("meets"), dense_groups, "point", "inner")[
        "node", "crowd"
    ].distinct()
    entries = F.collect_list(F.struct("point", "mass"))
    return (
        index.join(members, "node")
        .groupBy("crowd", "node", "label", "total", "top_weight")
        .agg(F.max("repeats").alias("repeats"), entries.alias("points"))
    )


def _find_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Return the shingles that occur in several classes, with aggregates over their texts."""
    aggregates = (
        F.expr("bit_xor(point) AS point"),
        F.expr("min(shortest) AS shortest"),
        F.expr("max(most_repeats) AS most_repeats"),
    )
    largest_class = F.max(F.struct("n", "label"))["label"].alias("largest")
    return (
        shingles.withColumnsRenamed({"total": "shortest", "repeats": "most_repeats"})
        .withColumn("point", F.xxhash64("node"))
        .groupBy("shingle", "label")
        .agg(row_count().alias("n"), *aggregates)
        .groupBy("shingle")
        .agg(
            row_count().alias("classes"),
            F.sum("n").alias("texts"),
            largest_class,
            *aggregates,
        )
        .filter("classes > 1")
    )


def _can_reach_threshold(
    max_overlap: Column, other_total: str, other_repeats: str, matching: MinHashMatcher
) -> Column:
    """Check whether texts sharing at most ``max_overlap`` distinct shingles can reach the threshold.

    Merging all common shingles into one can only increase the similarity. So if they make up the
    fractions ``a`` and ``b`` of the two texts, the upper bound is ``1 / (1 / a + 1 / b - 1)``.
    """
    inverse_a, inverse_b = (
        F.greatest(F.col(total) / (max_overlap + F.col(repeats)), F.lit(1.0))
        for total, repeats in [("total", "repeats"), (other_total, other_repeats)]
    )
    return 1 / (inverse_a + inverse_b - 1) >= matching.threshold - _ROUNDING


def _verified(
    pairs: DataFrame, texts: DataFrame, matching: MinHashMatcher
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact similarity reaches the threshold."""
    pairs = lookup(pairs.select("node", "other").distinct(), texts, "node", "inner")
    pairs = lookup(pairs, texts.toDF("other", "other_text"), "other", "inner")
    return materialize(pairs.mapInArrow(matching.verify, "node long, other long"))


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(nodes, labels, "node").withColumn(
        "label", F.coalesce("label", "node")
    )
