"""Select documents that match a target distribution using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Word n-grams
are hashed into buckets, and ``gains`` holds each bucket's log ratio of target probability to corpus
probability. Adding Gumbel noise to a document's mean log ratio and taking the top k scores samples
without replacement, in proportion to the exponential of that mean.

Log ratios and noise are fixed-point integers (thousandths of a natural logarithm), so the sample
does not depend on summation order. Texts are read once, and only numeric data is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches
from halfstar.llm.checksums import iter_ngram_checksums, word_checksums_and_lengths
from halfstar.llm.corpus import DOC_FIELD, select_keyed_texts, only, sanitize_text
from halfstar.llm.folding import Batches, sum_arrays
from halfstar.llm.words import ALPHANUMERIC, Words
from halfstar.operators.ranking import with_rank
from halfstar.sources.scratch import materialize, outcome_of

SCALE = 1000

# Each slice of this many bytes is dictionary-encoded separately, so no global vocabulary is needed.
DICTIONARY_BYTES = 4 << 20


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into buckets with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if min(self.max_words, self.n_buckets) < 1:
            raise ValueError("max_words and n_buckets must be at least 1")

    def hashed(self, batches: Batches) -> Batches:
        """Replace ``text`` with ``n_words`` and ``buckets``, the packed bucket ids of its n-grams."""
        for batch in slice_batches(batches, budget=DICTIONARY_BYTES):
            words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
            words_remaining = words.first[1:].repeat(words.counts) - np.arange(
                len(words)
            )
            buckets = np.zeros((len(words), self.max_words), self._type)
            for i, checksums in zip(
                range(self.max_words),
                iter_ngram_checksums(*word_checksums_and_lengths(words)),
            ):
                buckets[: len(checksums), i] = checksums % self.n_buckets
            in_bounds = np.arange(self.max_words) < words_remaining[:, None]
            offsets = np.append(
                0, np.minimum(words_remaining, self.max_words).cumsum()
            )[words.first]
            buffers = map(
                pa.py_buffer, [np.int32(offsets * buckets.itemsize), buckets[in_bounds]]
            )
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, *buffers])
            batch = batch.append_column("n_words", pa.array(words.counts))
            yield batch.append_column("buckets", packed).drop_columns("text")

    def counts(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "buckets"):
            yield np.bincount(self._unpacked(batch)[0], minlength=self.n_buckets)

    def weights(self, batches: Batches, gains: np.ndarray) -> Batches:
        for batch in slice_batches(batches, "buckets"):
            buckets, offsets = self._unpacked(batch)
            n_features = np.diff(offsets)
            totals = np.diff(np.append(0, gains[buckets].cumsum())[offsets])
            batch = batch.drop_columns("buckets").append_column(
                "n_features", pa.array(n_features)
            )
            yield batch.append_column(
                "weight", pa.array(totals // np.maximum(n_features, 1))
            )

    @property
    def _type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)

    def _unpacked(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket ids of all rows and the row offsets into them."""
        sizes = pc.binary_length(batch["buckets"]).to_numpy() // self._type.itemsize
        data = b"".join(batch["buckets"].to_pylist())
        return np.frombuffer(data, self._type), np.append(0, sizes.cumsum())


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    ``target`` is any DataFrame with a ``text`` column. Words are sequences of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. ``weight`` is a document's mean log ratio,
    rounded down, and ``score`` adds noise that depends only on ``seed`` and the document id. Among
    documents with at least ``min_words`` words, the top ``share`` by score (count rounded down) is
    sampled and ranked from 1, with ties going to the smaller id. All others have a null ``rank``.

    Null or empty text has no features and weight 0. A null id gets the same noise as an empty id.
    Duplicate rows all contribute to the corpus bucket counts, but form a single candidate and
    share its rank. An empty target is treated as a uniform distribution over the buckets.
    """
    ranked_df = _sample_top_k(docs, target, share, min_words, seed, features)
    return ranked_df.select(
        "doc.doc_id", "n_words", "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`importance_resample`, with all their columns."""
    ranked_df = _sample_top_k(docs, target, share, min_words, seed, features)
    return only(docs, ranked_df.filter(F.col("rank").isNotNull()))


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point target-to-corpus log ratio, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()])


def _sample_top_k(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int,
    seed: int,
    features: HashedNgramFeatures,
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    scored_df = outcome_of(
        docs.sparkSession, partial(_score_documents, docs, target, seed, features)
    )
    candidates_df = (
        scored_df.filter(F.col("n_words") >= min_words)
        .select("doc", "score")
        .distinct()
    )
    ranked_df = with_rank(candidates_df, [F.desc("score"), "doc"])
    sample_size = math.floor(Fraction(str(share)) * ranked_df.count())
    return scored_df.join(
        ranked_df.filter(F.col("rank") <= sample_size).drop("score"), "doc", "left"
    )


def _score_documents(
    docs: DataFrame, target: DataFrame, seed: int, features: HashedNgramFeatures
) -> DataFrame:
    schema = "n_words long, buckets binary"
    zero_counts = np.zeros(features.n_buckets, np.int64)
    corpus_df = materialize(
        select_keyed_texts(docs).mapInArrow(features.hashed, f"{DOC_FIELD}, {schema}")
    )
    target_df = target.select(sanitize_text().alias("text")).mapInArrow(
        features.hashed, schema
    )
    counts = (
        sum_arrays(df.select("buckets"), features.counts, zero_counts)
        for df in (corpus_df, target_df)
    )
    weighted_df = corpus_df.mapInArrow(
        partial(features.weights, gains=bucket_log_ratios(*counts)),
        f"{DOC_FIELD}, n_words long, n_features long, weight long",
    )
    return weighted_df.withColumn(
        "score", F.col("weight") + _gumbel_noise(F.col("doc.doc_id"), seed)
    )


def _gumbel_noise(key: Column, seed: int) -> Column:
    hash_prefix = F.substring(
        F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key), 256), 1, 8
    )
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))
