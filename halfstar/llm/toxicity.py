"""Score deobfuscated texts for toxicity.

Texts are normalized by :mod:`halfstar.llm.deobfuscation` for both training and scoring. The model
is a logistic regression on selected features (``cues``): words, prefixes and suffixes that are far
more frequent in toxic examples than in non-toxic ones. Weights are non-negative, so padding an
insult with benign text cannot mask it.

Non-toxic text matches some features by chance, so its score would keep growing with length. Long
texts are therefore split into overlapping passages. The score uses the maximum over the passages,
minus a length penalty for the maximum expected by chance from as many non-toxic passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import (
    group_ids_and_positions,
    build_list_array,
    map_rows_in_arrow,
    slice_batches,
)
from halfstar.llm.corpus import sanitize_text
from halfstar.llm.deobfuscation import CharacterModel, Deobfuscator, fit_character_model
from halfstar.llm.logistic import LogisticObjective, sigmoid
from halfstar.llm.words import ALPHANUMERIC, Words, hash_ranges, mix64
from halfstar.sources.scratch import materialize

_PREFIX_BYTES, _SUFFIX_BYTES = (3, 4, 5, 6), (5,)
_FEATURE_BITS = 48

PASSAGE_WORDS = 1024

# A feature's toxic to non-toxic log frequency ratio must exceed _MIN_LOG_RATIO. Some of the many
# candidates pass by chance, so the log-likelihood ratio must also reach _SIGNIFICANT, and the
# weight is shrunk until that statistic approaches _CONVINCING.
_MIN_LOG_RATIO = 1.0
_SIGNIFICANT = 5.0
_CONVINCING = 10.0
_PENALTY, _TOLERANCE = 0.2, 1e-3
_TAIL_SHARE = 0.05


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> "ToxicityModel":
    """Fit a model on ``labels``, a ``(doc_id, toxic)`` table with 1 for toxic and 0 for non-toxic.

    The character model is fitted on all of ``docs``. The classifier uses at most ``max_examples``
    labelled documents, up to half from each class, sampled by id hash. Only their counts of the
    selected features are collected. Training runs to convergence and fails if it stalls.

    Rows with a null label or id are ignored. Conflicting labels for an id or text resolve to toxic,
    and examples are deduplicated by text. If either class has no examples, no features are selected
    and every text is scored with the smoothed proportion of toxic labels.
    """
    characters = fit_character_model(docs)
    labels = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
    )
    n_toxic, n_non_toxic = _count_by_class(labels)
    sampled_labels_df = _sample_by_hash(
        labels.filter("toxic"), n_toxic, max_examples // 2
    ).union(_sample_by_hash(labels.filter("NOT toxic"), n_non_toxic, max_examples // 2))
    examples_df = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .mapInArrow(
            partial(_deobfuscate_batches, characters=characters),
            "text string, toxic boolean",
        )
    )
    prior = _log_odds(n_toxic, n_non_toxic)
    class_counts = _count_by_class(examples_df)
    if 0 in class_counts:
        return ToxicityModel(characters, np.zeros(0, np.int64), np.zeros(0), prior, 0.0)

    cues, scales = _select_features(examples_df, *class_counts)
    schema = "key long, toxic boolean, cues array<int>, strengths array<float>"
    training_data = examples_df.withColumn("key", F.xxhash64("text"))
    training_data = (
        training_data.mapInArrow(partial(_vectorize_examples, cues=cues), schema)
        .toArrow()
        .sort_by("key")
    )
    weights, bias, margins = _fit_logistic_regression(training_data, scales)
    tail_scale = _estimate_tail_scale(margins[~training_data["toxic"].to_numpy()])
    return ToxicityModel(
        characters, cues, weights, bias + prior - _log_odds(*class_counts), tail_scale
    )


def score_toxicity(docs: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text as a whole is toxic.

    The score depends only on the text. Text with no matching features, including null or empty
    text, gets the minimum score. Very long texts are scored by their most toxic passage, so length
    alone does not make them toxic.
    """
    return docs.withColumn(
        "score",
        map_rows_in_arrow(model.scores, "score double", sanitize_text())["score"],
    )


def deobfuscate_texts(docs: DataFrame, characters: CharacterModel) -> DataFrame:
    """Add ``restored_text``, the lowercased and deobfuscated text used for scoring."""
    deobfuscated = map_rows_in_arrow(
        partial(_deobfuscate_batches, characters=characters),
        "text string",
        sanitize_text(),
    )
    return docs.withColumn("restored_text", deobfuscated["text"])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight for each sorted feature hash in ``cues``.

    ``chance`` scales the length penalty: the maximum score over ``n`` non-toxic passages grows
    like ``chance * log(n)``.
    """

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    chance: float

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deobfuscate_batches(batches, self.characters):
            raw_scores = self._evidence(Words(batch["text"], ALPHANUMERIC))
            yield pa.record_batch({"score": sigmoid(self.bias + raw_scores)})

    def _evidence(self, words: Words) -> np.ndarray:
        """Return each text's maximum passage score minus the length penalty, clipped at zero.

        Passages are sliding windows with 50% overlap, so each word falls in one or two of them.
        """
        stride, (word_indices, feature_indices) = PASSAGE_WORDS // 2, _match_features(
            words, self.cues
        )
        n_passages = np.maximum((words.counts - 1) // stride, 1)
        passage_offsets = n_passages.cumsum() - n_passages
        rows = words.rows()[word_indices]
        passages = (word_indices - words.first[rows]) // stride - [[0], [1]]
        in_bounds = (passages >= 0) & (passages < n_passages[rows])
        passages, feature_indices, sqrt_tf = _sqrt_term_frequencies(
            ((passage_offsets[rows] + passages) << 32 | feature_indices)[in_bounds]
        )
        passage_scores = np.bincount(
            passages, sqrt_tf * self.weights[feature_indices], n_passages.sum()
        )
        max_scores = np.maximum.reduceat(passage_scores, passage_offsets)
        return np.maximum(max_scores - self.chance * np.log(n_passages), 0)


def _deobfuscate_batches(
    batches: Iterator[pa.RecordBatch], characters: CharacterModel
) -> Iterator[pa.RecordBatch]:
    deobfuscator = None
    for batch in slice_batches(batches):
        deobfuscator = deobfuscator or Deobfuscator(characters)
        texts = pa.array(deobfuscator.restore(batch["text"].to_pylist()), pa.string())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _hash_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature hash of every word, prefix and suffix."""
    lengths = words.ends - words.starts
    word_indices = [np.arange(len(words))]
    hashes = [words.hashes()]
    affixes = [(words.starts, n) for n in _PREFIX_BYTES]
    affixes += [(words.ends - n, n) for n in _SUFFIX_BYTES]
    for salt, (starts, n) in enumerate(affixes, 1):
        long_enough = np.flatnonzero(lengths >= n)
        affix_hashes = hash_ranges(
            words.data, starts[long_enough], np.full(len(long_enough), n)
        )
        word_indices.append(long_enough)
        hashes.append(mix64(affix_hashes + salt))
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> 64 - _FEATURE_BITS
    ).view(np.int64)


def _match_features(words: Words, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature index of each occurrence of a feature in ``cues``."""
    word_indices, features = _hash_word_features(words)
    prefilter = np.zeros(1 << 20, bool)
    prefilter[cues >> _FEATURE_BITS - 20] = True
    matches = np.flatnonzero(prefilter[features >> _FEATURE_BITS - 20])
    matches = matches[np.isin(features[matches], cues)]
    return word_indices[matches], np.searchsorted(cues, features[matches])


def _sqrt_term_frequencies(
    packed_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(passage, feature, sqrt(count))`` for each distinct ``passage << 32 | feature``."""
    pairs = np.unique_counts(packed_keys)
    return pairs.values >> 32, pairs.values & 0xFFFFFFFF, np.sqrt(pairs.counts)


def _select_features(
    examples_df: DataFrame, n_toxic: int, n_non_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of statistically significant features and their weight scales."""
    toxic_rate = n_toxic / (n_toxic + n_non_toxic)
    toxic, total = F.col("toxic"), F.col("total")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * expected_rate))
        ).otherwise(0)

    log_ratio = F.log(
        (toxic / toxic_rate + 1) / ((total - toxic) / (1 - toxic_rate) + 1)
    )
    log_likelihood_ratio = llr_term(toxic, toxic_rate) + llr_term(
        total - toxic, 1 - toxic_rate
    )
    selected = (
        examples_df.mapInArrow(
            _count_document_frequencies, "feature long, toxic long, total long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter((toxic > 1) & (log_ratio > min(_MIN_LOG_RATIO, -log(toxic_rate))))
        .filter(log_likelihood_ratio >= _SIGNIFICANT)
        .select(
            "feature",
            (log_ratio / (1 + F.exp(_CONVINCING - log_likelihood_ratio))).alias(
                "scale"
            ),
        )
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["scale"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and total document frequency per batch slice."""
    for batch in slice_batches(batches):
        word_indices, features = _hash_word_features(
            words := Words(batch["text"], ALPHANUMERIC)
        )
        pairs = np.unique_counts(
            words.rows()[word_indices] << _FEATURE_BITS | features
        ).values
        unique_features = np.unique_all(pairs & (1 << _FEATURE_BITS) - 1)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> _FEATURE_BITS]
        toxic_counts = np.bincount(
            unique_features.inverse_indices[is_toxic],
            minlength=len(unique_features.values),
        )
        yield pa.record_batch(
            {
                "feature": unique_features.values,
                "toxic": toxic_counts,
                "total": unique_features.counts,
            }
        )


def _vectorize_examples(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_indices, feature_indices = _match_features(
            words := Words(batch["text"], ALPHANUMERIC), cues
        )
        rows, feature_indices, sqrt_tf = _sqrt_term_frequencies(
            words.rows()[word_indices] << 32 | feature_indices
        )
        yield (
            batch.select(["key", "toxic"])
            .append_column(
                "cues",
                build_list_array(feature_indices.astype(np.int32), rows, len(batch)),
            )
            .append_column(
                "strengths",
                build_list_array(sqrt_tf.astype(np.float32), rows, len(batch)),
            )
        )


def _fit_logistic_regression(
    examples: pa.Table, scales: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the fitted feature weights, the bias, and each example's predicted log odds."""
    feature_lists = examples["cues"].combine_chunks()
    rows = group_ids_and_positions(feature_lists.value_lengths().to_numpy())[0]
    feature_indices = feature_lists.flatten().to_numpy()
    values = (
        examples["strengths"].combine_chunks().flatten().to_numpy()
        * scales[feature_indices]
    )
    objective = LogisticObjective(
        rows,
        feature_indices,
        values,
        examples["toxic"].to_numpy(),
        len(scales),
        _PENALTY,
    )
    solution = objective.solve(_TOLERANCE)
    return solution[:-1] * scales, float(solution[-1]), objective.margins(solution)


def _estimate_tail_scale(margins: np.ndarray) -> float:
    """Estimate the scale of an exponential tail as the mean excess over an upper quantile."""
    excess = margins - np.quantile(margins, 1 - _TAIL_SHARE)
    return float(np.maximum(excess, 0).mean() / _TAIL_SHARE)


def _sample_by_hash(labels: DataFrame, n: int, k: int) -> DataFrame:
    """Sample ``k`` of the ``n`` labels by lowest id hash, dropping high hashes before the sort."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    return (
        labels.filter(normalized_hash * n < 2 * k + 100)
        .orderBy(normalized_hash, "doc_id")
        .limit(k)
    )


def _count_by_class(rows: DataFrame) -> tuple[int, int]:
    n_toxic, n_total = rows.agg(F.count_if("toxic"), row_count()).first()
    return n_toxic, n_total - n_toxic


def _log_odds(n_toxic: int, n_non_toxic: int) -> float:
    return log((n_toxic + 1) / (n_non_toxic + 1))
