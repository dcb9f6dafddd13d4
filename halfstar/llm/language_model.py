"""Score texts by their probability under a maximum-entropy language model of the corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Each
of the most frequent words has its own **symbol** in :mod:`halfstar.llm.maxent`; the others share
symbols by suffix. The model predicts a token's symbol from its history, and the word within the
symbol from its count.

Texts are read once and dictionary-encoded into blocks. The vocabulary grows with the corpus, so it
stays a DataFrame that rare tokens are joined against. Tasks receive only the counts of the common
words, which would be the hot keys of that join, and weights whose size :class:`ModelShape` fixes.
Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.batches import slice_batches
from halfstar.llm.corpus import sanitize_text
from halfstar.llm.folding import Batches, from_bytes, sum_arrays, to_bytes
from halfstar.llm.maxent import (
    BRANCHING_FACTOR,
    MaxEnt,
    order_by_context_similarity,
    history,
)
from halfstar.llm.words import Words, hash_ranges
from halfstar.sources.bundles import Bundle
from halfstar.sources.scratch import materialize

SMOOTHING = 0.1
BLOCK_BYTES = 8 << 20
ENDING_BYTES = 3

# Each partition's blocks are assigned to one training step. Weights are merged after every step.
TRAINING_STEPS = 3

# A word is common if its frequency exceeds 1 / COMMON_ONE_IN, which also caps the number of them.
COMMON_ONE_IN = 1 << 22

_CONTEXT_WORDS = 64
_ROWS_AT_ONCE = 1 << 16

# The last four columns are serialized arrays. ``tokens`` holds indices into ``words``, whose first
# entry is the end-of-text token. ``counts`` covers training tokens only.
_BLOCK = (
    "step int, docs array<struct<doc_id: long, training: boolean, n_tokens: long>>, "
    "words binary, endings binary, counts binary, tokens binary"
)
_SCORES = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, "
    "rare array<long>"
)


@dataclass(frozen=True)
class ModelShape:
    """Model size: ``16 ** digits`` symbols, ``2 ** hash_bits`` weight rows per digit and feature.

    The weights take ``digits * 272 * 2 ** hash_bits`` bytes: 13 MB by default, 71 MB at most.
    """

    digits: int = 3
    hash_bits: int = 14

    def __post_init__(self):
        if not (2 <= self.digits <= 4 and 1 <= self.hash_bits <= 16):
            raise ValueError("digits must be from 2 to 4, and hash_bits from 1 to 16")


def tokenise(docs: DataFrame, training: Column | bool = True) -> DataFrame:
    """Tokenise ``docs`` and materialize the result as blocks for fitting and scoring.

    A model trains on the rows for which ``training`` is true, including duplicates. A null, empty
    or blank text yields only the end-of-text token.
    """
    is_training = F.lit(training).eqNullSafe(True).alias("training")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), is_training, sanitize_text().alias("text")
    )
    return materialize(texts_df.mapInArrow(_encode_blocks, _BLOCK))


def fit_language_model(
    blocks_df: DataFrame, shape: ModelShape = ModelShape()
) -> "LanguageModel":
    """Count the training tokens from :func:`tokenise`, then train on them for one epoch.

    In each step, tasks run gradient descent on their own tokens from the same initial weights, and
    their updates are summed by tree aggregation. The weights therefore depend slightly on how the
    documents are partitioned; the counts do not. When assigning symbols, ties in word frequency
    are broken by the lower hash.
    """
    vocabulary = materialize(
        blocks_df.select("words", "endings", "counts")
        .mapInArrow(_count_words, "word long, ending short, n long")
        .repartition("word")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n"))
    )
    n_tokens, n_words = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), row_count()
    ).first()
    training_df = blocks_df.select("step", "docs", "words", "endings", "tokens")
    common_words = _get_frequent_words(vocabulary, n_tokens)
    alphabet = Alphabet.of(
        vocabulary, common_words, BRANCHING_FACTOR**shape.digits
    ).in_classes(training_df)

    maxent = MaxEnt.untrained(alphabet.masses / alphabet.masses.sum(), shape.hash_bits)
    for step in range(TRAINING_STEPS):
        compute_updates = partial(
            _compute_weight_updates, alphabet=alphabet, start=maxent
        )
        step_df = training_df.filter(F.col("step") == step)
        maxent = maxent.changed_by(
            sum_arrays(step_df, compute_updates, maxent.change_since(maxent))
        )
    return LanguageModel(vocabulary, Scorer(n_tokens, n_words, alphabet, maxent))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``(word, ending, n)`` training vocabulary and a bounded-size scorer."""

    vocabulary: DataFrame
    scorer: "Scorer"

    def score(self, blocks_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, training, n_tokens, n_known, base_score, score, perplexity)`` per text.

        ``score`` is the base-10 log probability of the whole text. ``base_score`` is its unigram
        equivalent, with additive smoothing of 0.1. ``n_known`` counts the tokens seen in training.
        Unknown words that share a symbol are treated as one word. Scores depend only on the text,
        so identical texts score the same. A model trained on no tokens gives 0 for every
        ``n_known`` and ``base_score``.
        """
        common_words = _get_frequent_words(
            self.vocabulary, self.scorer.n_tokens
        ).select(["word", "n"])
        scored_df = blocks_df.drop("counts").mapInArrow(
            partial(self.scorer.scores, common_words), _SCORES
        )
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )

        # Rare tokens were scored as unknown. Their counts scale both probabilities by the same
        # factor, so one correction applies to both scores.
        gain = F.sum(F.log10(1 + F.col("n") / SMOOTHING))
        rare_df = scored_df.select("row", F.explode("rare").alias("word")).join(
            self.vocabulary, "word"
        )
        corrections_df = rare_df.groupBy("row").agg(
            row_count().alias("n_rare"), gain.alias("gain")
        )
        return (
            scored_df.join(corrections_df, "row", "left")
            .fillna(0, ["n_rare", "gain"])
            .selectExpr(
                "doc_id",
                "training",
                "n_tokens",
                "n_known + n_rare AS n_known",
                "base_score + gain AS base_score",
                "score + gain AS score",
            )
            .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
        )

    def save(self, path: str) -> None:
        spark = self.vocabulary.sparkSession
        scorer = self.scorer
        arrays = vars(scorer.alphabet) | vars(scorer.maxent)
        serialized = pa.table(
            {name: [to_bytes(array)] for name, array in arrays.items()}
        )
        tables = {
            "vocabulary": self.vocabulary,
            "arrays": spark.createDataFrame(serialized),
        }
        Bundle({"n_tokens": scorer.n_tokens, "n_words": scorer.n_words}, tables).save(
            spark, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        bundle = Bundle.load(spark, path)
        arrays = bundle.tables["arrays"].first()
        alphabet, maxent = (
            component_cls(
                *(from_bytes(arrays[name]) for name in component_cls.__match_args__)
            )
            for component_cls in (Alphabet, MaxEnt)
        )
        scorer = Scorer(**bundle.parameters, alphabet=alphabet, maxent=maxent)
        return cls(bundle.tables["vocabulary"], scorer)


class TokenBlock:
    """One row of :func:`tokenise` output, deserialized into arrays."""

    def __init__(self, rows: pa.RecordBatch, row_index: int):
        self.docs = pa.RecordBatch.from_struct_array(rows["docs"][row_index].values)
        self.words, self.endings, self.tokens = (
            from_bytes(rows[name][row_index].as_buffer())
            for name in ("words", "endings", "tokens")
        )
        self.lengths = self.docs["n_tokens"].to_numpy()


@dataclass(frozen=True)
class Alphabet:
    """A mapping from words to symbols.

    ``symbols`` lists the symbols of the ``frequent`` words, followed by those of the suffix
    buckets. ``masses`` holds the total smoothed count of each symbol's words, including one
    unknown word per suffix bucket.
    """

    frequent: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: DataFrame, common_words: pa.Table, n_symbols: int
    ) -> "Alphabet":
        """Build an alphabet with up to half its symbols for frequent words, by descending count."""
        top_words = common_words[: n_symbols // 2]
        frequent, suffixes, counts = (column.to_numpy() for column in top_words.columns)
        bucket_totals = np.zeros((n_symbols - len(top_words), 2), np.int64)
        by_bucket = vocabulary.groupBy(F.pmod("ending", F.lit(len(bucket_totals))))
        for bucket, *totals in by_bucket.agg(F.sum("n"), row_count()).collect():
            bucket_totals[bucket] = totals
        frequent_totals = np.column_stack([counts, np.ones_like(counts)])
        np.subtract.at(
            bucket_totals, suffixes.astype(int) % len(bucket_totals), frequent_totals
        )
        masses = np.vstack([frequent_totals, bucket_totals + [0, 1]]) @ [1, SMOOTHING]
        return cls(frequent, np.arange(n_symbols, dtype=np.int32), masses)

    def in_classes(self, blocks_df: DataFrame) -> "Alphabet":
        """Renumber the symbols so that those which follow the same frequent words share classes."""
        context_counts = sum_arrays(
            blocks_df, self._contexts, np.zeros((len(self.symbols), _CONTEXT_WORDS))
        )
        order = order_by_context_similarity(context_counts)
        return Alphabet(
            self.frequent, np.argsort(order).astype(np.int32), self.masses[order]
        )

    def symbols_of(self, block: TokenBlock) -> np.ndarray:
        """Return the symbol for each distinct word in a block."""
        ranks = (
            pc.index_in(block.words, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        buckets = block.endings.astype(int) % (len(self.symbols) - len(self.frequent))
        return self.symbols[np.where(ranks < 0, len(self.frequent) + buckets, ranks)]

    def training_symbols(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the symbols and lengths of each block's training texts."""
        for block in _iter_blocks(batches):
            is_training = block.docs["training"].to_numpy(zero_copy_only=False)
            tokens = block.tokens[is_training.repeat(block.lengths)]
            yield self.symbols_of(block)[tokens], block.lengths[is_training]

    def _contexts(self, batches: Batches) -> Iterator[np.ndarray]:
        for symbols, lengths in self.training_symbols(batches):
            for lag in (1, 2):
                lagged = history(symbols, lengths, lag, start=_CONTEXT_WORDS)
                positions = np.flatnonzero(lagged < _CONTEXT_WORDS)
                flat_indices = symbols.take(positions) * _CONTEXT_WORDS + lagged.take(
                    positions
                )
                yield np.bincount(
                    flat_indices, minlength=len(self.symbols) * _CONTEXT_WORDS
                )


@dataclass(frozen=True)
class Scorer:
    """Executor-side state of a model trained on ``n_tokens`` tokens (``n_words`` distinct)."""

    n_tokens: int
    n_words: int
    alphabet: Alphabet
    maxent: MaxEnt

    def scores(self, common_words: pa.Table, batches: Batches) -> Batches:
        """Score texts as if only ``common_words`` were known, listing other tokens in ``rare``."""
        return (self._of_block(block, common_words) for block in _iter_blocks(batches))

    def _of_block(self, block: TokenBlock, common_words: pa.Table) -> pa.RecordBatch:
        counts = (
            common_words["n"]
            .take(pc.index_in(block.words, common_words["word"]))
            .fill_null(0)
            .to_numpy()
        )
        symbols = self.alphabet.symbols_of(block)
        offsets = np.append(0, block.lengths.cumsum())
        unigram_probs = (counts + SMOOTHING) / (
            self.n_tokens + SMOOTHING * (self.n_words + 1)
        )
        log_probs = self.maxent.log_probabilities(symbols[block.tokens], block.lengths)
        log_probs += np.log((counts + SMOOTHING) / self.alphabet.masses[symbols])[
            block.tokens
        ]

        rare_positions = np.flatnonzero((counts == 0)[block.tokens])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        results = {
            "n_known": block.lengths - np.diff(rare_offsets),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], offsets[:-1]
            ),
            "score": np.add.reduceat(log_probs, offsets[:-1]) / np.log(10),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, block.words[block.tokens[rare_positions]]
            ),
        }
        return pa.record_batch(
            dict(zip(block.docs.column_names, block.docs.columns)) | results
        )


def _count_words(batches: Batches) -> Batches:
    """Pre-aggregate training word counts across the blocks of each batch before the shuffle."""
    for batch in batches:
        columns = (
            [from_bytes(cell.as_buffer()) for cell in column]
            for column in batch.columns
        )
        words, suffixes, counts = map(np.concatenate, columns)
        encoded = pa.array(words).dictionary_encode()
        indices = encoded.indices.to_numpy()
        word_suffixes = np.zeros(len(encoded.dictionary), np.int16)
        word_suffixes[indices], word_counts = suffixes, np.bincount(
            indices, counts
        ).astype(np.int64)
        totals = pa.table(
            {"word": encoded.dictionary, "ending": word_suffixes, "n": word_counts}
        )
        yield from totals.filter(word_counts > 0).to_batches(_ROWS_AT_ONCE)


def _get_frequent_words(vocabulary: DataFrame, n_tokens: int) -> pa.Table:
    common_words = vocabulary.filter(F.col("n") > n_tokens // COMMON_ONE_IN).toArrow()
    return common_words.sort_by([("n", "descending"), ("word", "ascending")])


def _iter_blocks(batches: Batches) -> Iterator[TokenBlock]:
    return (
        TokenBlock(batch, row_index)
        for batch in batches
        for row_index in range(len(batch))
    )


def _encode_blocks(batches: Batches) -> Batches:
    step = np.int32([TaskContext.get().partitionId() % TRAINING_STEPS])
    for batch in slice_batches(batches, budget=BLOCK_BYTES):
        yield pa.record_batch({"step": step} | _build_block_columns(batch))


def _build_block_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    words = Words(pc.ascii_lower(batch["text"]))
    encoded = words.strings().dictionary_encode()
    tokens = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], 0)
    n_tokens = words.counts + 1
    is_training = batch["training"].to_numpy(zero_copy_only=False).repeat(n_tokens)

    distinct_words = Words(encoded.dictionary)
    suffix_lengths = np.minimum(
        distinct_words.ends - distinct_words.starts, ENDING_BYTES
    )
    suffix_hashes = hash_ranges(
        distinct_words.data, distinct_words.ends - suffix_lengths, suffix_lengths
    )
    docs = batch.drop_columns("text").append_column("n_tokens", pa.array(n_tokens))
    arrays = {
        "words": np.insert(distinct_words.hashes().view(np.int64), 0, 0),
        "endings": np.insert(suffix_hashes.astype(np.int16), 0, 0),
        "counts": np.bincount(
            tokens[is_training], minlength=len(distinct_words) + 1
        ).astype(np.int32),
        "tokens": tokens,
    }
    serialized = {name: pa.array([to_bytes(array)]) for name, array in arrays.items()}
    return {
        "docs": pa.ListArray.from_arrays([0, len(docs)], docs.to_struct_array())
    } | serialized


def _compute_weight_updates(
    batches: Batches, alphabet: Alphabet, start: MaxEnt
) -> Iterator[np.ndarray]:
    maxent = None
    for symbols, lengths in alphabet.training_symbols(batches):
        maxent = maxent or start.copy()
        maxent.learn(symbols, lengths)
    if maxent:
        yield maxent.change_since(start)
