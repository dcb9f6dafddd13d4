"""A maximum-entropy model of the next symbol, with hashed features and a class-factored softmax.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies
for Training Large Scale Neural Network Language Models" (2011).

A symbol's hexadecimal digits encode its class, its subclass and so on. Each digit is predicted by a
16-way softmax conditioned on the preceding digits. Each context feature is hashed, together with
those digits, to one row of 16 weights, so a token touches a dozen rows regardless of vocabulary
size. Weights are relative to the symbols' prior frequencies: zero weights give the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from halfstar.llm.words import GOLDEN_RATIO_64, mix64

DIGIT_BITS = 4
BRANCHING_FACTOR = 1 << DIGIT_BITS

# The features are a bigram, the n-gram of the last three symbols' classes, a bigram that skips one
# symbol, and a trigram.
N_FEATURES = 4

# The learning rate of a row updated by ``n`` tokens is RATE / (PRIOR_VISITS + n).
RATE, PRIOR_VISITS = 8.0, 16.0

_BATCH_BITS = 12
_SCAN_BLOCK_SIZE = 32
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_MAX_LOGIT = 20.0


@dataclass(frozen=True)
class MaxEnt:
    """Prior symbol probabilities (``shares``) and the ``weights`` that adjust them for context.

    ``visits`` counts the training tokens that have updated each weight row. Each digit and feature
    has its own rows.
    """

    shares: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, hash_bits: int) -> "MaxEnt":
        n_rows = _digits(len(priors)) * N_FEATURES << hash_bits
        return cls(
            priors,
            np.zeros((n_rows, BRANCHING_FACTOR), np.float32),
            np.zeros(n_rows, np.float32),
        )

    def copy(self) -> "MaxEnt":
        """Return a copy with each weight row aligned to exactly one CPU cache line."""
        buffer = np.empty(self.weights.size + BRANCHING_FACTOR, np.float32)
        weights = buffer[-buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR :][
            : self.weights.size
        ]
        weights[:] = self.weights.ravel()
        return MaxEnt(
            self.shares, weights.reshape(-1, BRANCHING_FACTOR), self.visits.copy()
        )

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in texts of the given ``lengths``."""
        log_probs = np.zeros(len(symbols))
        for span, _, probs, targets in self._predictions(symbols, lengths):
            log_probs[span] += np.log(probs.take(targets))
        return log_probs

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Run one pass of stochastic gradient descent on the log loss, in place.

        Updates are sparse: each batch's gradients are summed by row, and only those rows change.
        """
        for _, rows, gradients, targets in self._predictions(symbols, lengths):
            gradients.ravel()[targets] -= 1
            token_indices = np.arange(len(targets), dtype=np.uint32)
            keys = np.sort(
                (rows.astype(np.uint32) << _BATCH_BITS | token_indices).ravel()
            )
            sorted_rows = keys >> _BATCH_BITS
            segment_ends = np.flatnonzero(
                np.append(sorted_rows[1:] != sorted_rows[:-1], True)
            )
            unique_rows = sorted_rows.take(segment_ends).astype(np.intp)
            visits = self.visits.take(unique_rows) + np.diff(
                segment_ends, prepend=-1
            ).astype(np.float32)
            updates = _segment_sums(
                gradients, keys & (1 << _BATCH_BITS) - 1, segment_ends
            )
            updates *= (-RATE / (PRIOR_VISITS + visits))[:, None]
            updates += self.weights.take(unique_rows, axis=0)
            _view_rows_as_scalars(self.weights).put(
                unique_rows, _view_rows_as_scalars(updates)
            )
            self.visits[unique_rows] = visits

    def change_since(self, start: "MaxEnt") -> np.ndarray:
        """Return the update since ``start`` in a form that can be summed across model copies.

        Each row holds its weight delta scaled by ``PRIOR_VISITS + visits``, then its visit delta.
        """
        scaled_deltas = (self.weights - start.weights) * (PRIOR_VISITS + self.visits)[
            :, None
        ]
        return np.column_stack([scaled_deltas, self.visits - start.visits])

    def changed_by(self, updates: np.ndarray) -> "MaxEnt":
        """Apply the summed updates from model copies trained on different tokens.

        Deltas are effectively averaged for rows that every copy updated often, and summed for rare
        rows, which approximates a single pass over all the tokens.
        """
        visits = self.visits + updates[:, -1]
        deltas = updates[:, :-1] / (PRIOR_VISITS + visits)[:, None]
        return MaxEnt(self.shares, self.weights + deltas, visits)

    def _predictions(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token slice, weight rows, softmax and flat target indices per digit and batch.

        Digits share no weights, so processing one at a time keeps its rows in the CPU cache.
        """
        n_digits = _digits(len(self.shares))
        batch_size = 1 << _BATCH_BITS
        n_buckets = len(self.weights) // (n_digits * N_FEATURES)
        ones = np.ones(BRANCHING_FACTOR, np.float32)
        offsets = np.arange(0, len(self.weights), n_buckets).reshape(
            n_digits, N_FEATURES, 1
        )
        context = np.array(
            [history(symbols, lengths, lag, len(self.shares)) for lag in (1, 2, 3)]
        )
        spans = [
            slice(start, start + batch_size)
            for start in range(0, len(symbols), batch_size)
        ]
        features = [
            _hash_context_features(context[:, span].astype(np.uint64), n_digits)
            for span in spans
        ]
        for digit in range(n_digits):
            priors = self._priors(digit)
            for span, hashes in zip(spans, features):
                prefix = symbols[span].astype(np.uint32) >> DIGIT_BITS * (
                    n_digits - 1 - digit
                )
                node = prefix >> DIGIT_BITS
                rows = offsets[digit] + (
                    (hashes ^ node) * _HASH_MULTIPLIER >> 33 - n_buckets.bit_length()
                )
                logits = self.weights.take(rows[0], axis=0)
                for feature_rows in rows[1:]:
                    logits += self.weights.take(feature_rows, axis=0)
                probs = np.exp(
                    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
                )
                probs *= priors.take(node, axis=0)
                probs /= (probs @ ones)[:, None]
                yield span, rows, probs, np.arange(len(node)) * BRANCHING_FACTOR + (
                    prefix & BRANCHING_FACTOR - 1
                )

    def _priors(self, digit: int) -> np.ndarray:
        """Return a digit's prior distribution for each value of the preceding digits."""
        marginals = self.shares.reshape(
            BRANCHING_FACTOR**digit, BRANCHING_FACTOR, -1
        ).sum(axis=2)
        return (marginals / marginals.sum(axis=1, keepdims=True)).astype(np.float32)


def history(
    symbols: np.ndarray, lengths: np.ndarray, lag: int, start: int
) -> np.ndarray:
    """Return the symbols lagged by ``lag`` positions within each text, padded with ``start``."""
    lagged = np.roll(symbols, lag)
    text_offsets = lengths.cumsum() - lengths
    for position in range(lag):
        lagged[text_offsets[lengths > position] + position] = start
    return lagged


def order_by_context_similarity(context_counts: np.ndarray) -> np.ndarray:
    """Return a row order in which each aligned group of 16, 256 and so on has similar contexts.

    ``context_counts`` counts, for each row, the frequent words seen just before it. Rows are
    recursively bisected along the first principal component of their context distributions.
    """
    prior = (context_counts.sum(axis=0) + 1) / (
        context_counts.sum() + context_counts.shape[1]
    )
    totals = context_counts.sum(axis=1, keepdims=True) + 1
    embeddings = np.sqrt((context_counts + prior) / totals)
    row_weights = totals**0.25

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= BRANCHING_FACTOR:
            return rows
        centred = embeddings[rows] - embeddings[rows].mean(axis=0)
        principal_axis = np.linalg.svd(
            centred * row_weights[rows], full_matrices=False
        )[2][0]
        halves = np.split(rows[np.argsort(centred @ principal_axis, kind="stable")], 2)
        return np.concatenate([bisect_rows(half) for half in halves])

    return bisect_rows(np.arange(len(context_counts)))


def _hash_context_features(context: np.ndarray, n_digits: int) -> np.ndarray:
    """Return a hash per feature and token, given the three preceding symbols, most recent first."""
    classes = context >> DIGIT_BITS * (n_digits - 1)
    width = DIGIT_BITS * n_digits + 1
    class_gram = (classes[2] << width | classes[1]) << width | classes[0]
    bigram = context[0]
    skip_gram = context[1]
    trigram = context[1] << width | context[0]
    return mix64(
        np.array([bigram, class_gram, skip_gram, trigram]) + GOLDEN_RATIO_64
    ).astype(np.uint32)


def _segment_sums(
    values: np.ndarray, indices: np.ndarray, segment_ends: np.ndarray
) -> np.ndarray:
    """Sum ``values[indices]`` over the segments ending at ``segment_ends`` (inclusive).

    Uses a prefix sum vectorised across blocks, which is far faster in NumPy than summing many
    short segments.
    """
    blocks = np.resize(
        indices, (-(-len(indices) // _SCAN_BLOCK_SIZE), _SCAN_BLOCK_SIZE)
    )
    prefix_sums = values.take(blocks.T, axis=0)
    for previous, current in pairwise(prefix_sums):
        current += previous
    prefix_sums[:, 1:] += prefix_sums[-1, :-1].cumsum(axis=0)
    block_ids = segment_ends // _SCAN_BLOCK_SIZE
    flat_indices = (segment_ends - block_ids * _SCAN_BLOCK_SIZE) * len(
        blocks
    ) + block_ids
    totals = prefix_sums.reshape(-1, values.shape[1]).take(flat_indices, axis=0)
    totals[1:] -= totals[:-1]
    return totals


def _view_rows_as_scalars(rows: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single item, which NumPy assigns several times faster."""
    return rows.view(f"V{rows.strides[0]}")[:, 0]


def _digits(n_symbols: int) -> int:
    return n_symbols.bit_length() // DIGIT_BITS
