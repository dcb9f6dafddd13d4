"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020). If no shingle repeats within a text, the
similarity equals the ordinary Jaccard index.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import group_ids_and_positions
from halfstar.llm.words import GOLDEN_RATIO_64, Words, ngram_hashes, mix64

_HASH_BITS = 48
_MAX_ARRIVALS_PER_STEP = 64


class Shingles:
    """The distinct shingles of a batch of texts, weighted by ``counts`` and sorted by ``rows``.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words,
    including an empty one, yields a single shingle.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.utf8_lower(texts))
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[np.arange(len(words)) + width * words.rows()] = words.hashes()
        self.totals = np.maximum(words.counts - width + 1, 1)
        rows, positions = group_ids_and_positions(self.totals)
        hashes = ngram_hashes(padded, width)[
            words.first[rows] + width * rows + positions
        ]
        keys = rows.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
        self.keys, self.counts = np.unique(keys, return_counts=True)
        self.rows = (self.keys >> _HASH_BITS).astype(np.int64)
        self.hashes = self.keys & (1 << _HASH_BITS) - 1

    def probabilities(self) -> np.ndarray:
        return self.counts / self.totals[self.rows]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_registers`` registers for each text.

    Two texts agree in a register with probability equal to their similarity. Every shingle seeds a
    Poisson process whose rate is its weight. Each arrival goes to a random register, which keeps
    the earliest shingle. A shingle is dropped once its arrival time exceeds those in all registers
    of its text, so most shingles of a long text are sampled only once.
    """
    registers = np.full(
        (len(shingles.totals), n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    rows = shingles.rows
    hashes = shingles.hashes
    rates = shingles.probabilities()
    last_times, n_drawn = np.zeros(len(rows)), 0
    while len(rows):
        n = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_STEP)
        bits = mix64(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(n_drawn + 1, n_drawn + n + 1, dtype=np.uint64)[:, None]
        )
        interarrival_times = -np.log(((bits >> 32) + 0.5) / 2**32) / rates
        times = last_times + np.cumsum(interarrival_times, axis=0)
        register_indices = rows * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).astype(np.int64)
        # Positive floats sort like their bit patterns, so pack time and shingle into one uint64.
        arrivals = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        arrivals |= hashes & 0xFFFFFFFF
        np.minimum.at(registers.ravel(), register_indices.ravel(), arrivals.ravel())

        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[rows])
        rows = rows[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1, active]
        n_drawn = n_drawn + n
    return registers & 0xFFFFFFFF


def similarity(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the exact row-wise probability Jaccard similarity of ``left`` and ``right``.

    This is the sum, over common shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With
    shingles sorted by ``x / y``, the inner sum reduces to a cumulative sum on each side.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, True, return_indices=True
    )
    rows = left.rows[left_indices]
    x = left.counts[left_indices]
    y = right.counts[right_indices]
    order = np.lexsort([y / x, rows])
    x = x[order]
    y = y[order]
    n_pairs = len(left.totals)

    def cumsum_by_row(values: np.ndarray) -> np.ndarray:
        totals = np.cumsum(values)
        return totals - (totals - values)[np.searchsorted(rows, rows)]

    left_only = left.totals - np.bincount(rows, x, n_pairs)
    inner_sums = (left_only[rows] + cumsum_by_row(x)) / x + (
        right.totals[rows] - cumsum_by_row(y)
    ) / y
    return np.bincount(rows, 1 / inner_sums, n_pairs).astype(float)
