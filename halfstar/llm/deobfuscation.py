"""Normalize leetspeak, spaced-out letters and repeated letters with noisy-channel decoding.

Each character of a candidate token can be kept, replaced by a letter it resembles, or deleted.
These options form a lattice whose arcs are weighted by edit cost. The Viterbi algorithm finds the
path that minimizes edit cost plus the cost under a character language model fit on the full corpus.
"""

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import slice_batches, split_by_size
from halfstar.llm.corpus import sanitize_text

# Symbol IDs: 0 is a word boundary, 1 to 26 are a to z, and all other letters share 13 buckets.
N_SYMBOLS, ORDER = 40, 4

# Candidate letters for each homoglyph, and the separator characters used to split up words.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-._"

# Lattice arc costs, as negative log probabilities.
COST_OF_SYMBOL, COST_OF_WORD_BREAK = 5.0, 2.5
COST_OF_LOOKALIKE, COST_OF_SPACING = 1.0, 0.2
COST_OF_DOUBLING, COST_OF_STRETCHING = 6.0, 0.2

_KEEP, _DROP, _FIRST_LOOKALIKE = range(3)
_N_ARCS = _FIRST_LOOKALIKE + max(map(len, HOMOGLYPHS.values()))
_CHARACTERS_PER_BATCH = 1 << 17
_MAX_REMEMBERED, _LONGEST_REMEMBERED = 200_000, 64

# Matches three or more spaced-out characters, or a token with a repeat, homoglyph or inner
# separator. Symbol-only sequences also match, to avoid rescanning them from every position.
_OBFUSCATION_PATTERN = re.compile(
    r"(?<!\S)((?:\S ){2,}[\w@$](?!\S*[\w@$])|(?:[^\w\s@$] ){2,}+"
    r"|(?=\S*?(?:(\w)(?:\2|[-.*!|+(]++\w)|[0-9@$_])|[!|]\w)\S*[\w@$])"
)

# A repeated character decodes to at most three copies, so longer runs can be safely truncated.
_LONG_RUN = re.compile(r"(.)\1{3,}+")
_LETTER = re.compile(r"[^\W\d_]")
_SYMBOLS = np.array(
    [chr(code).isalpha() * (27 + code % 13) for code in range(1 << 16)], np.uint8
)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)


def fit_character_model(docs: DataFrame) -> "CharacterModel":
    """Count character n-grams in the corpus, collecting at most ``N_SYMBOLS ** ORDER`` rows."""
    ngram_counts = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(_count_ngrams, "ngram long, n long")
        .groupBy("ngram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return CharacterModel(
        ngram_counts["ngram"].to_numpy(), ngram_counts["n"].to_numpy()
    )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts within words, including the end-of-word symbol."""

    ngrams: np.ndarray
    counts: np.ndarray

    def costs(self) -> np.ndarray:
        """Return the Witten-Bell smoothed negative log probability of each n-gram's last symbol."""
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for order in range(1, ORDER + 1):
            counts = np.bincount(
                self.ngrams % N_SYMBOLS**order, self.counts, N_SYMBOLS**order
            )
            counts = counts.reshape([N_SYMBOLS] * order)
            n_types = np.count_nonzero(counts, axis=-1, keepdims=True) + 1
            probs = (counts + n_types * probs) / (
                counts.sum(-1, keepdims=True) + n_types
            )
        return -np.log(probs.ravel()).astype(np.float32)


class Deobfuscator:
    """Deobfuscates texts within a single task, caching decoded tokens."""

    def __init__(self, model: CharacterModel):
        self._costs = model.costs()
        self._known: dict[str, str] = {}

    def restore(self, texts: list[str]) -> list[str]:
        """Lowercase and deobfuscate the texts. Tokens without letters are left unchanged."""
        if len(self._known) > _MAX_REMEMBERED:
            self._known.clear()
        split_texts = [_OBFUSCATION_PATTERN.split(text.lower()) for text in texts]
        tokens = {token for parts in split_texts for token in parts[1::3]}
        uncached = [token for token in tokens if token not in self._known]
        decoded = dict(zip(uncached, self._decode(uncached), strict=True))
        for parts in split_texts:
            del parts[2::3]
            parts[1::2] = [
                self._known.get(token) or decoded[token] for token in parts[1::2]
            ]
        self._known.update(
            (t, word) for t, word in decoded.items() if len(t) <= _LONGEST_REMEMBERED
        )
        return ["".join(parts) for parts in split_texts]

    def _decode(self, tokens: list[str]) -> list[str]:
        words = [
            _LONG_RUN.sub(r"\1\1\1", token) for token in tokens if _LETTER.search(token)
        ]
        spans = split_by_size(
            np.array(list(map(len, words)), np.int64), _CHARACTERS_PER_BATCH
        )
        decoded = (
            path for span in spans for path in viterbi_decode(words[span], self._costs)
        )
        return [
            (next(decoded) if _LETTER.search(token) else "") or token
            for token in tokens
        ]


def build_lattice(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the output code point (-1 if none) and cost (inf if invalid) per character and arc."""
    codes = _code_points(text).astype(np.int32)
    arc_codes = np.full((len(codes), _N_ARCS), -1, np.int32)
    costs = np.full(arc_codes.shape, np.inf)
    is_letter = _to_symbols(codes) > 0
    is_separator = np.isin(codes, _code_points(SEPARATORS))
    is_repeat = np.diff(codes, prepend=-1) == 0
    in_long_run = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

    arc_codes[:, _KEEP] = codes
    costs[:, _KEEP] = np.where(is_separator, COST_OF_WORD_BREAK, COST_OF_SYMBOL)
    costs[is_letter | is_repeat, _KEEP] = 0
    costs[is_repeat, _DROP] = COST_OF_DOUBLING
    costs[in_long_run, _DROP] = COST_OF_STRETCHING
    costs[is_separator, _DROP] = COST_OF_SPACING
    for homoglyph, letters in HOMOGLYPHS.items():
        arcs = codes == ord(homoglyph), slice(
            _FIRST_LOOKALIKE, _FIRST_LOOKALIKE + len(letters)
        )
        arc_codes[arcs] = _code_points(letters)
        costs[arcs] = COST_OF_LOOKALIKE + np.log(len(letters))
    return arc_codes, costs


def viterbi_decode(tokens: list[str], model_costs: np.ndarray) -> list[str]:
    """Return the lowest-cost decoding of each token, with no limit on token length.

    A path's state is the last letters of its current word, and only the lowest-cost path into each
    state survives. The lattice splits into independent segments wherever all paths converge on one
    state, such as after a token. All segments are decoded together, one character per step.
    """
    arc_codes, costs = build_lattice("\n".join(tokens) + "\n")
    converged, states = _find_converged_states(arc_codes, costs)
    pos = np.flatnonzero(np.roll(converged, 1))
    state = states[pos - 1]
    total = np.zeros(len(pos))
    backpointer = np.full(len(pos), -1)
    trellis = array("q")
    while len(pos):
        parent, arc = np.nonzero(np.isfinite(costs[pos]))
        pos, state = pos[parent], state[parent]
        code = arc_codes[pos, arc]
        symbol = _to_symbols(code)
        ngram = state * N_SYMBOLS + symbol
        total = (
            total[parent] + costs[pos, arc] + np.where(code < 0, 0, model_costs[ngram])
        )
        state = np.where(
            code < 0, state, (symbol > 0) * ngram % N_SYMBOLS ** (ORDER - 1)
        )

        node = pos * N_SYMBOLS**ORDER + state
        order = np.lexsort([total, node])
        best = order[np.diff(node[order], prepend=-1) != 0]
        active = np.flatnonzero(~converged[pos[best]])
        arcs = np.array([backpointer[parent], pos, code]).T[best]
        backpointer = len(trellis) // 3 + active
        trellis.frombytes(arcs.tobytes())
        pos = pos[best[active]] + 1
        state = state[best[active]]
        total = total[best[active]]

    backpointers, pos, code = np.frombuffer(trellis, np.int64).reshape(-1, 3).T
    decoded = np.full(len(arc_codes), -1, np.int32)
    path = np.flatnonzero(converged[pos])
    while len(path := path[path >= 0]):
        decoded[pos[path]], path = code[path], backpointers[path]
    return decoded[decoded >= 0].tobytes().decode("utf-32-le").split("\n")[:-1]


def _find_converged_states(
    arc_codes: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per character, whether all paths converge on one state after it, and that state."""
    unambiguous = np.isfinite(costs).sum(axis=1) == 1
    symbols = _to_symbols(arc_codes[:, _KEEP])
    converged = np.ones(len(arc_codes), bool)
    states = np.zeros(len(arc_codes), np.int64)
    for _ in range(ORDER - 1):
        converged = unambiguous & ((symbols == 0) | np.roll(converged, 1))
        states = (symbols > 0) * (np.roll(states, 1) * N_SYMBOLS + symbols)
    return converged, states


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
    for batch in slice_batches(batches):
        text = " ".join(batch["text"].to_pylist()).lower()
        ngrams = symbols = _to_symbols(_code_points(f" {text} ")).astype(np.int32)
        weights = (symbols[:-1] > 0) * np.int32(N_SYMBOLS)
        for _ in range(ORDER - 1):
            ngrams = np.append(np.int32(0), ngrams[:-1] * weights + symbols[1:])
        np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"ngram": observed, "n": counts[observed]})


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    return _SYMBOLS.take(codes, mode="clip")
