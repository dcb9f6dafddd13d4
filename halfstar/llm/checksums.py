"""CRC-32 checksums of words and word n-grams, computed without building the n-gram strings.

Each distinct word is checksummed once and added to an Aho-Corasick automaton, wrapped in delimiters
and with its checksum and length as the payload. A single scan of the text then emits the payloads
in order. Because CRC is linear, an n-gram's checksum can be derived from the payloads of its words.
"""

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from halfstar.llm.words import ALPHANUMERIC, Words

# The automaton allocates a node per byte and frees them recursively, so longer words bypass it.
MAX_CACHED_WORD_BYTES = 256

_DELIMITERS_AS_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)


def word_checksums_and_lengths(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the checksum and byte length of each alphanumeric word."""
    automaton = ahocorasick.Automaton()
    for word in words.strings().unique().cast(pa.binary()).to_pylist():
        if len(word) <= MAX_CACHED_WORD_BYTES:
            automaton.add_word(
                f" {word.decode('latin-1')} ", _pack_length_and_crc(word)
            )

    payloads = np.zeros(len(words), np.int64)
    is_cached = words.ends - words.starts <= MAX_CACHED_WORD_BYTES
    if len(automaton):
        automaton.make_automaton()
        text = " " + words.data.translate(_DELIMITERS_AS_SPACES).decode("latin-1")
        payloads[is_cached] = np.fromiter(
            map(itemgetter(1), automaton.iter(text)), np.int64
        )
    for i in np.flatnonzero(~is_cached):
        payloads[i] = _pack_length_and_crc(words.data[words.starts[i] : words.ends[i]])
    return payloads.astype(np.uint32), payloads >> 32


def iter_ngram_checksums(
    checksums: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the checksums of the space-joined n-grams starting at each word, for n = 1, 2, 3, ..."""
    ngram_crcs = checksums
    yield ngram_crcs
    space_prefixed_crcs = crc32_combine(
        np.full_like(checksums, zlib.crc32(b" ")), checksums, lengths
    )
    while True:
        space_prefixed_crcs = space_prefixed_crcs[1:]
        lengths = lengths[1:]
        yield (
            ngram_crcs := crc32_combine(
                ngram_crcs[:-1], space_prefixed_crcs, lengths + 1
            )
        )


def crc32_combine(
    left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Compute the checksums of ``a + b`` from those of ``a`` and ``b`` and the length of ``b``.

    Appending a byte applies a fixed linear map to the preceding checksum. The map is raised to the
    required power by squaring it once per bit of the length.
    """
    inputs = np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS[:, None]
    outputs = [
        zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0")
        for value in inputs.ravel().tolist()
    ]
    table = np.array(outputs, np.uint32).reshape(inputs.shape)
    shifted = left.copy()
    for bit in range(int(right_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(right_lengths >> bit & 1)
        shifted[indices] = _apply_linear_map(table, shifted[indices])
        table = _apply_linear_map(table, table)
    return shifted ^ right


def _apply_linear_map(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map represented as one lookup table for each of the four input bytes."""
    byte_results = [
        row[values >> shift & 0xFF] for row, shift in zip(table, _BYTE_SHIFTS)
    ]
    return np.bitwise_xor.reduce(byte_results)


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)
