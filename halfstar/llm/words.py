"""Vectorised tokenisation of texts into words, represented as byte ranges and 64-bit hashes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables that map each UTF-8 byte to 1 if it is part of a word and 0 otherwise.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words in an array of non-null texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``r`` begins at ``offsets[r]`` in ``data`` and
    contains ``counts[r]`` words, starting at word index ``first[r]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        _, offsets, data = padded.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        self.data = data[: self.offsets[-1]].to_pybytes()
        self._inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.StringArray:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        word_data = np.frombuffer(self.data, np.uint8)[self._inside]
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(word_data)
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a platform-independent hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix64(
            hashes[active] ^ uint64_view[starts[active] + offset] & mask
        )
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values along the last axis by recursive doubling."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[..., :-step], values[..., step:])
        window_size += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each window of ``width`` consecutive hashes into an n-gram hash."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )
