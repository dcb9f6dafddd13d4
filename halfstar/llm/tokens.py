"""Token counts by byte-pair merging, for any byte-level BPE file of the ``tokenizers`` library.

A task splits a batch of texts into words and merges each distinct word once. Nothing is shuffled.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from halfstar.llm.batches import map_rows_in_arrow, split_by_size
from halfstar.llm.corpus import sanitize_text
from halfstar.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger batches have a lower proportion of distinct words, so deduplication saves more work.
TEXT_BYTES_PER_BATCH = 40 << 20
_PART_BYTES = 2 << 20
_WORDS_PER_BATCH = 1 << 11

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_UNICODE = np.arange(256, dtype="<u4")
_BYTE_TO_UNICODE[list(_UNICODE_TO_BYTE.values())] = list(_UNICODE_TO_BYTE)

# The preprocessing config of lowercasing word tokenizers, followed by equivalent Latin-1 regexes.
_LOWER_CASE_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_SPACES = r"\t-\r \x85\xa0"
_LATIN_WORD = re.compile(
    f"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
)
_CAPITALS = "A-ZÀ-ÖØ-Þ"
_PUNCTUATION = "[!-&(-/:-@]"
_NO_CHARACTER = r"[^\s\S]"


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without adding special tokens.

    A special token that appears in the text counts as one token. Null and empty texts have zero
    tokens. Rows are counted independently, so ids, duplicates and order do not matter.
    """
    count_fn = partial(_count, definition=read_tokenizer_json(tokenizer_file))
    return docs.withColumn(
        "n_tokens",
        map_rows_in_arrow(count_fn, "n long", sanitize_text(), TEXT_BYTES_PER_BATCH)[
            "n"
        ],
    )


def read_tokenizer_json(tokenizer_file: str | None) -> str:
    """Read and validate a tokenizer file, by default the word tokenizer in ``$TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so only the machine that submits the job needs the file.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    has_unsupported_options = any(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    )
    if (
        "merges" not in model
        or "ByteLevel" not in str(config["pre_tokenizer"])
        or has_unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _count(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(definition)
    merger = BpeMerger(json.loads(definition)["model"])
    for batch in batches:
        words, chunks = pre_tokenizer.split(batch["text"])
        count_iter = (
            1 if w in pre_tokenizer.special else merger.count(w)
            for w in words.to_numpy(False)
        )
        tokens_per_word = np.fromiter(count_iter, np.int64)
        tokens_per_text = []
        for word_indices in chunks:
            cumulative_counts = np.concatenate(
                [[0], np.cumsum(tokens_per_word[word_indices.values])]
            )
            tokens_per_text.append(np.diff(cumulative_counts[word_indices.offsets]))
        yield pa.record_batch({"n": np.concatenate(tokens_per_text)})


class BpeMerger:
    """Counts a word's BPE tokens using a heap of adjacent pairs over a linked list of symbols."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_symbols = list(map(chr, _BYTE_TO_UNICODE))
        self._inner = [vocabulary[symbol] for symbol in byte_symbols]
        self._final = [vocabulary[symbol + suffix] for symbol in byte_symbols]
        self._nothing = max(vocabulary.values()) + 1
        self._ranks: list[dict[int, int]] = [{} for _ in range(self._nothing + 1)]
        self._merged = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._merged.append(vocabulary[left + right])

    def count(self, word: str) -> int:
        """Return the word's token count, merging the lowest rank first and the leftmost on ties."""
        ranks = self._ranks
        sentinel = self._nothing
        word_bytes = word.encode()
        n_bytes = n_tokens = len(word_bytes)
        # The trailing sentinel never merges. Index -1 also refers to it, so it guards both ends.
        symbols = [
            *map(self._inner.__getitem__, word_bytes[:-1]),
            self._final[word_bytes[-1]],
            sentinel,
        ]
        next_pos = list(range(1, n_bytes + 1))
        prev_pos = list(range(-1, n_bytes))
        heap = [
            (rank, pos)
            for pos in range(n_bytes - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != rank:
                continue
            symbols[pos] = merged = self._merged[rank]
            symbols[right_pos] = sentinel
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor], predecessor = pos, prev_pos[pos]
            n_tokens -= 1
            if (rank := ranks[symbols[predecessor]].get(merged)) is not None:
                heappush(heap, (rank, predecessor))
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(heap, (rank, pos))
        return n_tokens


class TokenEncoder:
    """Encodes texts as token ids. Intended for use within a single task."""

    def __init__(self, definition: str):
        self._splitter = PreTokenizer(definition)
        model = self._splitter.tokenizer.model
        self._bare = Tokenizer(model)
        suffix = model.end_of_word_suffix or ""
        vocabulary = self._bare.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [
            len(t.removesuffix(suffix)) for t in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Return a list of token ids for each text, in chunks to limit memory use."""
        words, chunks = self._splitter.split(texts)
        batch_starts = range(0, len(words) + 1, _WORDS_PER_BATCH)
        ids = pa.concat_arrays(
            [self._encode(words[i : i + _WORDS_PER_BATCH]) for i in batch_starts]
        )
        return (_gather_and_concat(ids, chunk) for chunk in chunks)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        # Encode each special token as a one-symbol placeholder, then substitute its real id.
        special_ids = self._splitter.special
        is_special = pc.is_in(words, pa.array(list(special_ids), pa.string()))
        masked_words = pc.if_else(is_special, "!", words)
        byte_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(masked_words))])
        word_bytes = np.frombuffer(
            "".join(masked_words.to_numpy(False)).encode(), np.uint8
        )
        byte_level_text = (
            np.insert(_BYTE_TO_UNICODE[word_bytes], byte_offsets[1:], 0)
            .tobytes()
            .decode("utf-32-le")
        )

        (encoding,) = self._bare.encode_batch_fast(
            [byte_level_text.split("\0")[:-1]], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.int32)
        token_offsets = np.searchsorted(
            np.cumsum(self._widths[ids]), byte_offsets, "right"
        )
        ids[token_offsets[:-1][is_special]] = [
            special_ids[w] for w in words.filter(is_special).to_pylist()
        ]
        return pa.ListArray.from_arrays(token_offsets, ids)


class PreTokenizer:
    """Splits texts into the words that BPE is applied to. Each special token is its own word.

    The tokenizer's built-in pipeline is slow. Lowercasing word tokenizers use a fast path that
    splits each distinct whitespace-delimited segment once and falls back to the built-in pipeline
    only for segments with characters outside Latin-1.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._lower_case = all(
            config[name] == step for name, step in _LOWER_CASE_PIPELINE.items()
        )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self._special_string = re.compile(
            f"({'|'.join(longest_first) or _NO_CHARACTER})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, Iterator[pa.ListArray]]:
        """Return the distinct words and each text's indices into them, in chunks of a few MB."""
        if not self._lower_case:
            words, word_indices = _dictionary_encode_lists(self._cut(texts))
            return words, iter([word_indices])
        chunks, offsets = [], []
        for span in split_by_size(pc.binary_length(texts).to_numpy(), _PART_BYTES):
            segments = Words(texts[span])
            chunks.append(segments.strings().dictionary_encode())
            offsets.append(segments.first)
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        words, words_by_segment = _dictionary_encode_lists(
            self._cut_runs(chunks[0].dictionary)
        )
        segment_indices = map(
            pa.ListArray.from_arrays, offsets, (chunk.indices for chunk in chunks)
        )
        return words, (
            _gather_and_concat(words_by_segment, chunk) for chunk in segment_indices
        )

    def _cut_runs(self, segments: pa.Array) -> pa.ListArray:
        """Split segments, vectorizing the common case of one word plus optional punctuation."""
        is_simple = pc.and_not(
            pc.match_substring_regex(
                segments, f"^[{_LETTERS}{_CAPITALS}]+{_PUNCTUATION}*$"
            ),
            pc.match_substring_regex(segments, self._special_string.pattern),
        ).to_numpy(False)
        lowercased = pc.utf8_lower(segments.filter(is_simple))
        delimited = pc.replace_substring_regex(
            lowercased, _PUNCTUATION, r" \0", max_replacements=1
        )
        combined = pa.concat_arrays(
            [pc.split_pattern(delimited, " "), self._cut(segments.filter(~is_simple))]
        )
        return combined.take(
            np.where(
                is_simple, is_simple.cumsum(), len(lowercased) + (~is_simple).cumsum()
            )
            - 1
        )

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        word_lists = [[] for _ in range(len(texts))]
        for words, text in zip(word_lists, texts.to_numpy(False), strict=True):
            for i, part in enumerate(self._special_string.split(text)):
                words += [part] if i % 2 else self._ordinary_words(part)
        return pa.array(word_lists, pa.list_(pa.string()))

    def _ordinary_words(self, text: str) -> list[str]:
        if self._lower_case and max(text, default="") <= "\xff":
            return _LATIN_WORD.findall(text.lower())
        if (normalizer := self.tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        pre_tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(_UNICODE_TO_BYTE).encode("latin-1").decode()
            for word, _ in pre_tokens
        ]


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    encoded = lists.values.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(lists.offsets, encoded.indices)


def _gather_and_concat(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the ``lists`` at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )
