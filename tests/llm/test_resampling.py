import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.checksums import (
    MAX_CACHED_WORD_BYTES,
    crc32_combine,
    iter_ngram_checksums,
    word_checksums_and_lengths,
)
from halfstar.llm.resampling import HashedNgramFeatures, importance_resample, resample
from halfstar.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def buckets(text, features):
    words = WORD_PATTERN.findall((text or "").encode().lower())
    sizes = range(1, features.max_words + 1)
    ngrams = [
        b" ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
    ]
    return len(words), [zlib.crc32(ngram) % features.n_buckets for ngram in ngrams]


def brute_force_resample(rows, targets, percent, features):
    source_counts, target_counts = (
        Counter(bucket for text in texts for bucket in buckets(text, features)[1])
        for texts in ([row[1] for row in rows], targets)
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    stats = {}
    for doc_id, text in rows:
        n_words, doc_buckets = buckets(text, features)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in doc_buckets
        ]
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        stats[doc_id, text] = n_words, len(doc_buckets), weight, score
    candidates = [row for row in stats if stats[row][0] >= 20]
    candidates.sort(key=lambda row: (-stats[row][3], by_id(row)))
    ranks = {
        row: rank
        for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1)
    }
    return sort_rows((row[0], *stats[row], ranks.get(row)) for row in rows)


@settings(deadline=None)
@given(st.binary(), st.binary(max_size=5000))
def test_crc32_combine_matches_checksum_of_concatenation(a, b):
    left, right = (np.uint32([zlib.crc32(part)]) for part in (a, b))
    assert crc32_combine(left, right, np.array([len(b)])) == zlib.crc32(a + b)


def test_ngram_checksums_use_whole_words_of_any_length():
    lengths = 1, 2, MAX_CACHED_WORD_BYTES, MAX_CACHED_WORD_BYTES + 1, 3_000_000
    text = "he,she hers\x00é-he  he" + "".join(f" {'e' * n}" for n in lengths)
    words = WORD_PATTERN.findall(text.encode())
    checksums_and_lengths = word_checksums_and_lengths(
        Words(pa.array([text]), ALPHANUMERIC)
    )
    for n, actual in zip(range(1, 14), iter_ngram_checksums(*checksums_and_lengths)):
        ngrams = (b" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
        assert actual.tolist() == list(map(zlib.crc32, ngrams))


@pytest.mark.parametrize(
    "features", [HashedNgramFeatures(), HashedNgramFeatures(3, 70_001)], ids=repr
)
def test_importance_resample_matches_brute_force(spark, features):
    rows = [
        (n, random_text(n % 45, n, vocabulary=60)) for n in range(90)
    ] + make_edge_case_rows()
    rows += [(n, random_text(20, 0, vocabulary=60)) for n in range(100, 400)]
    targets = [
        random_text(300, 1, vocabulary=20),
        None,
        "",
        "CAFÉ café 東京",
        "CAFÉ café 東京",
    ]
    input_dfs = (documents(spark, table) for table in (rows, list(enumerate(targets))))
    actual = importance_resample(
        *map(with_clashing_columns, input_dfs), share=0.7, features=features
    ).collect()
    assert sort_rows(actual) == brute_force_resample(rows, targets, 70, features)
    assert (
        max(
            Counter(
                row.score for row in actual if row.rank and row.n_words == 20
            ).values()
        )
        > 1
    )


def test_resample_favours_target_distribution_and_preserves_schema(spark):
    rows = [
        (n, random_text(50, n, vocabulary=30 if n < 40 else 100_000))
        for n in range(400)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sampled_df = resample(
        docs, documents(spark, [(0, random_text(50_000, 999, vocabulary=30))])
    )
    assert sampled_df.dtypes == docs.dtypes
    actual = [row[:2] for row in sampled_df.collect()]
    assert (
        len(actual) == 40
        and set(actual) < set(rows)
        and len(set(actual) & set(rows[:40])) > 20
    )


def test_empty_tables(spark):
    rows = [(n, random_text(30, n)) for n in range(10)]
    empty_df = documents(spark, [])
    assert importance_resample(empty_df, empty_df).collect() == []
    actual = importance_resample(documents(spark, rows), empty_df).collect()
    assert sort_rows(actual) == brute_force_resample(
        rows, [], 10, HashedNgramFeatures()
    )
