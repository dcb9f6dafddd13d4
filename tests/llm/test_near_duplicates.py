from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import crowds, near_duplicates
from halfstar.llm.near_duplicates import drop_near_duplicates, with_duplicate_classes
from halfstar.llm.probminhash import Shingles, similarity, compute_signatures
from tests.llm.support import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def probability_jaccard(x, y):
    weight_pairs = Counter((x[key], y[key]) for key in x | y)
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pairs.items())
        for (xi, yi), n in weight_pairs.items()
        if xi and yi
    )


def brute_force_classes(rows):
    """Return ``(doc_id, class_id, class_size)`` for each row, using all-pairs similarity."""
    shingle_counts = {row: shingles(row[1]) for row in set(rows)}
    classes = {row: {row} for row in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        if classes[a] is classes[b] or shingle_counts[a].keys().isdisjoint(
            shingle_counts[b].keys()
        ):
            continue
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9:
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return sort_rows(
        (row[0], min(classes[row], key=by_id)[0], len(classes[row])) for row in rows
    )


def apply_random_edits(base_words, n_edits, seed):
    edited = list(base_words)
    for position, word in zip(
        Random(seed).sample(range(len(base_words)), n_edits), words(n_edits, seed)
    ):
        edited[position] = word
    return " ".join(edited)


def collect_duplicate_classes(docs):
    result = with_duplicate_classes(docs)
    return sort_rows(result.select("doc_id", "class_id", "class_size").collect())


PAIRS = [(random_text(20 + n, n, 2), random_text(60, 50 + n, 2)) for n in range(20)] + [
    ("a", "b"),
    ("", ""),
]
PAIRS += [
    (random_text(200, 1), apply_random_edits(words(200, 1), n, 7))
    for n in (0, 2, 5, 20)
]


def test_similarity_and_minhash_estimate_match_probability_jaccard():
    left, right = (Shingles(pa.array(texts), 5) for texts in zip(*PAIRS))
    expected = [probability_jaccard(shingles(a), shingles(b)) for a, b in PAIRS]
    np.testing.assert_allclose(similarity(left, right), expected, atol=1e-12)
    match_rate = (
        compute_signatures(left, 4096) == compute_signatures(right, 4096)
    ).mean(axis=1)
    np.testing.assert_allclose(match_rate, expected, atol=0.03)


def test_duplicate_classes_match_brute_force(spark):
    rows = [
        (n, apply_random_edits(words(130, n % 3), 1 + n % 4, 100 + n))
        for n in range(150)
    ]
    rows += [(200 + n, " ".join(words(400, 5)[8 * n : 8 * n + 100])) for n in range(30)]
    rows += [
        (300, random_text(54, 6)),
        (301, random_text(44, 6)),
        (302, random_text(54, 7)),
        (303, random_text(43, 7)),
    ]
    rows += [
        (400 + n, random_text(60, 8).upper() if n % 2 else random_text(60, 8))
        for n in range(100)
    ]
    rows += [
        (500, "ha " * 300 + random_text(30, 9)),
        (501, "ha " * 300 + random_text(30, 10)),
        *make_edge_case_rows(),
    ]
    assert collect_duplicate_classes(
        with_clashing_columns(documents(spark, rows))
    ) == brute_force_classes(rows)


@pytest.mark.parametrize("in_crowds", [False, True])
def test_exact_search_candidates_include_all_cross_class_matches(
    spark, monkeypatch, in_crowds
):
    monkeypatch.setattr(crowds, "CROWDED_FROM", 0 if in_crowds else 1000)
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 40)
    # Oversized groups emit one guaranteed match per class pair, so give each text its own class there.
    n_classes = 1000 if in_crowds else 40
    rng = Random(3)
    passages = [random_text(n, n) for n in (60, 40, 25, 12, 8, 6)] + [
        "ha " * 9,
        "ho hum " * 30,
    ]
    texts = {
        " ".join(sorted(rng.choices(passages, k=rng.randint(2, 9)))) for _ in range(120)
    }
    rows = [(node, node % n_classes, text) for node, text in enumerate(sorted(texts))]
    unresolved_df = spark.createDataFrame(rows, "node long, label long, text string")
    pairs = near_duplicates._find_cross_class_pairs(
        unresolved_df, near_duplicates.MinHashMatcher()
    ).collect()
    shingle_counts = [shingles(text) for *_, text in rows]
    matches = {
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (a - b) % n_classes
        and probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
    }
    candidates = {tuple(sorted((pair.node, pair.other))) for pair in pairs}
    assert (
        len(matches) > 20
        and matches <= candidates
        and len(candidates) < len(rows) ** 2 / 8
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def make_templated_pages(n_pages, n_slots):
    """Generate pages from a single template, filling each slot with one of two values."""
    template_parts = [f"{random_text(9, slot)} {{}}" for slot in range(n_slots)]
    slot_values = (
        Random(page).choices(["yes", "no"], k=n_slots) for page in range(n_pages)
    )
    return [
        (page, " ".join(template_parts).format(*values))
        for page, values in enumerate(slot_values)
    ]


def test_templated_page_classes_match_brute_force(spark):
    rows = make_templated_pages(160, 36)
    expected = brute_force_classes(rows)
    assert collect_duplicate_classes(documents(spark, rows)) == expected
    assert 100 < len({row[1] for row in expected}) < 158


def test_verified_pair_count_scales_linearly_with_templated_pages(spark, compared):
    for n_pages in (300, 1200):
        collect_duplicate_classes(documents(spark, make_templated_pages(n_pages, 70)))
    assert (
        sum(compared[2:]) < 5 * sum(compared[:2])
        and max(compared[1], compared[3]) < 300
    )


@pytest.mark.parametrize("shape", ["near copies", "outliers", "shared passage"])
def test_large_group_avoids_all_pairs_comparison(spark, compared, shape):
    n = 1500
    if shape == "near copies":
        rows, n_classes = [
            (i, apply_random_edits(words(150, 0), 1, i + 1)) for i in range(n)
        ], 1
    elif shape == "outliers":
        rows = [
            (i, apply_random_edits(words(150, 0), 1, i + 1)) for i in range(n - 300)
        ]
        rows += [
            (-i, f"{random_text(130, 0)} {random_text(20, n + i)}")
            for i in range(1, 301)
        ]
        n_classes = 301
    else:
        rows, n_classes = [
            (i, f"{random_text(100, 0)} {random_text(16, i + 1)}") for i in range(n)
        ], n
    assert (
        len({row[1] for row in collect_duplicate_classes(documents(spark, rows))})
        == n_classes
    )
    assert sum(compared) < 10 * n


def test_deduplication_keeps_one_row_per_class(spark):
    rows = [
        (3, random_text(99, 1)),
        (2, random_text(100, 1)),
        (2, random_text(100, 1)),
        (None, "x"),
        (1, "X"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (5, None), (6, "")]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated.collect()) == sort_rows(
        [rows[1], rows[3], (5, None)]
    )


def test_empty_table(spark):
    assert collect_duplicate_classes(documents(spark, [])) == []
