from collections import Counter
from random import Random

import pytest

from halfstar.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)


def brute_force_repeats(rows, min_words):
    """Find each row's repeated positions and remaining words by counting every n-gram."""

    def get_tokens_and_ngrams(text):
        tokens = (text or "").encode().split()
        return tokens, [
            tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)
        ]

    distinct_rows = sorted(set(rows), key=by_id)
    counts = Counter(
        ngram for _, text in distinct_rows for ngram in get_tokens_and_ngrams(text)[1]
    )
    seen, results = set(), {}
    for doc_id, text in distinct_rows:
        (tokens, ngrams), repeated, removed = get_tokens_and_ngrams(text), set(), set()
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeated.update(range(start, start + min_words))
            if ngram in seen:
                removed.update(range(start, start + min_words))
            seen.add(ngram)
        remaining = [word for i, word in enumerate(tokens) if i not in removed]
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sorted(repeated),
            len(removed),
            remaining,
        )
    return sort_rows(results[row] for row in rows)


def collect_repeats(df):
    rows = df.collect()
    repeated_positions = [
        [i for span in row.repeated_spans for i in range(*span)] for row in rows
    ]
    assert [row.n_repeated_words for row in rows] == list(map(len, repeated_positions))
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            positions,
            row.n_removed_words,
            row.clean_text.encode().split(),
        )
        for row, positions in zip(rows, repeated_positions)
    )


@pytest.mark.parametrize(("seed_words", "part_size"), [(3, 1000), (2, 4), (9, 2)])
def test_overlapping_repeats_match_brute_force(spark, seed_words, part_size):
    rows = [(n, random_text(n % 70, n, vocabulary=2 + n % 2)) for n in range(150)]
    result = remove_repeated_passages(documents(spark, rows), 9, seed_words, part_size)
    assert collect_repeats(result) == brute_force_repeats(rows, 9)


def test_edge_case_rows_and_skewed_passage_match_brute_force(spark):
    rng, passage = Random(1), words(90, 1)
    rows = (
        make_edge_case_rows()
        + [(1000 + n, random_text(80, 2)) for n in range(300)]
        + [(2000, "ha " * 400)]
    )
    for n in range(600):
        start = rng.randrange(40)
        excerpt = " \n".join(passage[start : start + rng.randrange(45, 70)])
        rows.append(
            (
                n,
                f"{random_text(n % 40, 10 + n)} {excerpt} {random_text(n % 30, 1000 + n)}",
            )
        )
    result = remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert collect_repeats(result) == brute_force_repeats(rows, 50)


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    rows = [(2, "x  a b\tc\n\ny\nz"), (1, "w a b c")]
    result = remove_repeated_passages(documents(spark, rows), min_words=3, seed_words=2)
    assert sort_rows(result.select("doc_id", "clean_text").collect()) == [
        rows[1],
        (2, "x  y\nz"),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
