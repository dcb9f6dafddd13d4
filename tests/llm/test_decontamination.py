import re

from halfstar.llm import decontamination
from halfstar.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)
from halfstar.sources.scratch import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items, window, slop):
    """Return ``(item_id, start, stop, gaps)`` matches by trying every phrase at every position."""
    matches, words = set(), split(text)
    for item_id, item in items:
        item, width = split(item), min(window, len(split(item)))
        for phrase in (
            item[i : i + width] for i in range(len(item) - width + 1) if item
        ):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                lookahead = iter(
                    enumerate(words[start : start + width + slop], start + 1)
                )
                stops = [
                    next((i for i, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if None not in stops:
                    item_id_str = None if item_id is None else str(item_id)
                    matches.add(
                        (item_id_str, start, stops[-1], stops[-1] - start - width)
                    )
    return matches


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_persisted_index_finds_phrase_and_proximity_matches(spark, tmp_path):
    rows = [(n, random_text(n % 50, n, vocabulary=4)) for n in range(100)]
    items = [(n, random_text(1 + n, 500 + n, vocabulary=5)) for n in range(10)]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=300
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    matches = index.search(benchmark(spark, items), window=4, slop=2, block_bytes=100)
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute_force_matches(text, items, 4, 2)
    ]
    columns = "doc.doc_id", "item_id", "start", "stop", "gaps"
    assert sort_rows(matches.select(*columns).collect()) == sort_rows(expected)


def test_find_contamination_matches_brute_force(spark):
    question = random_text(25, 1).split()
    items = [
        (10, " ".join(question)),
        (9, "Café 東京!"),
        (9, "ONE"),
        (None, random_text(12, 904)),
    ]
    items += [
        (2, None),
        (3, "?!"),
        (4, random_text(120_000, 900)[-70:]),
        (10, " ".join(question)),
    ]
    rows = [
        (
            1,
            f"{random_text(9, 2)} {', '.join(question[3:17]).upper()}-{random_text(9, 3)} one",
        ),
        (2, " ".join(question[:9])),
        (3, " ".join(question[9:18])),
        (4, " ".join([*question[:5], "inserted", *question[5:10]])),
        (5, "CAFÉ 東京"),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        matches = brute_force_matches(text, items, 10, 2)
        hit_positions = {
            i
            for _, start, stop, gaps in matches
            if not gaps
            for i in range(start, stop)
        }
        exact_ids = {item_id for item_id, *_, gaps in matches if item_id and not gaps}
        near_ids = {item_id for item_id, *_ in matches if item_id} - exact_ids
        counts = len(split(text)), len(hit_positions)
        expected.append(
            (doc_id, *counts, sorted(exact_ids), sorted(near_ids), bool(hit_positions))
        )

    docs = with_clashing_columns(documents(spark, rows))
    result = find_contamination(docs, with_clashing_columns(benchmark(spark, items)))
    columns = "doc_id", "n_words", "n_hit", "item_ids", "near_item_ids", "contaminated"
    assert sort_rows(result.select(*columns).collect()) == sort_rows(expected)


def test_search_scans_index_twice_regardless_of_benchmark_size(spark, monkeypatch):
    rows = [(n, random_text(40, n)) for n in range(50)]
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=1000)
    scans = []

    def materialize_spy(df):
        scans.append(bool(set(df.inputFiles()) & set(index.postings.inputFiles())))
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "BROADCAST_TERM_BYTES", 0)
    items = benchmark(spark, [(n, random_text(12, n)) for n in range(40, 3000)])
    matches = (
        index.search(items, block_bytes=100)
        .select("doc.doc_id", "item_id", "start")
        .collect()
    )
    assert sorted(matches) == [
        (n, str(n), start) for n in range(40, 50) for start in range(3)
    ]
    assert sum(scans) == 2


def test_drop_contaminated_avoids_shuffle_when_few_documents_match(spark):
    rows = [(n, random_text(40, n)) for n in range(50)]
    clean_df = drop_contaminated(
        materialize(documents(spark, rows)), benchmark(spark, rows[:2])
    )
    assert sorted(row[:2] for row in clean_df.collect()) == rows[2:]
    assert (
        "hashpartitioning"
        not in clean_df._jdf.queryExecution().executedPlan().toString()
    )


def test_find_contamination_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
