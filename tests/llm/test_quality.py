import re
from collections import Counter
from random import Random

from halfstar.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    find_boilerplate_lines,
)
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_metrics(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_chars = sum(map(len, tokens))
    n_dup_lines = len(lines) - len(set(lines))
    return len(tokens), n_chars, n_symbols, n_dup_lines, len(repeated_positions), failed


def test_quality_metrics_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (n, random_text(n, n, vocabulary=1 + n % 7)) for n in range(120)
    ]
    rows += [
        (200, f"{random_text(15, 1)} {random_text(30, 2)} {random_text(15, 1)}"),
        (201, "<b>#1 & $2|*%</b>"),
    ]
    result = apply_quality_rules(with_clashing_columns(documents(spark, rows)))
    expected = [
        (doc_id, *compute_quality_metrics(text or ""), text) for doc_id, text in rows
    ]
    actual = result.select("doc_id", *METRIC_COLUMNS, "clean_text").collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert result.filter("kept = base_failed OR `a.b` != 'extra'").isEmpty()


def test_removes_boilerplate_lines_and_rejects_mostly_boilerplate_documents(spark):
    boilerplate = random_text(60, 0)
    rows = [
        (n, f"{random_text(60, n)}\n\n  Page {n}  OF\t9", "big") for n in range(1, 7)
    ]
    rows += [
        (n, f"{random_text(60, n)}\n\npage 1 of 9", "small") for n in range(10, 15)
    ]
    rows += [
        (n, f"{boilerplate}\n{random_text(n + 38, n)}", None) for n in range(20, 26)
    ]
    rows += [(n, random_text(60, 30), "big") for n in range(30, 50)] + [rows[0]]
    result = apply_quality_rules(documents(spark, rows)).collect()

    assert len(result) == len(rows)
    for row in result:
        if row.doc_id < 10:
            expected = random_text(60, row.doc_id) + "\n", [2], 4, True
        elif 20 <= row.doc_id < 30:
            expected = (
                random_text(row.doc_id + 38, row.doc_id),
                [0],
                60,
                row.doc_id >= 22,
            )
        else:
            expected = row.text, [], 0, True
        assert (
            row.clean_text,
            row.removed_lines,
            row.n_removed_words,
            row.kept,
        ) == expected


def test_line_frequencies_match_brute_force(spark):
    def normalise(line):
        return tuple(re.sub("[0-9]", "0", line.lower()).encode().split())

    rng = Random(1)
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.12)
    line_pool = [
        random_text(n % 4, n // 2).upper() + " 12"[: n % 3] * (n % 2) for n in range(40)
    ] + ["", "\t"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(7))) for _ in range(120)]
    rows = [
        (n, rng.choice(texts), rng.choice(["a", "a", "b", None])) for n in range(200)
    ]
    rows += [(-n, text.lower().replace("1", "7"), host) for n, text, host in rows[1:40]]

    distinct_pages = {
        (host, frozenset(map(normalise, text.split("\n"))) - {()})
        for _, text, host in rows
    }
    pages_per_host = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line) for host, lines in distinct_pages for line in lines
    )
    expected = []
    for doc_id, text, host in rows:
        max_count = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * pages_per_host[host],
        )
        clean_lines = [
            line
            for line in text.split("\n")
            if line_counts[host, normalise(line)] <= max_count
        ]
        depleted = 2 * len(" ".join(clean_lines).split()) < len(text.split())
        expected.append((doc_id, "\n".join(clean_lines), depleted))
    actual = apply_quality_rules(documents(spark, rows), thresholds)[
        "doc_id", "clean_text", "depleted"
    ]
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert 10 < sum(depleted for *_, depleted in expected) < 200


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    rows = [
        (n, f"{random_text(5, n)}\n{'often' if n < 12 else 'seldom'}", "h")
        for n in range(20)
    ]
    result = find_boilerplate_lines(
        documents(spark, rows), QualityThresholds(max_line_share=0.4)
    )
    assert sort_rows(result.drop("line_key").collect()) == [("h", 12, 20)]


def test_plan_has_no_python_udfs_and_empty_table_returns_no_rows(spark):
    result = apply_quality_rules(documents(spark, [(1, "a")]))
    assert not re.search(
        "Python|Pandas|InArrow", result._jdf.queryExecution().toString()
    )
    assert apply_quality_rules(documents(spark, [])).collect() == []
