import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm.__main__ import main
from halfstar.llm.queries import KEY_SETTING, PUBLIC_KEY
from halfstar.llm.tokens import DEFAULT_TOKENIZER
from halfstar.sources.outputs import Outputs
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_document_table,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import get_reference_token_ids
from tests.support import settings

# Test data only: a dummy key and a publicly documented test card number.
KEY = "test key"
CARD = "4111111111111111"
FOOTER = "All rights reserved"
QUESTION = random_text(15, 99)
ROWS = [(n, f"{random_text(80, n)}\n{FOOTER}", "site") for n in range(8)] + [
    (10, "too short", "site"),
    (11, random_text(78, 0), "mirror"),
    (12, f"{random_text(60, 12)} {QUESTION}", "site"),
    (13, f"{random_text(60, 13)} {CARD}", "site"),
]
ROWS += [
    (20 + n, f"{random_text(90, 20)}\n{random_text(70, 21)}\n{95 + n} views", "blog")
    for n in range(8)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(make_document_table(ROWS), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def saved_run(spark, folder, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("output")))
    with settings(spark, {KEY_SETTING: KEY}):
        return corpus_pipeline.run(spark, folder, outputs.folder).collect(), outputs


def test_each_stage_produces_expected_output(saved_run):
    pieces, outputs = saved_run
    cleaned, deduplicated, decontaminated, pseudonymised = (
        {row.doc_id: row for row in outputs.read(name).collect()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert sorted(cleaned) == [*range(8), 11, 12, 13, *range(20, 28)]
    assert tuple(cleaned[3]) == (
        3,
        random_text(80, 3),
        None,
        "site",
        len(random_text(80, 3)),
    )
    assert sorted(deduplicated) == [*range(8), 12, 13, 20]
    assert sorted(decontaminated) == sorted(pseudonymised) == [*range(8), 13, 20]
    assert (
        pseudonymised[3] == cleaned[3]
        and CARD in decontaminated[13].text
        and CARD not in pseudonymised[13].text
    )
    lengths = [
        len(ids) + 1
        for ids in get_reference_token_ids(row.text for row in pseudonymised.values())
    ]
    assert {row.doc_id: row.length for row in pieces} == dict(
        zip(pseudonymised, lengths)
    )


def test_resume_requires_same_key_and_tokenizer(
    spark, folder, saved_run, tmp_path, monkeypatch
):
    def resume(key):
        with settings(spark, {KEY_SETTING: key}):
            return corpus_pipeline.run(spark, folder, saved_run[1].folder).collect()

    assert sorted(resume(KEY)) == sorted(saved_run[0])
    assert all(
        KEY not in file.read_text()
        for file in Path(saved_run[1].folder).rglob("*.json")
    )
    with pytest.raises(ValueError, match="other input"):
        resume("another key")
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    (tmp_path / DEFAULT_TOKENIZER).write_bytes(tokenizer_path.read_bytes() + b" ")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        resume(KEY)


@pytest.mark.parametrize("key", ["", PUBLIC_KEY])
def test_writing_output_requires_private_key(spark, folder, tmp_path, key):
    result_path = tmp_path / "result"
    key_file = tmp_path / "key"
    key_file.write_text(key)
    cli_args = ["pseudonymised_texts", folder, "--result", str(result_path)]
    with settings(spark, {KEY_SETTING: key}):
        with pytest.raises(ValueError, match="key of your own"):
            corpus_pipeline.run(spark, folder, str(result_path))
        with pytest.raises(ValueError, match="key of your own"):
            main([*cli_args, "--key-file", str(key_file)])
        with pytest.raises(SystemExit):
            main(cli_args)
    assert not result_path.exists()


def test_cli_reads_key_from_file(spark, folder, saved_run, tmp_path):
    result_path = str(tmp_path / "result")
    key_file = tmp_path / "key"
    key_file.write_text(f"{KEY}\n")
    with settings(spark, {KEY_SETTING: ""}):
        main(
            [
                "pseudonymised_texts",
                folder,
                "--result",
                result_path,
                "--key-file",
                str(key_file),
            ]
        )
    output_dfs = spark.read.parquet(result_path), saved_run[1].read("pseudonyms")
    assert len({df.filter("doc_id = 13").first().text for df in output_dfs}) == 1


def test_packing_handles_edge_case_rows_and_extra_columns(spark, folder):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert corpus_pipeline.pack(spark, docs, folder).filter("piece = 0").count() == len(
        make_edge_case_rows()
    )


# The 18 edge-case rows include 9 that are too short, and form 12 duplicate classes.
@pytest.mark.parametrize(("stage", "n_rows"), list(enumerate([9, 12, 18, 18])))
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, folder, stage, n_rows
):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert len(rows) == n_rows and {row[:2] for row in rows} <= set(
        make_edge_case_rows()
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    benchmark_table = pa.schema(
        {"item_id": pa.int64(), "text": pa.string()}
    ).empty_table()
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
