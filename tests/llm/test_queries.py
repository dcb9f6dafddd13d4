from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import queries, queries_sql
from halfstar.llm.__main__ import main
from tests.support import assert_matches_sql, data_dir, run_sql


def format_schema(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def assert_columns_match_sql(actual, sql, folder):
    expected = run_sql(sql, folder).to_pandas()
    frames = actual[expected.columns].drop_duplicates(), expected
    frames = (
        frame.sort_values(frame.columns[0], ignore_index=True) for frame in frames
    )
    pd.testing.assert_frame_equal(*frames, rtol=1e-11)


EXPECTED_SCHEMAS = {
    "repeated_passages": "doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words "
    "bigint, has_repeat boolean, repeated_spans array<struct<start:bigint,stop:bigint>>, "
    "text string",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "duplicate_classes": "doc_id bigint, class_id bigint, class_size bigint, "
    "is_representative boolean",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "pseudonymised_texts": "doc_id bigint, text string, n_replaced bigint, kinds string",
    "packed_pieces": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema_and_all_input_ids(spark, monkeypatch, name):
    fit_small_extractor = partial(
        queries.extraction.fit_extractor, n_layouts=20, n_trees=1, depth=3
    )
    monkeypatch.setattr(queries.extraction, "fit_extractor", fit_small_extractor)
    folder = data_dir("sf0.001")
    table = "pages" if name == "page_texts" else "documents"
    result = getattr(queries, name)(spark, folder)
    assert format_schema(result) == EXPECTED_SCHEMAS[name]
    input_ids = pq.read_table(f"{folder}/{table}.parquet")[0]
    assert set(result.toArrow()[0].to_pylist()) == set(input_ids.to_pylist())


def test_quality_verdicts_match_sql(spark):
    folder = data_dir("sf0.01")
    result = queries.quality_verdicts(spark, folder)
    assert_matches_sql(result, queries_sql.QUALITY_VERDICTS, folder)


def test_exact_benchmark_overlap_matches_sql(spark):
    folder = data_dir("sf0.01")
    exact_overlap = queries.benchmark_overlap(spark, folder).drop("n_near_items")
    assert_matches_sql(exact_overlap, queries_sql.BENCHMARK_OVERLAP, folder)


def test_importance_sampling_matches_sql(spark):
    folder = data_dir("sf0.001")
    assert_matches_sql(
        queries.importance_draw(spark, folder), queries_sql.IMPORTANCE_DRAW, folder
    )


def test_whitened_components_match_sql_and_numpy_svd(spark):
    folder = data_dir("sf0.01")
    result = queries.whitened_components(spark, folder)
    assert format_schema(result) == (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    rows = result.toPandas().sort_values(["vec_id", "component"])
    assert_columns_match_sql(rows, queries_sql.GRID_DEVIATIONS, folder)

    x = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id").embedding
    x = np.floor(64 * np.stack(x).astype(float))
    u, singular_values, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    actual = rows.whitened.to_numpy().reshape(-1, 32)
    expected = u[:, :32] * np.sqrt(len(x))
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        rows.explained[:32], singular_values[:32] ** 2 / (singular_values**2).sum()
    )
    assert rows.identity_error.max() < 1e-12


@pytest.mark.parametrize("usable", [[], [[0.0, 1.0], [1.0, 1.0]]], ids=["none", "two"])
def test_whitening_skips_invalid_embeddings(spark, tmp_path, usable):
    vectors = [
        *usable,
        None,
        [],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1e30, 1.0],
    ]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = sorted(queries.whitened_components(spark, str(tmp_path)).collect())
    assert actual == [
        (n, 1, 2, 64**2, 2 * n - 1, pytest.approx(1), 0) for n in range(len(usable))
    ]


def test_language_model_matches_sql_and_beats_unigram_baseline_on_held_out_text(spark):
    folder = data_dir("sf0.01")
    result = queries.language_model_scores(spark, folder)
    assert format_schema(result) == (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, perplexity double"
    )
    rows = result.toPandas()
    assert_columns_match_sql(rows, queries_sql.UNIGRAM_SCORES, folder)
    totals = rows[rows.held_out].sum()
    assert 10 ** ((totals.score - totals.base_score) / totals.n_tokens) > 3


def test_cli_writes_complete_result(spark, tmp_path):
    main(["document_shards", data_dir("sf0.01"), "--result", str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        rows.doc_id.is_unique
        and len(shard_sizes) == 24
        and shard_sizes.max() < 1.001 * shard_sizes.min()
    )
