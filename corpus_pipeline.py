"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. Every
stage except the last preserves its input columns and updates ``n_chars`` if it rewrites the text.
Nulls, ties, duplicate rows and empty tables are handled as in the :mod:`halfstar.llm` operators,
and extra columns pass through unchanged regardless of their names.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import decontamination, near_duplicates, packing, pseudonyms, quality
from halfstar.llm.corpus import read_table
from halfstar.llm.queries import SEQUENCE_TOKENS, get_pseudonym_key, require_private_key
from halfstar.llm.tokens import read_tokenizer_json
from halfstar.sources import files
from halfstar.sources.outputs import Outputs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop null, short, repetitive or heavily stripped documents."""

    def clean_and_filter(df: DataFrame) -> DataFrame:
        return quality.apply_quality_rules(df).filter("kept")

    return _apply_text_transform(docs, clean_and_filter)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the smallest ``doc_id``."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark phrase. An empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms. No rows are dropped."""
    return _apply_text_transform(
        docs, lambda df: pseudonyms.pseudonymise(df, get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    If ``output_dir`` is set, results are persisted there and an interrupted run resumes after its
    last completed stage. This requires a private pseudonym key, and a run cannot be resumed with a
    different key, tokenizer or input.
    """
    output_store = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    if output_dir:
        input_names = "documents.parquet", "benchmark.parquet"
        paths = [files.join(sf_dir, name) for name in input_names]
        key_fingerprint = _derive_key_fingerprint(
            require_private_key(spark), salt=files.fingerprint(spark, paths[0])
        )
        tokenizer_hash = hashlib.sha256(read_tokenizer_json(None).encode()).hexdigest()
        output_store.bind_to_inputs(
            *paths, key=key_fingerprint, tokenizer=tokenizer_hash
        )
    for name, stage in STAGES:
        docs = output_store.write_once(name, partial(stage, spark, docs, sf_dir))
    return docs


def _derive_key_fingerprint(key: str, salt: str) -> str:
    """Return a storable PBKDF2 hash that identifies the key but is expensive to brute-force."""
    return hashlib.pbkdf2_hmac("sha256", key.encode(), salt.encode(), 600_000).hex()


def _wrapped(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting other columns in a struct so they are not overwritten."""
    passthrough = F.struct("*").dropFields("text").alias("others")
    return docs.select("doc_id", "text", "source", passthrough)


def _restore_input_columns(
    result_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    overrides, passthrough = {"text": F.col("text"), **overrides}, F.col("others")
    return result_df.select(
        *(overrides.get(name, passthrough[name]).alias(name) for name in docs.columns)
    )


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    result_df = transform(_wrapped(docs))
    clean_text = F.col("clean_text")
    return _restore_input_columns(
        result_df, docs, text=clean_text, n_chars=F.length(clean_text).cast("long")
    )
