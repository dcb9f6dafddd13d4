"""Queries that run each corpus operator on a full table in ``sf_dir`` with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import (
    decontamination,
    extraction,
    language_model,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeats,
    resampling,
    sharding,
    tokens,
    toxicity,
    whitening,
)
from halfstar.llm.corpus import read_table, sanitize_text, expand_struct
from halfstar.llm.quantising import Quantiser

SEQUENCE_TOKENS = 2048
N_SHARDS = 24
TOXIC_FROM = 0.7
N_COMPONENTS = 32

# Quantise embeddings to integers so that their sums and distances are exact.
GRID = Quantiser(steps=64, offset=1_000_000)

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.halfstar.pseudonyms.secret"
PUBLIC_KEY = "halfstar"


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words and its deduplicated text."""
    return repeats.remove_repeated_passages(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        "repeated_spans",
        F.col("clean_text").alias("text"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and ``kept`` flag."""
    return quality.apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_hash_bucket(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    return extraction.extract_text(pages, extraction.fit_extractor(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_duplicates.with_duplicate_classes(
        read_table(spark, sf_dir, "documents")
    ).select("doc_id", "class_id", "class_size", "is_representative")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those longer than a training sequence."""
    return tokens.count_tokens(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    docs = read_table(spark, sf_dir, "documents")
    return pseudonyms.pseudonymise(docs, get_pseudonym_key(spark)).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        "n_replaced",
        F.array_join(F.map_keys("replaced"), ",").alias("kinds"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each chunk's position."""
    return packing.pack_documents(
        read_table(spark, sf_dir, "documents"), SEQUENCE_TOKENS
    )


def importance_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those in the 10% sample."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return resampling.importance_resample(docs, benchmark).drop("n_words")


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each valid embedding onto 32 whitened principal components, with fit diagnostics."""
    vector = F.col("embedding")
    embeddings_df = read_table(spark, sf_dir, "embeddings").filter(GRID.covers(vector))
    model = whitening.fit_whitening(embeddings_df, N_COMPONENTS, prepare=GRID)
    valid_df = embeddings_df.filter(whitening.is_valid_vector(vector, model.dimension))
    whitened = whitening.project_vector(model, vector)
    deviation = GRID.deviation(valid_df, model.n)
    return (
        expand_struct(
            valid_df, F.struct(whitened.alias("whitened"), deviation.alias("deviation"))
        )
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained)[F.col("place")].alias("explained"),
            F.lit(whitening.identity_error(embeddings_df, model)).alias(
                "identity_error"
            ),
        )
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability, holding 10% out of training for evaluation."""
    token_blocks = language_model.tokenise(
        read_table(spark, sf_dir, "documents"), ~_in_hash_bucket(0, 10)
    )
    model = language_model.fit_language_model(token_blocks)
    return model.score(token_blocks).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.scorer.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured key, or a public default that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset: pseudonyms are not private", KEY_SETTING
        )
    return key or PUBLIC_KEY


def require_private_key(spark: SparkSession) -> str:
    """Return the configured key for runs that save output. Raise if it is unset or the default."""
    key = spark.conf.get(KEY_SETTING, None)
    if key in (None, "", PUBLIC_KEY):
        raise ValueError(
            f"set {KEY_SETTING} to a key of your own before saving pseudonyms"
        )
    return key


def _in_hash_bucket(bucket: int, n_buckets: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` falls in the given bucket. Null IDs never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_buckets
    ).eqNullSafe(bucket)
