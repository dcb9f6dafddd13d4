"""Corpus table schemas and the document key used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources import files
from halfstar.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

DOC_FIELD = "doc struct<doc_id: bigint, content: bigint>"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(corpus_dir, f"{name}.parquet")
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null text to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(*content_cols: str) -> Column:
    """Build the ``doc`` key: the id plus a content hash to distinguish texts that share an id."""
    fingerprint = F.xxhash64("text", *content_cols).alias("content")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), fingerprint).alias(
        "doc"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc, text)`` for every row."""
    return docs.select(document_key(), sanitize_text().alias("text"))


def attach(docs: DataFrame, results_df: DataFrame, *content_cols: str) -> DataFrame:
    """Left join ``results_df`` onto ``docs`` by the ``doc`` key. Unmatched rows get nulls."""
    join_key = unique_column_name("doc", docs)
    result_cols = [name for name in results_df.columns if name != "doc"]
    keyed_df = docs.withColumn(join_key, document_key(*content_cols)).drop(*result_cols)
    return keyed_df.join(
        results_df.withColumnRenamed("doc", join_key), join_key, "left"
    ).drop(join_key)


def only(docs: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc`` key is in ``included_df``; see :func:`without`."""
    return _join_on_document_key(docs, included_df, "left_semi")


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc`` key is not in ``excluded_df``.

    The keys are materialized first so that Spark knows their size. If they are small enough to
    broadcast, no text is shuffled.
    """
    return _join_on_document_key(docs, excluded_df, "left_anti")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column.

    The fields are produced by a generator, which blocks predicate pushdown, so a downstream filter
    on a field cannot cause the struct to be evaluated twice.
    """
    fields = F.inline(F.array(struct))
    new_cols = df.select(fields).columns
    replaced_cols = {name.lower() for name in new_cols}
    passthrough_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in replaced_cols
    ]
    return df.select(*(f"`{name}`" for name in passthrough_cols), fields)


def unique_column_name(name: str, df: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def _join_on_document_key(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name("doc", docs)
    keys_df = materialize(filter_df.select(F.col("doc").alias(join_key)))
    return docs.join(keys_df, document_key() == F.col(join_key), how)
