"""Helpers for building small test corpora. All text is synthetic."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc _doc n_words N_HIT kept clean_text removed_lines repeated_spans rank cell size shard slot "
    "group node label class_id score n_tokens n_replaced length others contaminated order a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break em\x85next\x1cfile \x00 nul",
    "İstanbul ΟΔΟΣ straße café café 東京 😀😀 it's IT'S ''s 3½",
    "line\r\nline\r\nline\n\n\n line \nline",
]


def words(n: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    """Return ``n`` random lowercase words drawn from a vocabulary of the given size."""
    rng = Random(seed)
    return [_encode_word(rng.randrange(vocabulary)) for _ in range(n)]


def random_text(n: int, seed: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(n, seed, vocabulary))


def _encode_word(word_id: int) -> str:
    return (_encode_word(word_id // 26) if word_id >= 26 else "") + ascii_lowercase[
        word_id % 26
    ]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with unusual and very long texts, null and extreme ids, and duplicate rows and ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_text(120_000, 900), "x" * 20_000], first_id)
    )
    rows += [(None, random_text(70, 901)), (None, random_text(70, 902)), (None, None)]
    rows += [(-(2**63), random_text(70, 903)), (2**63 - 1, random_text(70, 903))]
    return [*rows, *[(-1, random_text(70, 904))] * 3, (-1, random_text(70, 905))]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def make_document_table(rows: list[tuple]) -> pa.Table:
    records = [dict(zip(["doc_id", "text", "source"], row)) for row in rows]
    return pa.Table.from_pylist(
        [r | {"n_chars": len(r["text"] or "")} for r in records], DOCUMENT_SCHEMA
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even with nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders documents by id, nulls first."""
    return row[0] is not None, row[0]
