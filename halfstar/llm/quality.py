"""Text quality metrics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark expressions, so no Python runs on the executors. Metrics are computed per
row. Line frequencies are counted by shuffling line hashes rather than the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.llm.corpus import attach, document_key, sanitize_text, expand_struct
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate only if it exceeds both ``max_line_documents`` and ``max_line_share``. The
    count avoids false positives on small hosts, and the share ignores chance repeats on large ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.001
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add quality metrics, the text with boilerplate lines removed, and a ``kept`` flag.

    Words are split on ASCII whitespace. Metrics are computed on the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words in a trigram that occurs more than once). ``base_failed`` flags
    text that is too short or too repetitive. ``clean_text`` omits the ``n_removed_lines`` lines
    detected by :func:`find_boilerplate_lines`, and ``depleted`` flags documents where
    ``n_removed_words`` is too large a share of the words. ``kept`` is true if neither flag is set.

    Null or empty text has zero metrics, fails the checks and is left unchanged. Documents with a
    null host are grouped as one host. A value exactly at a threshold passes.
    """
    hashed_lines_df = _hash_lines(docs, host_col)
    exploded_lines_df = hashed_lines_df.select(
        "doc", F.posexplode("lines").alias("number", "line")
    ).select("doc", "line.line_key", F.struct("number", "line.n_words").alias("line"))
    removed_lines_df = materialize(
        lookup(
            exploded_lines_df,
            _aggregate_boilerplate(hashed_lines_df, thresholds).select("line_key"),
            "line_key",
            "left_semi",
        )
        .groupBy("doc")
        .agg(F.collect_set("line").alias("lines"))
        .select(
            "doc",
            F.sort_array("lines.number").alias("removed_lines"),
            F.aggregate(
                "lines.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_removed_words"),
        )
    )
    metrics_df = attach(
        expand_struct(docs, _quality_metrics(sanitize_text())),
        removed_lines_df,
        host_col,
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        }
    )
    n_words = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    too_much_boilerplate = (
        100 * F.col("n_removed_words") > thresholds.max_removed_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "n_removed_lines": F.size("removed_lines").cast("long"),
            "clean_text": _remove_lines(F.col("text"), F.col("removed_lines")),
            "base_failed": base_failed,
            "depleted": too_much_boilerplate,
            "kept": ~base_failed & ~too_much_boilerplate,
        }
    )


def find_boilerplate_lines(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``(host, line_key, n_documents, host_documents)`` for lines above both thresholds.

    Lines are normalised by lowercasing, replacing every digit with 0 and collapsing whitespace.
    Blank lines are never boilerplate. Within a host, documents with the same set of lines count
    once, e.g. exact copies or pages that differ only in a counter. These are left to
    deduplication, and would otherwise all be flagged as ``depleted``.
    """
    return _aggregate_boilerplate(_hash_lines(docs, host_col), thresholds)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Compute the hash and word count of each line in each document. The hash includes the host."""

    def build_line_struct(words: Column) -> Column:
        line_key = F.xxhash64(F.col(host_col), words)
        return F.struct(line_key.alias("line_key"), F.size(words).alias("n_words"))

    lines = F.split(F.regexp_replace(F.lower(sanitize_text()), "[1-9]", "0"), "\n")
    return materialize(
        docs.select(
            document_key(host_col),
            F.col(host_col).alias("host"),
            F.transform(
                lines, lambda line: _let(_words(line), build_line_struct)
            ).alias("lines"),
        )
    )


def _aggregate_boilerplate(
    hashed_lines_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    line_keys = F.array_distinct(
        F.filter("lines", lambda line: line.n_words > 0).line_key
    )
    line_sets_df = hashed_lines_df.select("host", F.sort_array(line_keys).alias("keys"))
    host_counts_df = line_sets_df.groupBy("host").agg(
        F.count_distinct(F.xxhash64("keys")).alias("host_documents")
    )
    frequent_lines_df = (
        line_sets_df.distinct()
        .select("host", F.explode("keys").alias("line_key"))
        .groupBy("host", "line_key")
        .agg(row_count().alias("n_documents"))
        .filter(F.col("n_documents") > thresholds.max_line_documents)
    )
    exceeds_max_share = F.col("n_documents") > thresholds.max_line_share * F.col(
        "host_documents"
    )
    return lookup(frequent_lines_df, host_counts_df, "host", "inner", exceeds_max_share)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_indices) > 0, _let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _quality_metrics(text: Column) -> Column:
    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": _let(lines, count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return _let(_words(text), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs, with the hash in the high 32 bits and the position in the
    low 32. Only the few that share a hash are built as strings and sorted again to rule out
    collisions, so the count is exact and takes ``O(n log n)`` time.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + k] for k in range(REPEAT_WINDOW)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def build_ngram_struct(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_hash_and_position), lambda key: F.shiftright(key, 32)
    )
    repeated_ngrams = _filter_duplicates_by_key(
        F.transform(candidates, build_ngram_struct), lambda ngram: ngram.words
    )
    covered_positions = F.transform(
        repeated_ngrams.start,
        lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key_fn(value) == key_fn(F.get(sorted_values, i - 1)))
            | (key_fn(value) == key_fn(F.get(sorted_values, i + 1))),
        )

    return _let(F.sort_array(values), filter_adjacent_duplicates)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]
