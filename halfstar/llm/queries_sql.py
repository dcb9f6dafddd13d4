"""DuckDB SQL reference implementations of :mod:`halfstar.llm.queries`, not optimised for scale."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([words[i + 1:i + 3] FOR i IN range(len(words) - 2)]) AS content
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 3)) AS position
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(
        regexp_replace(lower(line), '[1-9]', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line FROM documents)
),
line_sets AS (
    SELECT doc_id, source,
           md5(list_sort(list_distinct(list_append(list(normal), [])))::VARCHAR) AS digest
    FROM lines JOIN documents USING (doc_id) GROUP BY doc_id, source
),
hosts AS (
    SELECT source AS host, count(DISTINCT digest) AS host_documents FROM line_sets GROUP BY source
),
counted AS (
    SELECT lines.*, count(DISTINCT digest) OVER (PARTITION BY source, normal)
        > greatest(5, 0.001 * host_documents) AS removed
    FROM lines JOIN line_sets USING (doc_id) JOIN hosts ON source IS NOT DISTINCT FROM host
    WHERE len(normal) > 0
),
line_figures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(len(normal)) FILTER (removed) AS n_removed_words
    FROM counted GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * coalesce(n_repeat_words, 0) > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(n_removed_words, 0) <= n_words AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
FROM words LEFT JOIN repeats USING (doc_id) LEFT JOIN line_figures USING (doc_id)
"""

_LOWER_CASE = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_TERMS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS width FROM benchmark),
phrases AS (
    SELECT item_id::VARCHAR AS item_id, width,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS content
    FROM items WHERE width > 0
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS content
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM phrases)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
        FROM windows JOIN phrases USING (content)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def _crc32_sql(text: str) -> str:
    """Build SQL for a bitwise CRC32 of a text's UTF-8 bytes. 3988292384 is the reversed polynomial."""
    bit = (
        f"(('0x' || substring(hex({text}), i // 8 * 2 + 1, 2))::BIGINT >> (i % 8)) & 1"
    )
    return f"""xor(4294967295, list_reduce(
        [{bit} FOR i IN range(8 * strlen({text}))],
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295))"""


IMPORTANCE_DRAW = f"""
WITH words AS (
    SELECT doc_id, unnest({_TERMS}) AS word FROM documents
    UNION ALL SELECT NULL, unnest({_TERMS}) FROM benchmark
),
features AS (
    FROM words
    JOIN (SELECT word, {_crc32_sql("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words))
    USING (word)
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count(doc_id)::DOUBLE AS s, count(*) - s AS t FROM features GROUP BY 1)
),
weights AS (
    SELECT doc_id, count(gain) AS n_features,
           coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
),
scores AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM weights
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10
)
FROM scores LEFT JOIN drawn USING (doc_id)
"""

# The columns of whitened_components that do not depend on eigenvectors, one row per vector.
GRID_DEVIATIONS = """
WITH entries AS (
    SELECT vec_id, count(*) OVER () AS n, generate_subscripts(embedding, 1) AS dimension,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings
    WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
)
SELECT vec_id, n, sum(gap * gap)::BIGINT AS deviation
FROM (SELECT *, n * x - sum(x) OVER (PARTITION BY dimension) AS gap FROM entries)
GROUP BY ALL
"""

# The columns of language_model_scores that can be derived from unigram counts alone.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, {_crc32_sql("doc_id::VARCHAR")} % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       fsum(log10((coalesce(c, 0) + 0.1::DOUBLE)
           / (SELECT coalesce(sum(c), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
