"""DuckDB reference queries for the rater screening and user deletion jobs."""

from halfstar.plans.common_sql import MODEL, STORED
from halfstar.plans.serving_sql import UPSERT_RATINGS

SCREEN_RATERS = f"""
WITH {STORED},
judged AS (
    SELECT *, (sum(deviation) OVER item - sum(deviation) OVER pair)
        / (count(*) OVER item - count(*) OVER pair + 4.8) AS consensus
    FROM (SELECT *, rating - avg(rating) OVER () AS deviation,
            count(*) OVER (PARTITION BY user_id, rating) AS alike
        FROM stored)
    WINDOW item AS (PARTITION BY item_id), pair AS (PARTITION BY item_id, user_id))
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
    max(alike) / count(*) AS top_share,
    CASE WHEN n_items >= 20 AND least(stddev_pop(rating), stddev_pop(consensus)) >= 1e-6
        THEN corr(rating, consensus) END AS agreement,
    CASE WHEN n_items < 20 THEN 'too_few' WHEN top_share >= 0.75 THEN 'flat'
        WHEN round(agreement, 9) < 0 THEN 'contrary' ELSE 'ok' END AS verdict
FROM judged GROUP BY user_id
"""

_IS_DELETED = "EXISTS (FROM deletion_requests d WHERE d.user_id = r.user_id) AS gone"
_COUNTS = "count(*) FILTER (NOT gone) AS n, count(*) FILTER (gone) AS n_removed"
_RESIDUALS = {
    ("b_i", "item_id"): "rating - (SELECT avg(rating) FROM fitted WHERE NOT gone)",
    ("b_u", "user_id"): "rating - mu - b_i",
    ("b_f", "item_age"): "residual",
    ("b_d", "user_tenure"): "residual - b_f",
}

FORGET_USERS = f"""
WITH {MODEL},
fitted AS (SELECT *, {_IS_DELETED} FROM model_4 r),
latest AS (SELECT *, {_IS_DELETED} FROM ({UPSERT_RATINGS}) r)
SELECT 'mu' AS effect, 0::BIGINT AS level, {_COUNTS}, avg(rating) FILTER (NOT gone) AS b FROM fitted
UNION ALL SELECT 'current', 0, {_COUNTS}, avg(rating) FILTER (NOT gone) FROM latest
""" + "\n".join(
    f"""UNION ALL SELECT '{name}', {key}, {_COUNTS}, sum({residual}) FILTER (NOT gone) / (n + 4.8)
    FROM fitted GROUP BY {key} HAVING n > 0"""
    for (name, key), residual in _RESIDUALS.items()
)
