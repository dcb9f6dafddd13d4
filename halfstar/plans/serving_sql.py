"""DuckDB reference queries for the serving jobs."""

from halfstar.plans.common_sql import FEED, MODEL, PROBE, STORED, attach, clamp


def _score_as_requests(cte_name: str, source_table: str) -> str:
    """Build CTEs that score ``source_table`` as requests, adding ``pred`` and ``n_effects``."""
    return f"""{attach(f"{cte_name}_basic", "model", source_table)},
{cte_name} AS (
    SELECT r.*, list_count([b_i, b_u, b_f, b_d]) AS n_effects,
        mu + coalesce(list_sum([b_i, b_u, b_f, b_d]), 0) AS total, {clamp("total")} AS pred,
        coalesce(pow(10, floor(log10(item_n))), 0)::BIGINT AS item_support,
        coalesce(pow(10, floor(log10(user_n))), 0)::BIGINT AS user_support
    FROM {cte_name}_basic r
    LEFT JOIN model_ages ON ts - item_first IS NOT NULL
        AND item_age = floor(greatest(ts - item_first, 0) / 2592000)
    LEFT JOIN model_tenures ON ts - user_first IS NOT NULL
        AND user_tenure = floor(sqrt(greatest(ts - user_first, 0) / 2592000)))"""


BATCH_SCORE_REQUESTS = f"""
WITH {MODEL}, {_score_as_requests("requests", "score_requests")}
SELECT request_id, user_id, item_id, n_effects, pred FROM requests
"""

PREDICTION_INTERVALS = f"""
WITH {MODEL}, {PROBE}, {_score_as_requests("requests", "score_requests")}, {_score_as_requests("withheld", "probe")},
groups AS (
    SELECT item_support, user_support, count(*) AS n, list_sort(list(abs(pred - rating))) AS errors
    FROM withheld GROUP BY ALL)
SELECT request_id, user_id, item_id, item_support, user_support, pred,
    coalesce(n, 0) AS n_calibration, coalesce(errors[(9 * (n + 1) + 9) // 10], 5) AS margin,
    {clamp("pred - margin")} AS pred_low, {clamp("pred + margin")} AS pred_high
FROM requests LEFT JOIN groups USING (item_support, user_support)
"""

UPSERT_RATINGS = f"""
WITH {STORED}, {FEED}
SELECT user_id, item_id, rating, ts, source
FROM (
    SELECT *, 'stored' AS source FROM stored
    UNION ALL BY NAME SELECT *, 'feed' AS source FROM feed)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC NULLS LAST, row_key DESC) = 1
"""

FOLD_IN_USERS = f"""
WITH {MODEL}, {FEED},
everything AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM feed),
{attach("attached", "model", "everything")}
SELECT user_id, count(row_key) AS n_stored, count(event_id) AS n_new,
    sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 4.8) AS b_u
FROM attached GROUP BY user_id
"""
