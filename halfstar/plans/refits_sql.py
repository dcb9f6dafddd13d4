"""DuckDB reference queries for the model drift and promotion jobs."""

from halfstar.plans.common_sql import FEED, STORED, attach, clamp, fit, rmse


def _effect_levels(model: str, train_table: str) -> str:
    return f"""{fit(model, train_table)},
{model} AS (
    SELECT 'b_i' AS effect, item_id AS level, item_n AS n, b_i AS b FROM {model}_items
    UNION ALL SELECT 'b_u', user_id, user_n, b_u FROM {model}_users
    UNION ALL SELECT 'b_f', item_age, age_n, b_f FROM {model}_ages
    UNION ALL SELECT 'b_d', user_tenure, tenure_n, b_d FROM {model}_tenures
    UNION ALL SELECT 'mu', 0, count(*), avg(rating) FROM {train_table} HAVING count(*) > 0)"""


def _serving_error(model: str, train_table: str) -> str:
    return f"""{fit(model, train_table)}, {attach(f"{model}_asked", model, "withheld")},
{model}_error AS (
    SELECT '{model}' AS model, (SELECT count(*) FROM {train_table}) AS n_fit, count(*) AS n_rows,
        count(*) - count(b_i + b_u) AS n_cold,
        {rmse(clamp("mu + coalesce(list_sum([b_i, b_u, b_f, b_d]), 0)"))} AS rmse
    FROM {model}_asked
    LEFT JOIN {model}_ages ON item_first IS NOT NULL
        AND item_age = floor(greatest(ts - item_first, 0) / 2592000)
    LEFT JOIN {model}_tenures ON user_first IS NOT NULL
        AND user_tenure = floor(sqrt(greatest(ts - user_first, 0) / 2592000)))"""


REFIT_DRIFT = f"""
WITH {STORED}, {FEED},
everything AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM feed),
{_effect_levels("saved", "stored")}, {_effect_levels("refit", "everything")},
changes AS (
    SELECT effect, saved.b AS old_b, refit.b AS new_b, refit.n, new_b - old_b AS shift
    FROM saved FULL JOIN refit USING (effect, level))
SELECT effect, count(shift) AS n_common, count(new_b) - count(shift) AS n_added,
    count(old_b) - count(shift) AS n_dropped, avg(shift) AS mean_shift,
    sqrt(avg(shift * shift)) AS rms_shift, max(abs(shift)) AS max_abs_shift,
    sqrt(sum(n * pow(new_b - coalesce(old_b, 0), 2)) / sum(n)) AS row_rms_shift
FROM (SELECT unnest(['mu', 'b_i', 'b_u', 'b_f', 'b_d']) AS effect)
LEFT JOIN changes USING (effect) GROUP BY effect
"""

REFIT_AND_PROMOTE = f"""
WITH {STORED}, {FEED},
withheld AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (ORDER BY received_at DESC, event_id DESC)
        <= (count(*) OVER () + 9) // 10),
enlarged AS (
    SELECT * FROM stored UNION ALL BY NAME SELECT * FROM feed ANTI JOIN withheld USING (event_id)),
{_serving_error("current", "stored")}, {_serving_error("candidate", "enlarged")}
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, model DESC) = 1 AS published
FROM (FROM current_error UNION ALL FROM candidate_error)
"""
