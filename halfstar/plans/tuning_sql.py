"""DuckDB queries for the tuning jobs. Each refits the model from scratch per configuration."""

from halfstar.plans.common_sql import (
    BASIC_SCORED,
    FALLBACK_PREDICTION,
    STORED,
    WARM,
    YEAR,
    clamp,
    effect,
    rmse,
)

_BIN_WIDTHS = "unnest([1, 7, 30, 365])::BIGINT"


def _with_elapsed_bins(table: str) -> str:
    return f"""SELECT *,
        floor((ts - min(ts) OVER (PARTITION BY item_id)) / (86400 * age_days)) AS age,
        floor(sqrt((ts - min(ts) OVER (PARTITION BY user_id)) / (86400 * tenure_days))) AS tenure
    FROM (SELECT *, {_BIN_WIDTHS} AS tenure_days FROM (SELECT *, {_BIN_WIDTHS} AS age_days FROM {table}))"""


def _refit_per_setting(group_col: str, item_lam: str, user_lam: str) -> str:
    """Build the ``scored`` CTE: ``judged`` joined to effects fitted on ``fitting`` per group."""
    return f"""
with_mean AS (SELECT *, avg(rating) OVER (PARTITION BY {group_col}) AS mu FROM fitting),
with_item AS (
    SELECT *, {effect("rating - mu", f"{group_col}, item_id", item_lam)} AS b_i FROM with_mean),
with_user AS (
    SELECT *, {effect("rating - mu - b_i", f"{group_col}, user_id", user_lam)} AS b_u FROM with_item),
scored AS (
    SELECT * FROM judged
    JOIN (SELECT {group_col}, count(*) AS n_fit, any_value(mu) AS mu FROM with_mean GROUP BY ALL)
        USING ({group_col})
    LEFT JOIN (SELECT {group_col}, item_id, any_value(b_i) AS b_i FROM with_item GROUP BY ALL)
        USING ({group_col}, item_id)
    LEFT JOIN (SELECT {group_col}, user_id, any_value(b_u) AS b_u FROM with_user GROUP BY ALL)
        USING ({group_col}, user_id))"""


BIN_WIDTH_SWEEP = f"""
WITH {BASIC_SCORED},
with_age AS (
    SELECT *, {effect("residual", "age_days, tenure_days, age")} AS b_f
    FROM ({_with_elapsed_bins("model_rows")})),
ages AS (SELECT age_days, tenure_days, age, any_value(b_f) AS b_f FROM with_age GROUP BY ALL),
tenures AS (
    SELECT age_days, tenure_days, tenure, sum(residual - b_f) / (count(*) + 4.8) AS b_d
    FROM with_age GROUP BY ALL)
SELECT age_days, tenure_days, count(rating) AS n_rows,
    count(rating) FILTER (b_f IS NULL OR b_d IS NULL) AS n_unseen,
    {rmse(clamp("mu + b_i + b_u + coalesce(b_f, 0) + coalesce(b_d, 0)"))} AS rmse
FROM (SELECT *, {_BIN_WIDTHS} AS tenure_days FROM (SELECT {_BIN_WIDTHS} AS age_days))
LEFT JOIN ({_with_elapsed_bins("scored")}) USING (age_days, tenure_days)
LEFT JOIN ages USING (age_days, tenure_days, age)
LEFT JOIN tenures USING (age_days, tenure_days, tenure)
GROUP BY ALL
"""

LAMBDA_PAIR_GRID = f"""
WITH {WARM},
fitting AS (SELECT user_id, item_id, rating, unnest(range(121)) AS pair FROM stored),
judged AS (SELECT *, unnest(range(121)) AS pair FROM warm),
{_refit_per_setting("pair", "pair // 11", "pair % 11")}
SELECT *, rmse IS NOT NULL
    AND row_number() OVER (ORDER BY rmse NULLS LAST, lam_item, lam_user) = 1 AS is_best
FROM (
    SELECT pair // 11 AS lam_item, pair % 11 AS lam_user, count(rating) AS n_rows,
        {rmse("mu + b_i + b_u")} AS rmse
    FROM range(121) AS pairs(pair) LEFT JOIN scored USING (pair) GROUP BY ALL)
"""

CROSS_VALIDATE_LAMBDA = f"""
WITH {STORED},
copies AS (SELECT *, (row_key % 5 + 5) % 5 AS own_fold, unnest(range(55)) AS run FROM stored),
fitting AS (SELECT * FROM copies WHERE own_fold != run // 11),
judged AS (SELECT * FROM copies WHERE own_fold = run // 11),
{_refit_per_setting("run", "run % 11", "run % 11")},
folds AS (
    SELECT run // 11 AS fold, run % 11 AS lam, count(b_i + b_u) AS n_scored,
        {rmse("mu + b_i + b_u")} AS rmse
    FROM range(55) AS runs(run) LEFT JOIN scored USING (run) GROUP BY ALL),
pooled AS (SELECT run % 11 AS lam, {rmse("mu + b_i + b_u")} AS cv_rmse FROM scored GROUP BY ALL)
SELECT * FROM folds LEFT JOIN pooled USING (lam)
"""

YEARLY_BACKTEST = f"""
WITH {STORED},
judged AS (SELECT *, {YEAR} AS rating_year FROM stored),
fitting AS (
    SELECT * FROM stored JOIN (SELECT DISTINCT rating_year FROM judged) ON {YEAR} < rating_year),
{_refit_per_setting("rating_year", "4.8", "4.8")}
SELECT rating_year, n_fit, count(*) AS n_rows, count(b_i + b_u) AS n_warm,
    {rmse(FALLBACK_PREDICTION)} AS rmse, {rmse(clamp("mu + b_i + b_u"))} AS rmse_warm
FROM scored GROUP BY ALL
"""
