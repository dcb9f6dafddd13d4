"""DuckDB reference queries for the study jobs."""

from halfstar.plans.common_sql import (
    SPLITS,
    attach_all_effects,
    clamp,
    fit,
    rmse,
    unshrunk_scored,
)

_STRICT_METHODS = ("mean", "item", "user", "genre", "year", "hour")
_NULL_SKIPPING_METHODS = ("item_age", "user_tenure")
_RANKED_METHODS = ("mean", "item", "user", *_NULL_SKIPPING_METHODS)


def _method_error(method: str) -> str:
    rmse_condition = (
        f"count(by_{method}) = count(*)" if method in _STRICT_METHODS else "true"
    )
    return f"""SELECT '{method}' AS method, count(*) AS n_rows, count(by_{method}) AS n_scored,
        CASE WHEN {rmse_condition} THEN {rmse(f"by_{method}")} END AS rmse FROM rungs"""


def _squared_errors(
    candidate_expr: str, prediction_expr: str, source_table: str
) -> str:
    return f"""SELECT row_key, user_id, {candidate_expr}, pow({prediction_expr} - rating, 2) AS loss
    FROM {source_table} WHERE loss IS NOT NULL"""


def _loss_gaps(key: str, best_key_query: str) -> str:
    """Build the ``gaps`` CTE: mean loss above the best ``key``'s, with its standard error."""
    return f"""user_gaps AS (
    SELECT own.{key}, own.user_id, count(*) AS n, sum(own.loss - best.loss) AS total
    FROM losses own JOIN losses best USING (row_key) WHERE best.{key} = ({best_key_query}) GROUP BY ALL),
gaps AS (
    SELECT {key}, sum(n)::BIGINT AS n, any_value(mean) AS gap,
        sqrt(sum(pow(total - n * mean, 2)) * count(*) / nullif(count(*) - 1, 0)) / sum(n)
            AS std_error
    FROM (
        SELECT *, sum(total) OVER (PARTITION BY {key}) / sum(n) OVER (PARTITION BY {key}) AS mean
        FROM user_gaps)
    GROUP BY {key})"""


def study_ctes(films_table: str) -> str:
    """Build ``ladder``, ``curves``, ``regularized`` and ``final_error`` from the six split CTEs."""
    best_lambda_subquery = "(SELECT lam FROM curves WHERE is_best AND grid = 'narrow')"
    return f"""{unshrunk_scored("train", "test", films_table)},
ladder AS ({" UNION ALL ".join(map(_method_error, _STRICT_METHODS + _NULL_SKIPPING_METHODS))}),
grids AS (
    SELECT 'wide' AS grid, range AS grid_pos, range / 4 AS lam FROM range(41)
    UNION ALL SELECT 'narrow', range, 4 + range / 20 FROM range(41)),
{fit("sweep", "tune_fit", "(SELECT list(DISTINCT lam) FROM grids)")},
{attach_all_effects("swept", "sweep", "tune_eval")},
curves AS (
    SELECT *, rmse IS NOT NULL
        AND row_number() OVER (PARTITION BY grid ORDER BY rmse NULLS LAST, grid_pos) = 1 AS is_best
    FROM (
        SELECT grid, grid_pos, lam, count(b_d) AS n_scored, {rmse("mu + b_i + b_u + b_d")} AS rmse
        FROM grids LEFT JOIN swept USING (lam) GROUP BY ALL)),
{fit("tuned", "train", f"[coalesce({best_lambda_subquery}, 4.8)]")},
{attach_all_effects("tested", "tuned", "test")},
regularized AS (
    SELECT 'regularized' AS method, (SELECT lams[1] FROM tuned_mean) AS lam,
        count(b_d) AS n_scored, {rmse(clamp("mu + b_i + b_u + b_d"))} AS rmse
    FROM tested),
{fit("model", "dev")},
{attach_all_effects("validated", "model", "holdout")},
final_error AS (
    SELECT (SELECT mu FROM model_mean) AS mu, (SELECT count(*) FROM dev) AS n_fit,
        count(*) AS n_rows, count(pred) AS n_scored, {rmse("pred")} AS rmse
    FROM validated)"""


_STUDY = f"{SPLITS},\n{study_ctes('films')}"

PROFILE_DEV_SET = f"""
WITH {SPLITS}
SELECT 'rows' AS section, 0::DOUBLE AS x, count(*)::DOUBLE AS value FROM dev
UNION ALL SELECT 'users', 0, count(DISTINCT user_id) FROM dev
UNION ALL SELECT 'items', 0, count(DISTINCT item_id) FROM dev
UNION ALL SELECT 'rating', rating, count(*) / 1000 FROM dev GROUP BY rating
UNION ALL
SELECT 'activity', (n + 4) // 10 * 10, count(*)
FROM (SELECT count(*) AS n FROM dev GROUP BY user_id) WHERE n BETWEEN 10 AND 200 GROUP BY 2
"""

MODEL_LADDER = f"WITH {_STUDY} SELECT * FROM ladder"

TUNE_LAMBDA = f"WITH {_STUDY} SELECT * FROM curves"

TUNE_FINAL_LAMBDA = f"""
WITH {_STUDY}
SELECT *, rmse IS NOT NULL
    AND row_number() OVER (PARTITION BY grid ORDER BY rmse NULLS LAST, grid_pos) = 1 AS is_best
FROM (
    SELECT grid, grid_pos, lam, count(rating) AS n_rows, count(pred) AS n_scored,
        {rmse("pred")} AS rmse
    FROM grids LEFT JOIN swept USING (lam) GROUP BY ALL)
"""

LAMBDA_GAPS = f"""
WITH {_STUDY},
curve AS (SELECT * FROM curves WHERE grid = 'wide'),
losses AS ({_squared_errors("lam", "mu + b_i + b_u + b_d", "swept")}),
{_loss_gaps("lam", "SELECT lam FROM curve WHERE is_best")}
SELECT *, is_close AND lam = max(lam) OVER (PARTITION BY is_close) AS is_safest
FROM (
    SELECT lam, rmse, coalesce(n, 0) AS n_paired, gap, std_error, is_best,
        is_best OR coalesce(gap <= std_error, false) AS is_close
    FROM curve LEFT JOIN gaps USING (lam))
"""

_RANKING = """
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, method) AS rank
FROM (
    SELECT * FROM regularized
    UNION ALL
    SELECT method, NULL, n_scored, rmse FROM ladder WHERE method NOT IN ('genre', 'year', 'hour'))
"""

MODEL_COMPARISON = f"WITH {_STUDY} {_RANKING}"

_METHOD_LOSSES = [
    *(
        _squared_errors(f"'{name}' AS method", f"by_{name}", "rungs")
        for name in _RANKED_METHODS
    ),
    _squared_errors("'regularized'", clamp("mu + b_i + b_u + b_d"), "tested"),
]

METHOD_GAPS = f"""
WITH {_STUDY},
ranking AS ({_RANKING}),
losses AS ({" UNION ALL ".join(_METHOD_LOSSES)}),
{_loss_gaps("method", "SELECT method FROM ranking WHERE rank = 1")}
SELECT method, rank, rmse, coalesce(n, 0) AS n_paired, gap, std_error,
    coalesce(gap > 1.96 * std_error, false) AS is_worse
FROM ranking LEFT JOIN gaps USING (method)
"""

MODEL_FINAL = f"WITH {_STUDY} SELECT * FROM final_error"
