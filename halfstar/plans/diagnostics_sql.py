"""DuckDB reference queries for the diagnostic jobs."""

from halfstar.plans.common_sql import (
    BASIC_SCORED,
    FALLBACK_PREDICTION,
    FINAL_SCORED,
    WARM,
    attach,
    clamp,
    fit,
    rmse,
)

EXPLAIN_PREDICTIONS = f"""
WITH {FINAL_SCORED}
SELECT row_key, user_id, item_id, rating, item_age, user_tenure, b_i, b_u, b_f, b_d, raw_pred, pred
FROM scored
"""

CLAMP_IMPACT = f"""
WITH {FINAL_SCORED}
SELECT count(raw_pred) AS n_scored, count(*) FILTER (raw_pred < 0) AS n_below,
    count(*) FILTER (raw_pred > 5) AS n_above, min(raw_pred) AS min_raw, max(raw_pred) AS max_raw,
    {rmse("raw_pred")} AS rmse_raw, {rmse("pred")} AS rmse_clamped
FROM scored
"""

ERROR_BY_RATING = f"""
WITH {FINAL_SCORED}
SELECT rating, count(*) AS n_rows, count(pred) AS n_scored, {rmse("pred")} AS rmse_skipping,
    CASE WHEN n_scored = n_rows THEN rmse_skipping END AS rmse_strict
FROM scored GROUP BY rating
"""

EFFECT_ABLATION = f"""
WITH {FINAL_SCORED},
subsets AS (
    SELECT range AS subset, range & 1 > 0 AS use_b_i, range & 2 > 0 AS use_b_u,
        range & 4 > 0 AS use_b_f, range & 8 > 0 AS use_b_d
    FROM range(16)),
sums AS (
    SELECT *, mu + use_b_i::INT * b_i + use_b_u::INT * b_u + use_b_f::INT * b_f
        + use_b_d::INT * b_d AS total
    FROM subsets
    LEFT JOIN (SELECT *, unnest(range(16)) AS subset FROM scored WHERE pred IS NOT NULL)
        USING (subset))
SELECT use_b_i, use_b_u, use_b_f, use_b_d, count(total) AS n_rows, {rmse(clamp("total"))} AS rmse
FROM sums GROUP BY ALL
"""

_TERMS = ("mu", "b_i", "b_u", "b_f", "b_d")

EFFECT_SIGNIFICANCE = f"WITH {FINAL_SCORED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS effect, count(*) AS n_rows, avg(gain) AS mean_gain,
        stddev_samp(gain) / sqrt(count(*)) AS std_error
    FROM (
        SELECT rating - ({" + ".join(_TERMS[:position])}) AS miss,
            pow(miss, 2) - pow(miss - {name}, 2) AS gain
        FROM scored WHERE pred IS NOT NULL)"""
    for position, name in enumerate(_TERMS[1:], start=1)
)

ANCHOR_COMPARISON = f"""
WITH {FINAL_SCORED},
from_training AS (
    SELECT rating, {clamp("mu + b_i + b_u + b_f + b_d")} AS pred
    FROM scored_basic
    LEFT JOIN model_ages a ON a.item_age = floor(greatest(ts - item_first, 0) / 2592000)
    LEFT JOIN model_tenures t
        ON t.user_tenure = floor(sqrt(greatest(ts - user_first, 0) / 2592000)))
SELECT 'scored' AS anchor, count(*) AS n_rows, count(pred) AS n_scored, {rmse("pred")} AS rmse
FROM scored
UNION ALL SELECT 'training', count(*), count(pred), {rmse("pred")} FROM from_training
"""

COLD_START_EVALUATION = f"""
WITH {BASIC_SCORED}, {attach("everyone", "model", "probe")}
SELECT CASE WHEN b_u IS NULL AND b_i IS NULL THEN 'both_new' WHEN b_u IS NULL THEN 'new_user'
        WHEN b_i IS NULL THEN 'new_item' ELSE 'warm' END AS segment,
    count(*) AS n_rows, {rmse(FALLBACK_PREDICTION)} AS rmse, {rmse("mu")} AS rmse_mean
FROM everyone GROUP BY ALL
"""

ERROR_BY_SUPPORT = f"""
WITH {WARM}, {fit("model", "stored", "[0, 4.8]")}, {attach("scored", "model", "warm")}
SELECT kind, pow(2, floor(log2(n + 0.5)))::BIGINT AS support, count(*) FILTER (lam = 0) AS n_rows,
    {rmse("CASE WHEN lam = 0 THEN mu + b_i + b_u END")} AS rmse_plain,
    {rmse("CASE WHEN lam > 0 THEN mu + b_i + b_u END")} AS rmse_shrunk
FROM (SELECT *, unnest(['item', 'user']) AS kind, unnest([item_n, user_n]) AS n FROM scored)
GROUP BY ALL
"""

PREDICTION_CALIBRATION = f"""
WITH {BASIC_SCORED}
SELECT floor(2 * round(pred, 9))::BIGINT AS bin, count(*) AS n_rows, avg(pred) AS mean_pred,
    avg(rating) AS mean_rating, {rmse("pred")} AS rmse
FROM scored GROUP BY 1
"""

RANKING_QUALITY = f"""
WITH {BASIC_SCORED}
SELECT user_id, count(*) AS n_rows,
    sum(rating / log2(predicted + 1)) FILTER (predicted <= 10) AS dcg,
    dcg / nullif(sum(rating / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY round(b_i, 9) DESC, row_key) AS predicted,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
    FROM scored)
GROUP BY user_id
"""
