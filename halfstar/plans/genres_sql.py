"""DuckDB reference queries for the per-genre models."""

from halfstar.plans.common_sql import BASIC_SCORED, ITEM_GENRES, clamp


def _with_mean_effect(key: str) -> str:
    """Build the ``corrected`` CTE: scored rows with the per-``key`` effect averaged over their genres."""
    return f"""{BASIC_SCORED}, {ITEM_GENRES},
effects AS (
    SELECT {key}, sum(residual) / (count(*) + 4.8) AS b
    FROM model_rows JOIN item_genres USING (item_id) GROUP BY ALL),
corrected AS (
    SELECT row_key, user_id, item_id, rating, mu + b_i + b_u AS base, count(genre) AS n_genres,
        avg(coalesce(b, 0)) AS correction
    FROM scored LEFT JOIN item_genres USING (item_id) LEFT JOIN effects USING ({key})
    GROUP BY ALL)"""


MODEL_SINGLE_GENRES = f"""
WITH {_with_mean_effect("genre")}
SELECT row_key, user_id, item_id, rating, n_genres, correction AS b_g,
    {clamp("base + correction")} AS pred
FROM corrected
"""

MODEL_USER_GENRE = f"""
WITH {_with_mean_effect("user_id, genre")}
SELECT row_key, user_id, item_id, rating, correction AS b_ug, {clamp("base + correction")} AS pred
FROM corrected
"""
