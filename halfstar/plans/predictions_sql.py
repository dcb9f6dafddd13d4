"""DuckDB reference queries for the per-method prediction jobs."""

from halfstar.plans.common_sql import FINAL_SCORED, WARM, clamp, unshrunk_scored

_BASE_SELECT = f"""
WITH {WARM}, {unshrunk_scored("stored", "warm")}
SELECT row_key, user_id, item_id, rating"""

MODEL_MEAN = f"{_BASE_SELECT}, by_mean AS pred FROM rungs"

MODEL_ITEM = f"{_BASE_SELECT}, mu, by_item AS pred FROM rungs"

MODEL_USER = f"{_BASE_SELECT}, by_user AS pred FROM rungs"

MODEL_GENRE = f"{_BASE_SELECT}, b_g, by_genre AS pred FROM rungs"

MODEL_YEAR = f"{_BASE_SELECT}, rating_year, b_y, by_year AS pred FROM rungs"

MODEL_HOUR = f"{_BASE_SELECT}, rating_hour, b_h, by_hour AS pred FROM rungs"

MODEL_ITEM_AGE = f"{_BASE_SELECT}, item_age, b_f, by_item_age AS pred FROM rungs"

MODEL_USER_TENURE = (
    f"{_BASE_SELECT}, item_age, user_tenure, by_user_tenure AS pred FROM rungs"
)

MODEL_REGULARIZED = f"""
WITH {FINAL_SCORED}
SELECT row_key, user_id, item_id, rating, user_tenure, {clamp("mu + b_i + b_u + b_d")} AS pred
FROM scored
"""
