"""DuckDB reference queries for the feature jobs."""

from halfstar.plans.common_sql import HOUR, STORED, YEAR, buckets

ENRICH_RATINGS = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN films USING (item_id)"
)

CLOCK_BUCKETS = (
    f"SELECT row_key, ts, {YEAR} AS rating_year, {HOUR} AS rating_hour FROM ratings"
)

ELAPSED_BUCKETS = f"""
WITH {STORED}, {buckets("elapsed", "stored")}
SELECT row_key, user_id, item_id, ts, item_age, user_tenure FROM elapsed
"""

_PRECEDING_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

AS_OF_EFFECTS = f"""
WITH {STORED},
means AS (SELECT *, avg(rating) OVER ({_PRECEDING_WINDOW}) AS mu FROM stored),
items AS (
    SELECT *, count(*) OVER past AS n_item,
        coalesce((sum(rating) OVER past - n_item * mu) / (n_item + 4.8), 0) AS b_i
    FROM means WINDOW past AS (PARTITION BY item_id {_PRECEDING_WINDOW}))
SELECT *, count(*) OVER past AS n_user,
    coalesce(sum(rating - mu - b_i) OVER past / (n_user + 4.8), 0) AS b_u
FROM items WINDOW past AS (PARTITION BY user_id {_PRECEDING_WINDOW})
"""
