"""DuckDB reference query for the popular items job, whose counts are verified and therefore exact."""

from halfstar.plans.common_sql import STORED

APPROX_POPULAR_ITEMS = f"""
WITH {STORED}
SELECT item_id, count(*) AS n_ratings, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM stored GROUP BY item_id QUALIFY n_ratings * 200 >= n_total
"""
