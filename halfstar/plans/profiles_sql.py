"""DuckDB reference queries for the data profiling jobs."""

from halfstar.plans.common_sql import ITEM_GENRES, STORED, YEAR

AUDIT_RATINGS = """
UNPIVOT (
    SELECT count(*) AS "rows",
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (item_id IS NULL) AS null_item,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (ts IS NULL) AS null_ts,
        count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS out_of_range,
        count(*) FILTER (rating BETWEEN 0 AND 5 AND rating * 2 != floor(rating * 2))
            AS not_half_star,
        count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM films)) AS unlisted_item,
        count(*) FILTER (copy_number > 1) AS repeated_row,
        count(*) FILTER (pair_number > 1 AND user_id IS NOT NULL AND item_id IS NOT NULL)
            AS repeated_pair
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY user_id, item_id, rating, ts) AS copy_number,
            row_number() OVER (PARTITION BY user_id, item_id) AS pair_number
        FROM ratings)
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""

DATASET_OVERVIEW = f"""
WITH {STORED}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(DISTINCT genres) AS n_genre_sets,
    avg(rating) AS mu, avg((rating = floor(rating))::INT) AS whole_star_share,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM stored LEFT JOIN films USING (item_id)
"""

RATING_DISTRIBUTION = f"""
WITH {STORED}
SELECT rating, count(*) AS n_ratings, count(*) / 1000 AS thousands FROM stored GROUP BY rating
"""

USER_ACTIVITY = f"""
WITH {STORED}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
    avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM stored GROUP BY user_id
"""

ACTIVITY_HISTOGRAM = f"""
WITH {STORED}
SELECT (n + 4) // 10 * 10 AS bin_center, count(*) AS n_users
FROM (SELECT count(*) AS n FROM stored GROUP BY user_id)
WHERE n BETWEEN 10 AND 250 GROUP BY ALL
"""

ITEM_ACTIVITY = f"""
WITH {STORED}
SELECT item_id, films.item_id IS NOT NULL AS listed, title, count(rating) AS n_ratings,
    count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating, min(ts) AS first_ts
FROM stored FULL JOIN films USING (item_id) GROUP BY ALL
"""

GENRE_YEAR_PROFILE = f"""
WITH {STORED}, {ITEM_GENRES}
SELECT genre, {YEAR} AS rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM stored JOIN item_genres USING (item_id) GROUP BY ALL
"""
