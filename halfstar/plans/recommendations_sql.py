"""DuckDB reference queries for the recommendation jobs, using brute force over all candidates."""

from halfstar.plans.common_sql import (
    BASIC_SCORED,
    ITEM_GENRES,
    MODEL,
    PROBE,
    attach,
    clamp,
    is_warm,
)

TOP_ITEMS_BY_GENRE = f"""
WITH {MODEL}, {ITEM_GENRES}
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id) AS rank,
    item_id, title, item_n AS n_ratings, score
FROM (SELECT *, (SELECT mu FROM model_mean) + b_i AS score FROM model_items)
JOIN item_genres USING (item_id) JOIN films USING (item_id)
QUALIFY rank <= 10
"""

RECOMMEND_UNSEEN_ITEMS = f"""
WITH {MODEL},
chart AS (
    SELECT item_id, row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS place
    FROM model_items),
lists AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rank
    FROM (SELECT user_id, unnest(generate_series(1, user_n + 10)) AS place FROM model_users)
    JOIN chart USING (place) ANTI JOIN stored USING (user_id, item_id)
    QUALIFY rank <= 10),
{attach("scored", "model", "lists")}
SELECT user_id, rank, item_id, {clamp("mu + b_i + b_u")} AS pred FROM scored
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {MODEL}, {PROBE},
charts AS (
    SELECT method, item_id, row_number() OVER (
        PARTITION BY method ORDER BY if(method = 'model', round(b_i, 9), item_n) DESC, item_id
    ) AS place
    FROM (SELECT *, unnest(['model', 'popular']) AS method FROM model_items)),
lists AS (
    SELECT method, user_id, item_id, place
    FROM (SELECT user_id, unnest(generate_series(1, user_n + 10)) AS place FROM model_users)
    JOIN charts USING (place) ANTI JOIN stored USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY place) <= 10),
liked AS (
    SELECT DISTINCT user_id, item_id, unnest(['model', 'popular']) AS method
    FROM probe ANTI JOIN stored USING (user_id, item_id) WHERE rating >= 4 AND {is_warm("stored")}),
users AS (
    SELECT method, user_id, count(*) AS n_liked, count(place) AS hits
    FROM liked LEFT JOIN lists USING (method, user_id, item_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(sign(hits)) AS hit_rate, avg(hits / 10) AS mean_precision,
    avg(hits / n_liked) AS mean_recall,
    (SELECT count(DISTINCT item_id) FROM lists WHERE lists.method = m.method) AS n_items_listed
FROM (SELECT unnest(['model', 'popular']) AS method) m LEFT JOIN users USING (method)
GROUP BY method
"""

_NEIGHBORS = """residuals AS (
    SELECT user_id, item_id, avg(residual) AS r FROM model_rows GROUP BY ALL),
pairs AS (
    SELECT x.item_id, y.item_id AS neighbor_id, count(*) AS n_common,
        sqrt(sum(x.r * x.r) * sum(y.r * y.r)) AS divisor, sum(x.r * y.r) / divisor AS similarity
    FROM residuals x JOIN residuals y ON x.user_id = y.user_id AND x.item_id != y.item_id
    GROUP BY 1, 2),
neighbors AS (
    SELECT item_id,
        row_number() OVER (
            PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank,
        neighbor_id, n_common, similarity
    FROM pairs WHERE n_common >= 20 AND divisor >= 1e-9 AND round(similarity, 9) > 0
    QUALIFY rank <= 10)"""

SIMILAR_ITEMS = f"WITH {MODEL}, {_NEIGHBORS} SELECT * FROM neighbors"

MODEL_NEIGHBORS = f"""
WITH {BASIC_SCORED}, {_NEIGHBORS},
votes AS (
    SELECT row_key, similarity, r
    FROM scored JOIN neighbors USING (item_id)
    JOIN residuals ON residuals.user_id = scored.user_id AND residuals.item_id = neighbor_id),
adjusted AS (
    SELECT row_key, user_id, item_id, rating, mu + b_i + b_u AS base, count(r) AS n_neighbors,
        coalesce(sum(similarity * r) / (1 + sum(similarity)), 0) AS adjustment
    FROM scored LEFT JOIN votes USING (row_key) GROUP BY ALL)
SELECT * EXCLUDE (base), {clamp("base + adjustment")} AS pred FROM adjusted
"""
