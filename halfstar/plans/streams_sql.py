"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from halfstar.plans.common_sql import (
    DAY,
    FALLBACK_PREDICTION,
    FEED,
    MODEL,
    STORED,
    attach,
    rmse,
)
from halfstar.plans.serving_sql import BATCH_SCORE_REQUESTS

_ALL_RATINGS = f"""{STORED}, {FEED},
everything AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM feed)"""

_SCORED_FEED = f"""{MODEL}, {FEED}, {attach("attached", "model", "feed")},
scored AS (SELECT *, {FALLBACK_PREDICTION} AS pred FROM attached)"""

STREAM_LATEST_RATINGS = f"""
WITH {FEED}
SELECT user_id, item_id, event_id, rating, ts,
    count(*) OVER (PARTITION BY user_id, item_id) AS n_events
FROM feed
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1
"""

STREAM_RATING_DISTRIBUTION = f"""
WITH {FEED}
SELECT {DAY} AS epoch_day, rating, count(*) AS n_ratings,
    count(*) FILTER (floor(epoch(received_at)) - ts > 86400) AS n_late
FROM feed GROUP BY ALL
"""

STREAM_USER_ACTIVITY = f"""
WITH {_ALL_RATINGS}
SELECT user_id, count(event_id) AS n_new, count(*) AS n_ratings, min(ts) AS first_ts,
    max(ts) AS last_ts, floor(sqrt((last_ts - first_ts) / 2592000))::BIGINT AS user_tenure
FROM everything GROUP BY user_id HAVING n_new > 0
"""

STREAM_ITEM_EFFECTS = f"""
WITH {_ALL_RATINGS}
SELECT item_id, count(*) AS n, count(event_id) AS n_new, mu,
    sum(rating - mu) / (count(*) + 4.8) AS b_i
FROM (SELECT *, avg(rating) OVER () AS mu FROM everything) GROUP BY item_id, mu
"""

STREAM_SCORE_REQUESTS = BATCH_SCORE_REQUESTS

STREAM_DAILY_RMSE = f"""
WITH {_SCORED_FEED}
SELECT {DAY} AS epoch_day, count(*) AS n_events, count(*) - count(b_i + b_u) AS n_cold,
    avg(pred - rating) AS mean_error, {rmse("pred")} AS rmse
FROM scored GROUP BY ALL
"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {_SCORED_FEED}
SELECT request_id, event_id, user_id, item_id, scored.ts - requests.ts AS wait_seconds, rating, pred
FROM scored JOIN score_requests requests USING (user_id, item_id)
WHERE wait_seconds BETWEEN 0 AND 86400
"""
