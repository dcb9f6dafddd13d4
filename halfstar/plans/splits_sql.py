"""DuckDB reference queries for the data splitting jobs."""

from halfstar.plans.common_sql import (
    SPLITS,
    STORED,
    WARM,
    attach,
    clamp,
    draw,
    fit,
    is_warm,
    rmse,
)

SET_NAMES = ("dev", "holdout", "train", "test", "tune_fit", "tune_eval")


def _union_labelled_splits(*names: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS split FROM {name}" for name in names
    )


def _cold_reasons(stage: str, reason_column: str) -> str:
    return f"""(
    SELECT row_key,
        CASE WHEN item_id IN (SELECT item_id FROM {stage}_rest) THEN 'new_user'
            WHEN user_id IN (SELECT user_id FROM {stage}_rest) THEN 'new_item'
            ELSE 'both_new' END AS {reason_column}
    FROM {stage}_flags WHERE sampled AND NOT judged)"""


def _overlap_errors(train_table: str, eval_table: str) -> str:
    same_pair_subquery = (
        f"FROM {train_table} f WHERE f.user_id = s.user_id AND f.item_id = s.item_id"
    )
    return f"""(
WITH {fit("model", train_table)},
{attach("scored", "model", eval_table)}
SELECT '{eval_table}' AS split, overlap, count(rating) AS n_rows,
    {rmse(clamp("mu + b_i + b_u"))} AS rmse
FROM (SELECT unnest(['copy', 'same_pair', 'new_pair']) AS overlap)
LEFT JOIN (
    SELECT *,
        CASE WHEN EXISTS ({same_pair_subquery} AND f.rating = s.rating AND f.ts = s.ts) THEN 'copy'
            WHEN EXISTS ({same_pair_subquery}) THEN 'same_pair'
            ELSE 'new_pair' END AS overlap
    FROM scored s) USING (overlap)
GROUP BY overlap)"""


STRATIFIED_SAMPLE = f"""
WITH {STORED}, {draw("drawn", "stored", "sample", 1, "row_key")}
SELECT row_key, rating, stratum, sampled FROM drawn
"""

HOLDOUT_SPLIT = f"WITH {SPLITS} {_union_labelled_splits('dev', 'holdout')}"

TRAIN_TEST_SPLIT = f"WITH {SPLITS} {_union_labelled_splits('train', 'test')}"

TUNING_SPLIT = f"WITH {SPLITS} {_union_labelled_splits('tune_fit', 'tune_eval')}"

SPLIT_SIZES = f"WITH {SPLITS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating FROM {name}"""
    for name in SET_NAMES
)

SPLIT_ASSIGNMENTS = f"""
WITH {SPLITS},
kept AS ({_union_labelled_splits("holdout", "test", "tune_eval", "tune_fit")})
SELECT stored.*,
    CASE WHEN by_test IS NOT NULL THEN 'test_cold' WHEN by_tune IS NOT NULL THEN 'tune_cold'
        ELSE kept.split END AS split,
    returned_as, coalesce(by_test, by_tune) AS dropped_as
FROM stored
LEFT JOIN kept USING (row_key)
LEFT JOIN {_cold_reasons("holdout", "returned_as")} USING (row_key)
LEFT JOIN {_cold_reasons("test", "by_test")} USING (row_key)
LEFT JOIN {_cold_reasons("tune", "by_tune")} USING (row_key)
"""

SPLIT_LEAKAGE = f"""
WITH {SPLITS}
SELECT * FROM {_overlap_errors("dev", "holdout")}
UNION ALL SELECT * FROM {_overlap_errors("train", "test")}
UNION ALL SELECT * FROM {_overlap_errors("tune_fit", "tune_eval")}
"""

WARM_ROWS = f"WITH {WARM} SELECT * FROM warm"

COLD_ROWS = f"""
WITH {WARM}
SELECT probe.*, title, genres,
    CASE WHEN item_id IN (SELECT item_id FROM stored) THEN 'new_user'
        WHEN user_id IN (SELECT user_id FROM stored) THEN 'new_item'
        ELSE 'both_new' END AS reason
FROM probe LEFT JOIN films USING (item_id)
WHERE NOT {is_warm("stored")}
"""

APPEND_COLD_ROWS = f"""
WITH {WARM}
SELECT 'ratings' AS source, * FROM stored
UNION ALL SELECT 'probe', * FROM probe WHERE NOT {is_warm("stored")}
"""
