"""Building blocks of the DuckDB statements. Each is one or more CTEs of a ``WITH`` clause."""

_VALID_RATING_FILTER = """user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND rating BETWEEN 0 AND 5"""

STORED = f"stored AS (SELECT * FROM ratings WHERE {_VALID_RATING_FILTER})"
PROBE = f"probe AS (SELECT * FROM probe_ratings WHERE {_VALID_RATING_FILTER})"
FEED = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {_VALID_RATING_FILTER})"

YEAR = "floor(ts / 31536000)::BIGINT + 1970"
HOUR = "round_even(((ts % 86400 + 86400) % 86400) / 3600, 0)::BIGINT"
DAY = "floor(ts / 86400)::BIGINT"

ITEM_GENRES = """item_genres AS (
    SELECT DISTINCT item_id, genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM films)
    WHERE genre != '')"""


def is_warm(train_table: str) -> str:
    return f"""(user_id IN (SELECT user_id FROM {train_table})
        AND item_id IN (SELECT item_id FROM {train_table}))"""


def clamp(value: str) -> str:
    return f"CASE WHEN {value} > 5 THEN 5 WHEN {value} < 0 THEN 0 ELSE {value} END"


def rmse(prediction: str) -> str:
    return f"sqrt(avg(pow(({prediction}) - rating, 2)))"


def buckets(name: str, source: str) -> str:
    """Add item age and user tenure buckets, measured from each one's first rating in ``source``."""
    return f"""{name} AS (
    SELECT *,
        floor((ts - min(ts) OVER (PARTITION BY item_id)) / 2592000)::BIGINT AS item_age,
        floor(sqrt((ts - min(ts) OVER (PARTITION BY user_id)) / 2592000))::BIGINT AS user_tenure
    FROM {source})"""


def effect(residual: str, key: str, lam: str = "lam") -> str:
    """Return a window expression for the regularized mean of ``residual`` per ``key``."""
    window = f"OVER (PARTITION BY {key})"
    return f"sum({residual}) {window} / (count(*) {window} + {lam})"


def fit(model: str, source: str, lams: str = "[4.8]") -> str:
    """Build ``<model>_items``, ``_users``, ``_ages`` and ``_tenures`` for each ``lam``."""
    return f"""{buckets(f"{model}_buckets", source)},
{model}_0 AS (
    SELECT *, (SELECT avg(rating) FROM {source}) AS mu, unnest({lams})::DOUBLE AS lam
    FROM {model}_buckets),
{model}_1 AS (SELECT *, {effect("rating - mu", "lam, item_id")} AS b_i FROM {model}_0),
{model}_2 AS (SELECT *, {effect("rating - mu - b_i", "lam, user_id")} AS b_u FROM {model}_1),
{model}_rows AS (SELECT *, rating - mu - b_i - b_u AS residual FROM {model}_2),
{model}_3 AS (SELECT *, {effect("residual", "lam, item_age")} AS b_f FROM {model}_rows),
{model}_4 AS (SELECT *, {effect("residual - b_f", "lam, user_tenure")} AS b_d FROM {model}_3),
{model}_items AS (
    SELECT lam, item_id, count(*) AS item_n, min(ts) AS item_first, any_value(b_i) AS b_i
    FROM {model}_1 GROUP BY ALL),
{model}_users AS (
    SELECT lam, user_id, count(*) AS user_n, min(ts) AS user_first, any_value(b_u) AS b_u
    FROM {model}_2 GROUP BY ALL),
{model}_ages AS (
    SELECT lam, item_age, count(*) AS age_n, any_value(b_f) AS b_f FROM {model}_3 GROUP BY ALL),
{model}_tenures AS (
    SELECT lam, user_tenure, count(*) AS tenure_n, any_value(b_d) AS b_d
    FROM {model}_4 GROUP BY ALL),
{model}_mean AS (SELECT avg(rating) AS mu, {lams}::DOUBLE[] AS lams FROM {source})"""


def attach(name: str, model: str, source: str) -> str:
    """Join ``mu``, ``b_i`` and ``b_u`` to ``source``, once for each ``lam`` of a :func:`fit`."""
    return f"""{name} AS (
    SELECT *
    FROM (
        SELECT *, (SELECT mu FROM {model}_mean) AS mu,
            unnest((SELECT lams FROM {model}_mean)) AS lam
        FROM {source})
    LEFT JOIN {model}_items USING (lam, item_id)
    LEFT JOIN {model}_users USING (lam, user_id))"""


def attach_all_effects(name: str, model: str, source: str) -> str:
    """Extend :func:`attach` with ``b_f`` and ``b_d``, using buckets computed from ``source``."""
    return f"""{buckets(f"{name}_buckets", source)},
{attach(f"{name}_basic", model, f"{name}_buckets")},
{name} AS (
    SELECT *, mu + b_i + b_u + b_f + b_d AS raw_pred, {clamp("raw_pred")} AS pred
    FROM {name}_basic
    LEFT JOIN {model}_ages USING (lam, item_age)
    LEFT JOIN {model}_tenures USING (lam, user_tenure))"""


def draw(name: str, source: str, stage: str, tenths: int, key: str) -> str:
    """Flag a stratified sample of ``source``, adding ``stratum`` and ``sampled`` columns."""
    return f"""{name}_cuts AS (
    SELECT DISTINCT cut
    FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut FROM {source})
    WHERE cut > (SELECT min(rating) FROM {source})),
{name} AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY stratum ORDER BY md5(concat_ws(':', '1:{stage}', {key})), rating
        ) <= (count(*) OVER (PARTITION BY stratum) * {tenths} + 9) // 10 AS sampled
    FROM (
        SELECT *, (SELECT count(*) FROM {name}_cuts WHERE cut < rating) AS stratum FROM {source}))"""


def nested_splits(ratings_table: str, key: str) -> str:
    """Build the ``dev``/``holdout``, ``train``/``test`` and ``tune_fit``/``tune_eval`` splits."""

    def split(
        source: str, stage: str, tenths: int, fit_set: str, eval_set: str, kept: str
    ) -> str:
        return f"""{draw(f"{stage}_draw", source, stage, tenths, key)},
{stage}_rest AS (SELECT * FROM {stage}_draw WHERE NOT sampled),
{stage}_flags AS (SELECT *, sampled AND {is_warm(f"{stage}_rest")} AS judged FROM {stage}_draw),
{fit_set} AS (SELECT * EXCLUDE (stratum, sampled, judged) FROM {stage}_flags WHERE {kept}),
{eval_set} AS (SELECT * EXCLUDE (stratum, sampled, judged) FROM {stage}_flags WHERE judged)"""

    return f"""{split(ratings_table, "holdout", 1, "dev", "holdout", kept="NOT judged")},
{split("dev", "test", 3, "train", "test", kept="NOT sampled")},
{split("train", "tune", 5, "tune_fit", "tune_eval", kept="NOT sampled")}"""


SPLITS = f"{STORED},\n{nested_splits('stored', 'row_key')}"
WARM = f"{STORED},\n{PROBE},\nwarm AS (SELECT * FROM probe WHERE {is_warm('stored')})"

# Fit the regularized model on stored ratings, then score warm probe rows with two or four effects.
MODEL = f"{STORED},\n{fit('model', 'stored')}"
BASIC_SCORED = f"""{WARM},
{fit("model", "stored")},
{attach("attached", "model", "warm")},
scored AS (SELECT *, {clamp("mu + b_i + b_u")} AS pred FROM attached)"""
FINAL_SCORED = f"{WARM},\n{fit('model', 'stored')},\n{attach_all_effects('scored', 'model', 'warm')}"

FALLBACK_PREDICTION = clamp("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")


def unshrunk_effects(source: str, catalog_table: str = "films") -> str:
    """Build ``plain``: ``source`` with every grouping key and its unregularized effect."""

    def window_mean(residual: str, key: str) -> str:
        return f"avg({residual}) OVER (PARTITION BY {key})"

    return f"""{_with_all_keys("plain_keys", source, catalog_table)},
plain_0 AS (SELECT *, avg(rating) OVER () AS mu FROM plain_keys),
plain_1 AS (SELECT *, {window_mean("rating - mu", "item_id")} AS b_i FROM plain_0),
plain_2 AS (SELECT *, {window_mean("rating - mu - b_i", "user_id")} AS b_u FROM plain_1),
plain_3 AS (
    SELECT *, rating - mu - b_i - b_u AS residual, {window_mean("residual", "genres")} AS b_g
    FROM plain_2),
plain AS (
    SELECT *,
        {window_mean("residual - b_g", "rating_year")} AS b_y,
        {window_mean("residual - b_g", "rating_hour")} AS b_h,
        {window_mean("residual", "item_age")} AS b_f,
        {window_mean("residual", "user_tenure")} AS b_d
    FROM plain_3)"""


UNSHRUNK_KEYS = {
    "b_i": "item_id",
    "b_u": "user_id",
    "b_g": "genres",
    "b_y": "rating_year",
    "b_h": "rating_hour",
    "b_f": "item_age",
    "b_d": "user_tenure",
}


def unshrunk_scored(
    train_table: str, eval_table: str, catalog_table: str = "films"
) -> str:
    """Build ``rungs``: ``eval_table`` with a ``by_<method>`` prediction per unregularized model."""
    effect_joins = "\n    ".join(
        f"""LEFT JOIN (
        SELECT {key} AS {name}_key, any_value({name}) AS {name} FROM plain GROUP BY 1)
        ON {key} IS NOT DISTINCT FROM {name}_key"""
        for name, key in UNSHRUNK_KEYS.items()
    )
    return f"""{unshrunk_effects(train_table, catalog_table)},
{_with_all_keys("rung_keys", eval_table, catalog_table)},
rungs AS (
    SELECT *, mu AS by_mean, by_mean + b_i AS by_item, by_item + b_u AS by_user,
        by_user + b_g AS by_genre, by_genre + coalesce(b_y, 0) AS by_year,
        by_genre + b_h AS by_hour, by_user + b_f AS by_item_age,
        by_item_age + b_d AS by_user_tenure
    FROM (SELECT *, (SELECT avg(rating) FROM {train_table}) AS mu FROM rung_keys)
    {effect_joins})"""


def _with_all_keys(name: str, source: str, catalog_table: str) -> str:
    return f"""{buckets(f"{name}_buckets", source)},
{name} AS (
    SELECT r.*, genres, {YEAR} AS rating_year, {HOUR} AS rating_hour
    FROM {name}_buckets r LEFT JOIN {catalog_table} USING (item_id))"""
