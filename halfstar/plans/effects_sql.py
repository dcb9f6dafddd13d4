"""DuckDB reference queries for the effect tables."""

from halfstar.plans.common_sql import MODEL, STORED, UNSHRUNK_KEYS, unshrunk_effects

PLAIN_EFFECTS = f"WITH {STORED}, {unshrunk_effects('stored')} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS effect, {UNSHRUNK_KEYS[name]}::VARCHAR AS level, count(*) AS n,
        any_value({name}) AS b FROM plain GROUP BY 2"""
    for name in ("b_i", "b_u", "b_g", "b_y", "b_h")
)

REGULARIZED_EFFECTS = f"""
WITH {MODEL}
SELECT 'b_i' AS effect, item_id AS level, item_n AS n, b_i AS b FROM model_items
UNION ALL SELECT 'b_u', user_id, user_n, b_u FROM model_users
UNION ALL SELECT 'b_f', item_age, age_n, b_f FROM model_ages
UNION ALL SELECT 'b_d', user_tenure, tenure_n, b_d FROM model_tenures
UNION ALL SELECT 'mu', 0, count(*), avg(rating) FROM stored
"""
