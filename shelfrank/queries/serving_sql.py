"""DuckDB SQL statements for the serving queries."""

from shelfrank.queries.shared_sql import (
    CATALOGUE_CTE,
    EVENTS_CTE,
    INTERACTIONS_CTE,
    PURCHASE_COUNT,
    IS_UNSEEN,
    VECTORS_CTE,
    rank_items_sql,
    tree_scores_sql,
)

_FEATURES_CTE = f"""{EVENTS_CTE}, {CATALOGUE_CTE}, users AS (
    SELECT user_id, count(*) AS user_events, {PURCHASE_COUNT} AS user_purchases FROM clean GROUP BY user_id
), items AS (
    SELECT * FROM (
        SELECT item_id, count(*) AS item_events, {PURCHASE_COUNT} AS item_purchases,
            count(DISTINCT user_id) AS visitors
        FROM clean GROUP BY item_id
    ) LEFT JOIN catalogue USING (item_id)
)"""

_REQUESTS_CTE = """requests AS (
    SELECT log_id, user_id AS user_text, coalesce(n_items, 10) AS n_items,
        coalesce(include_metadata, false) AS include_metadata, coalesce(min_confidence, 0) AS min_confidence
    FROM service_log WHERE kind = 'request'
)"""

_COUNT_COLUMNS = "user_events, user_purchases, item_events, item_purchases"

RECOMMEND_BATCH = f"""
WITH {_FEATURES_CTE}, {VECTORS_CTE}, {_REQUESTS_CTE}, candidates AS (
    SELECT user_id, item_id, als_rank, als_score, {_COUNT_COLUMNS}, price
    FROM ({rank_items_sql(IS_UNSEEN)}) JOIN users USING (user_id) JOIN items USING (item_id) WHERE als_rank <= 100
)
SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY score DESC, item_id)::INTEGER AS item_rank,
    item_id, als_score, score, score - 0.25 AS confidence_lower, score + 0.25 AS confidence_upper
FROM requests JOIN ({tree_scores_sql("candidates")}) ON user_text = user_id::VARCHAR
WHERE als_rank <= 2 * n_items::BIGINT AND NOT isnan(min_confidence) AND 0.5 <= 1 - min_confidence
QUALIFY item_rank <= n_items
"""


def _rerank_sql(n: int) -> str:
    return f"""WITH {_FEATURES_CTE}, {VECTORS_CTE}, candidates AS (
        SELECT user_id, item_id, als_rank, als_score, {_COUNT_COLUMNS},
            CASE WHEN item_events IS NULL THEN 50 ELSE price END AS price
        FROM ({rank_items_sql()}) LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
        WHERE als_rank <= {2 * n}
    )
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS item_rank
    FROM ({tree_scores_sql("candidates")}) QUALIFY item_rank <= {n}"""


FORWARD_PASS_ALL_USERS = f"""
SELECT user_id, item_rank, item_id, als_score, score, greatest(0, score - 0.25) AS confidence_lower,
    least(1, score + 0.25) AS confidence_upper
FROM ({_rerank_sql(5)})
"""

RERANK_COMPARISON = f"""
SELECT user_id, item_rank, item_id, als_rank, als_score, score AS ranking_score,
    score - 0.25 AS confidence_lower, score + 0.25 AS confidence_upper
FROM ({_rerank_sql(10)})
"""

ALS_FALLBACK_RANKING = f"""
WITH {VECTORS_CTE}, {_REQUESTS_CTE}
SELECT log_id, als_rank AS item_rank, item_id, als_score AS score,
    greatest(0, als_score - 0.1) AS confidence_lower, least(1, als_score + 0.1) AS confidence_upper
FROM requests JOIN ({rank_items_sql()}) ON user_text = user_id::VARCHAR AND als_rank <= n_items
"""

RESOLVE_REQUEST_USERS = f"""
WITH {_FEATURES_CTE}, {_REQUESTS_CTE}
SELECT log_id, user_text AS user_id, n_items, include_metadata, min_confidence,
    CASE WHEN user_text IS NULL THEN 'invalid' WHEN users.user_id IS NULL THEN 'unknown_user' ELSE 'ok' END
        AS outcome,
    users.user_id AS visitorid
FROM requests LEFT JOIN users ON user_text = users.user_id::VARCHAR
"""

CONFIDENT_TOP_N = """
WITH kept AS (
    SELECT * FROM served_predictions
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score) AND isfinite(confidence_lower)
        AND isfinite(confidence_upper) AND confidence_upper - confidence_lower <= 1
    QUALIFY row_number() OVER (
        PARTITION BY model_version, user_id, predicted_at, item_id
        ORDER BY score DESC, confidence_lower, confidence_upper) = 1
)
SELECT model_version, user_id, predicted_at,
    row_number() OVER (PARTITION BY model_version, user_id, predicted_at ORDER BY score DESC, item_id)::INTEGER
        AS item_rank,
    item_id, score, confidence_lower, confidence_upper
FROM kept QUALIFY item_rank <= 10
"""

FORMAT_RECOMMENDATIONS = f"""
WITH {_FEATURES_CTE}, listed AS (
    SELECT model_version, user_id, predicted_at, item_id, score,
        CASE WHEN isfinite(confidence_lower) THEN confidence_lower END AS lower_bound,
        CASE WHEN isfinite(confidence_upper) THEN confidence_upper END AS upper_bound,
        CASE WHEN item_events IS NOT NULL THEN struct_pack(
            category := coalesce(category_text, 'unknown'),
            price := coalesce(price, 0),
            popularity := 0.4::DOUBLE * item_events + 0.3::DOUBLE * visitors + 0.3::DOUBLE * item_purchases
        ) END AS metadata
    FROM (SELECT DISTINCT * FROM served_predictions) LEFT JOIN items USING (item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
)
SELECT model_version, user_id, predicted_at,
    list(
        struct_pack(item_id := item_id::VARCHAR, score := score, confidence_lower := lower_bound,
            confidence_upper := upper_bound, metadata := metadata)
        ORDER BY score DESC, item_id, lower_bound NULLS FIRST, upper_bound NULLS FIRST
    ) AS recommendations,
    (SELECT max(ts) FROM clean) AS feature_timestamp
FROM listed GROUP BY model_version, user_id, predicted_at
"""

RANKING_TRAINING_SET = f"""
WITH {_FEATURES_CTE}, {INTERACTIONS_CTE}, {VECTORS_CTE}
SELECT user_id, item_id, als_score, {_COUNT_COLUMNS}, price, coalesce(interaction_value, 0) AS actual_score,
    coalesce(last_event_at, (SELECT min(last_event_at) FROM interactions)) AS example_at
FROM ({rank_items_sql()}) JOIN users USING (user_id) JOIN items USING (item_id)
LEFT JOIN interactions USING (user_id, item_id)
WHERE als_rank <= 100
"""
