"""DuckDB SQL equivalents of the feature queries."""

from shelfrank.queries.raw_zone_sql import CLEAN_EVENTS
from shelfrank.queries.shared_sql import (
    CATALOGUE_CTE,
    CATEGORY_PATHS_CTE,
    DAY_MS,
    EVENTS_CTE,
    INTERACTIONS_CTE,
    PURCHASE_COUNT,
    stddev_sql,
    mean,
)

_VIEW_COUNT = "count(*) FILTER (event = 'view')"
_CART_COUNT = "count(*) FILTER (event = 'addtocart')"
_FUNNEL_RATES = f"""{_CART_COUNT} / greatest({_VIEW_COUNT}, 1) AS view_to_cart_rate,
    {PURCHASE_COUNT} / greatest({_CART_COUNT}, 1) AS cart_to_purchase_rate"""

_PRICE_RANGE = """CASE WHEN price > 500 THEN 'very_high' WHEN price > 100 THEN 'high'
    WHEN price > 50 THEN 'medium' WHEN price > 10 THEN 'low' WHEN price > 0 THEN 'very_low' END"""


def _trailing_window_columns(
    prefix: str, window_filter: str, count_exprs: dict[str, str]
) -> str:
    """Build trailing-window counts, null for empty windows. ``window_filter`` has a ``{days}`` placeholder."""
    return ",\n".join(
        f"""CASE WHEN bool_or({window_filter.format(days=days)})
            THEN count({expr}) FILTER ({window_filter.format(days=days)}) END AS {prefix}_{days}d_{name}"""
        for days in (1, 7, 30)
        for name, expr in count_exprs.items()
    )


_PURCHASE_FLAG = "CASE WHEN event = 'transaction' THEN 1 END"
_IN_TRAILING_WINDOW = f"age_ms <= {{days}}::BIGINT * {DAY_MS}"

LATEST_ITEM_PROPERTIES = (
    f"WITH {CATALOGUE_CTE} SELECT item_id, property, property_value FROM current_values"
)

PIVOT_ITEM_PROPERTIES = f"""
WITH {CATALOGUE_CTE}, others AS (
    SELECT item_id, list(struct_pack(property, property_value) ORDER BY property) AS listed
    FROM current_values
    WHERE property NOT IN ('price', 'available', 'categoryid') AND property_value IS NOT NULL
    GROUP BY item_id
)
SELECT item_id, price, available, category_id, coalesce(listed, []) AS other_properties
FROM catalogue LEFT JOIN others USING (item_id)
"""

PRICE_VS_CATEGORY = f"""
WITH {CATALOGUE_CTE}, categories AS (
    SELECT category_id, {mean("price")} AS category_mean, {stddev_sql("price")} AS category_std
    FROM catalogue GROUP BY category_id
)
SELECT item_id, price, category_id, {_PRICE_RANGE} AS price_bucket, category_mean, category_std,
    CASE WHEN category_std IS NOT NULL THEN (price - category_mean) / greatest(category_std, 1e-6) END
        AS price_vs_category
FROM catalogue LEFT JOIN categories USING (category_id)
"""

CATEGORY_HIERARCHY = """
WITH RECURSIVE links AS (
    SELECT DISTINCT parentid AS above, categoryid AS below
    FROM category_tree WHERE parentid IS NOT NULL AND categoryid IS NOT NULL
), reach AS (
    SELECT above, below FROM links
    UNION
    SELECT reach.above, links.below FROM reach JOIN links ON links.above = reach.below
), nodes AS (
    SELECT above AS category_id FROM links UNION SELECT below FROM links
)
SELECT category_id,
    (SELECT count(*) FROM reach WHERE below = category_id AND above <> below) AS depth,
    (SELECT count(*) FROM reach WHERE above = category_id AND above <> below) AS subcategories
FROM nodes
"""

USER_ACTIVITY_COLUMNS = f"""count(*) AS total_events, min(ts) AS first_activity, max(ts) AS last_activity,
    count(DISTINCT item_id) AS unique_items_viewed, {PURCHASE_COUNT} AS total_purchases,
    (max(ms) - min(ms)) / {DAY_MS}::DOUBLE AS activity_duration_days, {_VIEW_COUNT} AS event_view_count,
    {_CART_COUNT} AS event_addtocart_count, {PURCHASE_COUNT} AS event_transaction_count, {_FUNNEL_RATES}"""

USER_ACTIVITY = f"WITH {EVENTS_CTE} SELECT user_id, {USER_ACTIVITY_COLUMNS} FROM clean GROUP BY user_id"

USER_TRAILING_ACTIVITY = f"""
WITH {EVENTS_CTE}
SELECT user_id,
    {_trailing_window_columns("user", _IN_TRAILING_WINDOW, {"events": "*", "unique_items": "DISTINCT item_id", "purchases": _PURCHASE_FLAG})}
FROM clean WHERE {_IN_TRAILING_WINDOW.format(days=30)} GROUP BY user_id
"""

SESSIONIZE = f"""
WITH {EVENTS_CTE}, gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS gap FROM clean
)
SELECT user_id, item_id, event, ts,
    count(*) FILTER (gap IS NULL OR gap > 1800000) OVER (PARTITION BY user_id ORDER BY ms) AS session_id
FROM gaps
"""

SESSION_FEATURES = f"""
SELECT user_id, session_id, count(*) AS session_events,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS session_duration,
    count(DISTINCT item_id) AS session_unique_items, {PURCHASE_COUNT} AS session_purchases
FROM ({SESSIONIZE}) GROUP BY user_id, session_id
"""

_SESSION_STATISTICS = ",\n".join(
    f"""avg({column}) AS avg_session_{name}, {stddev_sql(column)} AS std_session_{name},
        max({column}) AS max_session_{name}"""
    for name, column in [
        ("events", "session_events"),
        ("duration", "session_duration"),
        ("items", "session_unique_items"),
    ]
)

USER_SESSION_STATS = f"""
SELECT user_id, {_SESSION_STATISTICS}, avg(session_purchases) AS avg_session_purchases,
    sum(session_purchases)::BIGINT AS total_purchases
FROM ({SESSION_FEATURES}) GROUP BY user_id
"""

USER_PRICE_PROFILE = f"""
WITH {EVENTS_CTE}, {CATALOGUE_CTE}, priced AS (
    SELECT user_id, price, {_PRICE_RANGE} AS price_range FROM clean LEFT JOIN catalogue USING (item_id)
), preferred AS (
    SELECT user_id, price_range AS preferred_price_range FROM priced WHERE price > 0
    GROUP BY user_id, price_range
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(price)) = 1
)
SELECT user_id, avg(price) AS avg_price_viewed, {stddev_sql("price")} AS std_price_viewed,
    max(price) AS max_price_viewed, min(price) AS min_price_viewed, preferred_price_range
FROM priced LEFT JOIN preferred USING (user_id) GROUP BY user_id, preferred_price_range
"""

USER_CATEGORY_COUNTS = f"""
WITH {EVENTS_CTE}, {CATALOGUE_CTE}
SELECT user_id, category_id, count(*) AS event_count
FROM clean JOIN catalogue USING (item_id) WHERE category_id IS NOT NULL GROUP BY user_id, category_id
"""

CATEGORY_DIVERSITY = f"""
WITH shares AS (
    SELECT user_id, category_id, event_count / sum(event_count) OVER (PARTITION BY user_id) AS p
    FROM ({USER_CATEGORY_COUNTS})
)
SELECT user_id, -sum((p + 1e-10) * ln(p + 1e-10))
    - ((SELECT count(DISTINCT category_id) FROM shares) - count(*)) * 1e-10 * ln(1e-10) AS category_diversity
FROM shares GROUP BY user_id
"""

USER_FEATURE_TABLE = f"""
SELECT * FROM ({USER_ACTIVITY})
LEFT JOIN ({USER_TRAILING_ACTIVITY}) USING (user_id)
LEFT JOIN (SELECT * EXCLUDE (total_purchases) FROM ({USER_SESSION_STATS})) USING (user_id)
LEFT JOIN ({USER_PRICE_PROFILE}) USING (user_id)
LEFT JOIN ({CATEGORY_DIVERSITY}) USING (user_id)
"""

ITEM_ACTIVITY = f"""
WITH {EVENTS_CTE}
SELECT item_id, count(*) AS total_interactions, count(DISTINCT user_id) AS unique_visitors,
    {PURCHASE_COUNT} AS total_purchases, {_FUNNEL_RATES},
    0.4::DOUBLE * count(*) + 0.3::DOUBLE * count(DISTINCT user_id) + 0.3::DOUBLE * {PURCHASE_COUNT}
        AS popularity_score
FROM clean GROUP BY item_id
"""

ITEM_TRAILING_ACTIVITY = f"""
WITH {EVENTS_CTE}
SELECT item_id, {_trailing_window_columns("item", _IN_TRAILING_WINDOW, {"views": "*", "purchases": _PURCHASE_FLAG})}
FROM clean WHERE {_IN_TRAILING_WINDOW.format(days=30)} GROUP BY item_id
"""

ITEM_TRAILING_BACKFILL = f"""
WITH {EVENTS_CTE}, dates AS (SELECT DISTINCT ts::DATE AS as_of_date FROM clean)
SELECT as_of_date, item_id,
    {_trailing_window_columns("item", "as_of_date - ts::DATE < {days}", {"views": "*", "purchases": _PURCHASE_FLAG})}
FROM dates JOIN clean ON ts::DATE BETWEEN as_of_date - 29 AND as_of_date
GROUP BY as_of_date, item_id
"""

ITEM_FEATURE_TABLE = f"""
WITH {CATEGORY_PATHS_CTE}, {CATALOGUE_CTE}
SELECT a.item_id, category_path, a.* EXCLUDE (item_id), t.* EXCLUDE (item_id), c.available,
    p.* EXCLUDE (item_id)
FROM ({ITEM_ACTIVITY}) a
LEFT JOIN ({ITEM_TRAILING_ACTIVITY}) t ON t.item_id = a.item_id
LEFT JOIN catalogue c ON c.item_id = a.item_id
LEFT JOIN ({PRICE_VS_CATEGORY}) p ON p.item_id = a.item_id
LEFT JOIN category_paths ON category_paths.category_id = p.category_id
"""

DECAYED_EVENT_WEIGHTS = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, ts, event, age_ms / {DAY_MS} AS days_ago, pow(2, -days_ago / 30) AS time_weight,
    coalesce(event_type, 0) * time_weight AS interaction_value
FROM clean
"""

INTERACTION_MATRIX = f"""
WITH {EVENTS_CTE}, {INTERACTIONS_CTE} SELECT user_id, item_id, interaction_value, last_event_at FROM interactions
"""

USER_TOP_INTERESTS = f"""
WITH {EVENTS_CTE}, {INTERACTIONS_CTE}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(interaction_value, 9) DESC, item_id)::INTEGER
        AS item_rank,
    item_id, interaction_value
FROM interactions QUALIFY item_rank <= 5
"""

USER_EVENT_PATHS = f"""
WITH {EVENTS_CTE}
SELECT user_id, string_agg(event, '->' ORDER BY ms, event) AS event_path, count(*) AS path_length
FROM clean WHERE event IS NOT NULL GROUP BY user_id
"""

COMMON_EVENT_PATHS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, event_path)::INTEGER AS path_rank, event_path,
    count(*) AS user_count
FROM ({USER_EVENT_PATHS}) GROUP BY event_path QUALIFY path_rank <= 10
"""

EVENT_TRANSITIONS = f"""
WITH {EVENTS_CTE}, steps AS (
    SELECT event AS from_event, lead(event) OVER (PARTITION BY user_id ORDER BY ms, event) AS to_event
    FROM clean WHERE event IS NOT NULL QUALIFY to_event IS NOT NULL
), cells AS (
    SELECT from_event, unnest((SELECT list(DISTINCT to_event) FROM steps)) AS to_event, total
    FROM (SELECT from_event, count(*) AS total FROM steps GROUP BY from_event)
)
SELECT c.from_event, c.to_event, count(s.to_event) AS transition_count, count(s.to_event) / total AS probability
FROM cells c LEFT JOIN steps s ON s.from_event = c.from_event AND s.to_event = c.to_event
GROUP BY c.from_event, c.to_event, total
"""

DAILY_FEATURE_BUILD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "events_clean": CLEAN_EVENTS,
        "user_features": USER_FEATURE_TABLE,
        "item_features": ITEM_FEATURE_TABLE,
        "interaction_matrix": INTERACTION_MATRIX,
        "session_features": SESSION_FEATURES,
        "category_features": CATEGORY_HIERARCHY,
        "transition_matrix": EVENT_TRANSITIONS,
        "common_sequences": COMMON_EVENT_PATHS,
    }.items()
)
