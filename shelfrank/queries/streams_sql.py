"""DuckDB SQL statements for the expected output of each streaming job after it has processed all input."""

from shelfrank.queries.features_sql import SESSIONIZE, USER_ACTIVITY, USER_FEATURE_TABLE
from shelfrank.queries.serving_sql import RECOMMEND_BATCH
from shelfrank.queries.shared_sql import (
    CATALOGUE_CTE,
    EVENTS_CTE,
    INTERACTIONS_CTE,
    PURCHASE_COUNT,
    VECTORS_CTE,
    parse_epoch_micros_sql,
    parse_integer_sql,
)

_ACCEPTED_EVENTS_CTE = f"""accepted AS (
    SELECT *, {parse_epoch_micros_sql("event_time")} AS micros FROM live_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IS NOT NULL AND micros IS NOT NULL
        AND (metadata IS NULL OR CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END)
)"""

STREAM_INGEST_EVENTS = f"""
WITH {_ACCEPTED_EVENTS_CTE}
SELECT user_id || '_' || event_time AS event_id, user_id, item_id, event_type, micros / 1e6 AS epoch_seconds,
    event_time[:10] AS event_date, metadata
FROM accepted
"""

MERGE_LIVE_EVENTS = f"""
WITH {EVENTS_CTE}, {_ACCEPTED_EVENTS_CTE}, merged AS (
    SELECT ts, user_id, item_id, event, false AS posted FROM clean
    UNION ALL
    SELECT make_timestamp(micros), {parse_integer_sql("user_id")}, {parse_integer_sql("item_id")}, event_type, true FROM accepted
)
SELECT ts::DATE AS event_date, count(*) FILTER (NOT posted) AS history_rows, count(*) FILTER (posted) AS live_rows,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT item_id) AS unique_items, {PURCHASE_COUNT} AS purchases
FROM merged WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY event_date
"""

_DUE_EVENTS_CTE = f"""due_posts AS (
    SELECT * FROM (
        SELECT micros, {parse_integer_sql("user_id")} AS visitorid, event_type AS event, {parse_integer_sql("item_id")} AS itemid
        FROM accepted WHERE micros <= (SELECT epoch_us(max(received_at)) FROM live_events)
    ) WHERE visitorid IS NOT NULL AND itemid IS NOT NULL
)"""

# Shadow ``visitor_events`` so the user features include posted events. Decimals preserve microsecond precision.
POSTED_EVENTS_TO_FEATURES = f"""
WITH {_ACCEPTED_EVENTS_CTE}, {_DUE_EVENTS_CTE}, visitor_events AS (
    SELECT timestamp_ms::DECIMAL(22, 3) AS timestamp_ms, visitorid, event, itemid, transactionid
    FROM main.visitor_events
    UNION ALL
    SELECT micros * 0.001, visitorid, event, itemid, NULL FROM due_posts
)
SELECT *, (SELECT count(*) FROM due_posts WHERE visitorid = user_id) AS posted_events FROM ({USER_FEATURE_TABLE})
"""

STREAM_RECOMMENDATIONS = f"""
WITH {EVENTS_CTE}, {VECTORS_CTE}, known AS (
    SELECT user_id::VARCHAR FROM user_vectors WHERE user_id IN (SELECT user_id FROM clean)
), lists AS (
    SELECT log_id, list(item_id ORDER BY item_rank) AS item_ids, list(score ORDER BY item_rank) AS scores
    FROM ({RECOMMEND_BATCH}) GROUP BY log_id
)
SELECT log_id, user_id,
    CASE WHEN user_id IS NULL THEN 'invalid' WHEN user_id IN (FROM known) THEN 'ok' ELSE 'unknown_user' END
        AS outcome,
    coalesce(item_ids, []) AS item_ids, coalesce(scores, []) AS scores
FROM service_log LEFT JOIN lists USING (log_id) WHERE kind = 'request'
"""

UPSERT_ITEM_PROPERTIES = f"WITH {CATALOGUE_CTE} SELECT * FROM current_values WHERE property_value IS NOT NULL"

STREAM_INTERACTION_MATRIX = f"""
WITH {EVENTS_CTE}, {INTERACTIONS_CTE}
SELECT user_id, item_id, interaction_value, event_count, last_event_at FROM interactions
"""

STREAM_USER_ACTIVITY = f"""
SELECT user_id, total_events, first_activity, last_activity, unique_items_viewed, total_purchases,
    view_to_cart_rate, cart_to_purchase_rate
FROM ({USER_ACTIVITY})
"""

STREAM_SESSION_FEATURES = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS session_duration, count(*) AS session_events,
    count(DISTINCT item_id) AS session_unique_items, {PURCHASE_COUNT} AS session_purchases
FROM ({SESSIONIZE}) GROUP BY user_id, session_id
"""

REQUEST_WINDOWS_CTE = """windowed AS (
    SELECT *, make_timestamp((epoch_us(logged_at) // 60000000 - unnest(range(5))) * 60000000) AS window_start
    FROM service_log WHERE kind = 'request'
)"""

REQUEST_RATE_AND_LATENCY = f"""
WITH {REQUEST_WINDOWS_CTE}
SELECT pod, window_start, count(*) AS requests, count(*) / 300 AS requests_per_second,
    avg(latency_seconds) FILTER (isfinite(latency_seconds)) AS mean_latency_seconds
FROM windowed GROUP BY pod, window_start
"""

SUCCESS_RATE = f"""
WITH {REQUEST_WINDOWS_CTE}
SELECT window_start, count(*) AS requests, count(*) FILTER (status = 'success') AS successes,
    successes / requests AS success_rate,
    CASE WHEN success_rate < 0.7 THEN 'red' WHEN success_rate < 0.9 THEN 'yellow' ELSE 'green' END AS band
FROM windowed GROUP BY window_start
"""

FEATURE_UPDATE_ERRORS = """
SELECT *, sum(errors) OVER (PARTITION BY pod ORDER BY minute_start)::BIGINT AS errors_total
FROM (
    SELECT pod, make_timestamp(epoch_us(logged_at) // 60000000 * 60000000) AS minute_start,
        count(*) AS refreshes, count(*) FILTER (status IS DISTINCT FROM 'success') AS errors
    FROM service_log WHERE kind = 'refresh' GROUP BY pod, minute_start
)
"""

LATENCY_HISTOGRAM = """
WITH bounded AS (
    SELECT pod, latency_seconds, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
        '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS upper_bound
    FROM service_log WHERE kind = 'request' AND isfinite(latency_seconds)
)
SELECT pod, upper_bound, count(*) FILTER (latency_seconds <= upper_bound::DOUBLE) AS requests,
    sum(latency_seconds) AS latency_sum
FROM bounded GROUP BY pod, upper_bound
"""
