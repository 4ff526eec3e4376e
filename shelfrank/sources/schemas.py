"""Explicit schemas, so that no job relies on schema inference."""

# Input table schemas, keyed by table name.
SCHEMAS = {
    "visitor_events": "timestamp_ms bigint, visitorid bigint, event string, itemid bigint, transactionid bigint",
    "item_properties": "timestamp_ms bigint, itemid bigint, property string, property_value string",
    "category_tree": "categoryid bigint, parentid bigint",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "live_events": (
        "received_at timestamp, user_id string, item_id string, event_type string, event_time string, "
        "metadata string"
    ),
    "service_log": (
        "log_id bigint, logged_at timestamp, pod string, kind string, user_id string, n_items int, "
        "include_metadata boolean, min_confidence double, status string, latency_seconds double"
    ),
    "user_factors": "user_id bigint, factors array<float>",
    "item_factors": "item_id bigint, factors array<float>",
    "ranker_trees": "tree_id bigint, splits array<struct<feature:string,border:double>>, leaves array<double>",
    "ranking_examples": (
        "example_id bigint, user_id bigint, item_id bigint, example_at timestamp, als_score double, "
        "user_events bigint, user_purchases bigint, item_events bigint, item_purchases bigint, "
        "price double, category string, actual_score double, purchase_value double"
    ),
    "served_predictions": (
        "user_id bigint, item_id bigint, score double, confidence_lower double, confidence_upper double, "
        "model_version string, predicted_at timestamp"
    ),
    "metric_lines": "entry_id bigint, metric_type string, line_text string",
}

CLEAN_EVENTS_SCHEMA = "ts timestamp, user_id bigint, item_id bigint, event string, event_type int, transactionid bigint"

INGESTED_EVENTS_SCHEMA = (
    "event_id string, user_id string, item_id string, event_type string, epoch_seconds double, metadata string, "
    "event_date string"
)

RECOMMENDATIONS_TYPE = (
    "array<struct<item_id:bigint,score:double,als_score:double,confidence_lower:double,"
    "confidence_upper:double,metadata:struct<category:string,price:double,popularity:double>>>"
)

RESPONSES_SCHEMA = (
    f"log_id bigint, user_id string, outcome string, recommendations {RECOMMENDATIONS_TYPE}, "
    "model_version string, feature_timestamp timestamp, requested_at timestamp"
)
