"""DuckDB SQL equivalents of the monitoring queries."""

from shelfrank.queries.features_sql import USER_ACTIVITY_COLUMNS
from shelfrank.queries.shared_sql import (
    CATALOGUE_CTE,
    DAY_MS,
    EVENTS_CTE,
    INTERACTION_STRENGTH,
    parse_epoch_micros_sql,
    mean,
)

_WEEK_MS = 7 * DAY_MS
_WEEK_MICROS = 1000 * _WEEK_MS

_HAS_FINITE_BOUNDS = "isfinite(confidence_lower) AND isfinite(confidence_upper)"
_HAS_USER_AND_ITEM = "user_id IS NOT NULL AND item_id IS NOT NULL"

_ACTUALS_CTE = f"""{EVENTS_CTE}, actuals AS (
    SELECT user_id, item_id, {INTERACTION_STRENGTH} AS label, bool_or(event = 'view') AS viewed,
        bool_or(event = 'transaction') AS purchased
    FROM clean WHERE age_ms < {_WEEK_MS} GROUP BY user_id, item_id
), versions AS (
    SELECT DISTINCT model_version FROM served_predictions
)"""

_RANKING_QUALITY = f"""
WITH {_ACTUALS_CTE}, ideal AS (
    SELECT user_id, count(*) AS relevant, sum(label / log2(place + 1)) FILTER (place <= 10) AS ideal_gain
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY label DESC) AS place
        FROM actuals WHERE label > 0
    ) GROUP BY user_id
), ranked AS (
    SELECT model_version, user_id, item_id,
        row_number() OVER (PARTITION BY model_version, user_id ORDER BY max(score) DESC, item_id) AS place
    FROM served_predictions WHERE {_HAS_USER_AND_ITEM} AND isfinite(score)
    GROUP BY model_version, user_id, item_id QUALIFY place <= 10
), judged AS (
    SELECT *, count(*) FILTER (label > 0) OVER (PARTITION BY model_version, user_id ORDER BY place) AS hits
    FROM ranked LEFT JOIN actuals USING (user_id, item_id)
), users AS (
    SELECT model_version, user_id, coalesce(sum(label / log2(place + 1)), 0) / ideal_gain AS ndcg,
        coalesce(sum(hits / place) FILTER (label > 0), 0) / least(10, relevant) AS ap,
        coalesce(1 / min(place) FILTER (label > 0), 0) AS rr, max(hits) / 10 AS p, max(hits) / relevant AS r
    FROM judged JOIN ideal USING (user_id) GROUP BY model_version, user_id, relevant, ideal_gain
)
SELECT model_version, count(user_id) AS evaluated_users, avg(ndcg) AS ndcg, avg(ap) AS mean_ap, avg(rr) AS mrr,
    avg(p) AS precision_at_10, avg(r) AS recall_at_10
FROM versions LEFT JOIN users USING (model_version) GROUP BY model_version
"""

NDCG_MAP = (
    f"SELECT model_version, evaluated_users, ndcg, mean_ap FROM ({_RANKING_QUALITY})"
)

MRR_PRECISION_RECALL = f"SELECT * EXCLUDE (ndcg, mean_ap) FROM ({_RANKING_QUALITY})"

RECOMMENDATION_CONVERSION = f"""
WITH {_ACTUALS_CTE}, pairs AS (
    SELECT * FROM (SELECT DISTINCT model_version, user_id, item_id FROM served_predictions WHERE {_HAS_USER_AND_ITEM})
    LEFT JOIN actuals USING (user_id, item_id)
)
SELECT model_version, count(item_id) AS recommended_pairs, count(*) FILTER (viewed) AS viewed_pairs,
    count(*) FILTER (purchased) AS purchased_pairs, viewed_pairs / nullif(recommended_pairs, 0) AS ctr,
    purchased_pairs / nullif(recommended_pairs, 0) AS conversion_rate
FROM versions LEFT JOIN pairs USING (model_version) GROUP BY model_version
"""

PERFORMANCE_RECORD = f"""
WITH {_ACTUALS_CTE}, intervals AS (
    SELECT model_version, count(*) AS bounded_rows,
        avg(confidence_upper - confidence_lower) AS avg_confidence_interval,
        count(*) FILTER (label BETWEEN confidence_lower AND confidence_upper) / count(*) AS coverage
    FROM served_predictions LEFT JOIN actuals USING (user_id, item_id)
    WHERE {_HAS_USER_AND_ITEM} AND {_HAS_FINITE_BOUNDS} GROUP BY model_version
)
SELECT model_version, ndcg, ctr, conversion_rate, coalesce(bounded_rows, 0) AS bounded_rows,
    avg_confidence_interval, coverage
FROM ({NDCG_MAP}) JOIN ({RECOMMENDATION_CONVERSION}) USING (model_version)
LEFT JOIN intervals USING (model_version)
"""

UNCERTAINTY_SUMMARY = f"""
SELECT model_version, user_id, predicted_at, count(*) AS predictions, avg(width) AS mean_uncertainty,
    max(width) AS max_uncertainty, avg((width > 0.9)::INTEGER) AS uncertain_predictions,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM (SELECT *, confidence_upper - confidence_lower AS width FROM served_predictions)
WHERE user_id IS NOT NULL AND isfinite(score) AND {_HAS_FINITE_BOUNDS}
GROUP BY model_version, user_id, predicted_at
"""

_HAS_SUBSEQUENT_EVENT = """EXISTS (SELECT 1 FROM clean e WHERE e.user_id = p.user_id AND e.item_id = p.item_id
    AND e.ms * 1000 >= epoch_us(p.predicted_at) AND e.event_type >= {code})"""

UNCERTAINTY_ALERTS = f"""
WITH {EVENTS_CTE}, {CATALOGUE_CTE}, judged AS (
    SELECT model_version, p.user_id, price, confidence_upper - confidence_lower AS width,
        {_HAS_SUBSEQUENT_EVENT.format(code=1)} AS positive, {_HAS_SUBSEQUENT_EVENT.format(code=3)} AS bought
    FROM (SELECT * FROM served_predictions WHERE {_HAS_USER_AND_ITEM} AND {_HAS_FINITE_BOUNDS}) p
    LEFT JOIN catalogue ON catalogue.item_id = p.item_id
), used AS (
    SELECT *, count(*) FILTER (positive) OVER (PARTITION BY model_version, user_id) < 5 AS cold FROM judged
), metrics AS (
    SELECT model_version,
        unnest(['uncertain_ctr_ratio', 'user_coverage', 'revenue_at_risk', 'cold_start_uncertainty']) AS metric,
        unnest([
            avg((width > 0.9)::INTEGER) FILTER (positive),
            count(DISTINCT user_id) FILTER (width <= 0.9) / count(DISTINCT user_id),
            coalesce(sum(price) FILTER (bought AND width > 0.9), 0),
            avg(width) FILTER (cold)
        ]) AS metric_value,
        unnest([0.3, 0.7, 1000, 0.5])::DOUBLE AS threshold
    FROM used GROUP BY model_version
)
SELECT *, coalesce(
    CASE WHEN metric = 'user_coverage' THEN metric_value < threshold ELSE metric_value > threshold END, false
) AS alert
FROM metrics
"""


def _unpivot_features_cte(table: str, features: list[str]) -> str:
    return (
        "vals AS ("
        + " UNION ALL ".join(
            f"SELECT '{name}' AS feature, is_current, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x"
            f" FROM {table}"
            for name in features
        )
        + ")"
    )


_FEATURES = [
    "als_score",
    "user_events",
    "user_purchases",
    "item_events",
    "item_purchases",
    "price",
]

_EXAMPLES_CTE = f"""examples AS (
    SELECT *, epoch_us(max(example_at) OVER ()) - epoch_us(example_at) < {_WEEK_MICROS} AS is_current
    FROM ranking_examples
)"""

BASELINE_PROFILE = f"""
WITH {_EXAMPLES_CTE}, {_unpivot_features_cte("examples", [*_FEATURES, "actual_score", "purchase_value"])}
SELECT feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM vals GROUP BY feature
"""

_MOMENTS_CTE = """moments AS (
    SELECT feature, avg(x) FILTER (NOT is_current) AS baseline_mean, avg(x) FILTER (is_current) AS current_mean,
        stddev_samp(x) FILTER (NOT is_current) AS baseline_std, stddev_samp(x) FILTER (is_current) AS current_std,
        abs(current_mean - baseline_mean) AS mean_difference, abs(current_std - baseline_std) AS std_difference
    FROM vals GROUP BY feature HAVING baseline_mean IS NOT NULL
)"""

_KS_TESTS_CTE = """steps AS (
    SELECT feature, count(*) FILTER (is_current) OVER whole AS n, count(*) FILTER (NOT is_current) OVER whole AS m,
        count(*) FILTER (is_current) OVER so_far / n - count(*) FILTER (NOT is_current) OVER so_far / m AS gap
    FROM vals WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
), gaps AS (
    SELECT feature, n, m, max(abs(gap)) AS ks_statistic, ks_statistic * sqrt(n * m / (n + m)) AS scaled
    FROM steps WHERE n > 0 AND m > 0 GROUP BY feature, n, m
), series AS (
    SELECT *, 2 * list_sum(list_transform(
        range(1, 101), lambda j: pow(-1, j - 1) * exp(-2 * j * j * scaled * scaled))) AS total
    FROM gaps
), tests AS (
    SELECT feature, n AS current_count, m AS baseline_count, ks_statistic,
        CASE WHEN scaled < 0.2 THEN 1 WHEN total < 1e-300 THEN 0 ELSE total END AS p_value,
        p_value < 0.05 AS drifted
    FROM series
)"""

MOMENT_DRIFT = f"WITH {_EXAMPLES_CTE}, {_unpivot_features_cte('examples', _FEATURES)}, {_MOMENTS_CTE} SELECT * FROM moments"

KS_DRIFT = f"WITH {_EXAMPLES_CTE}, {_unpivot_features_cte('examples', _FEATURES)}, {_KS_TESTS_CTE} SELECT * FROM tests"

PROFILE_DRIFT = f"""
WITH {_EXAMPLES_CTE}, {_unpivot_features_cte("examples", _FEATURES)}, baseline AS (
    SELECT feature, {mean("x")} AS mean, stddev_samp(x) AS std, unnest([0.25, 0.5, 0.75])::DOUBLE AS p,
        unnest(quantile_cont(x, [0.25, 0.5, 0.75])) AS q
    FROM vals WHERE NOT is_current AND x IS NOT NULL GROUP BY feature
), compared AS (
    SELECT feature, count(*) AS current_count, abs(avg(x) - mean) AS mean_difference,
        abs(stddev_samp(x) - std) AS std_difference,
        greatest(0, avg((x < q)::INTEGER) - p, p - avg((x <= q)::INTEGER)) AS quartile_gap,
        greatest(avg((x < mean)::INTEGER), avg((x > mean)::INTEGER)) AS ks_against_mean
    FROM vals JOIN baseline USING (feature) WHERE is_current AND x IS NOT NULL GROUP BY feature, mean, std, p
)
SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY feature ORDER BY quartile_gap DESC) = 1
"""

_BEHAVIOUR_FEATURES = [
    "total_events",
    "unique_items_viewed",
    "total_purchases",
    "activity_duration_days",
    "event_view_count",
    "event_addtocart_count",
    "event_transaction_count",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
]

USER_FEATURE_DRIFT = f"""
WITH {EVENTS_CTE}, weeks AS (
    SELECT age_ms // {_WEEK_MS} = 0 AS is_current, {USER_ACTIVITY_COLUMNS}
    FROM clean GROUP BY user_id, age_ms // {_WEEK_MS}
), {_unpivot_features_cte("weeks", _BEHAVIOUR_FEATURES)}, {_MOMENTS_CTE}, {_KS_TESTS_CTE}
SELECT feature, ks_statistic, p_value, mean_difference, std_difference, drifted
FROM tests JOIN moments USING (feature)
"""

_METRIC_RECORDS_CTE = f"""documents AS (
    SELECT entry_id, metric_type, CASE WHEN json_valid(line_text) THEN line_text END::JSON AS line FROM metric_lines
), fields AS (
    SELECT *, json_extract_string(line, '$.timestamp') AS time_text FROM documents
), parsed AS (
    SELECT entry_id, metric_type, line, {parse_epoch_micros_sql("time_text")} AS micros,
        CASE WHEN metric_type = 'performance' AND json_type(line, '$.ndcg') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(line, '$.ndcg')::DOUBLE END AS ndcg,
        CASE WHEN metric_type = 'drift' AND json_type(line, '$.drift_detected') = 'BOOLEAN'
            THEN json_extract(line, '$.drift_detected')::BOOLEAN END AS flag
    FROM fields
), records AS (
    SELECT *, make_timestamp(micros) AS recorded_at FROM parsed
    WHERE micros IS NOT NULL AND (isfinite(ndcg) OR flag IS NOT NULL)
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY metric_type ORDER BY entry_id) - 1 AS record_number
    FROM records WHERE micros >= (SELECT max(micros) FROM records) - {_WEEK_MICROS}
)"""

RECENT_METRICS = f"""
WITH {_METRIC_RECORDS_CTE}
SELECT entry_id, metric_type, recorded_at, record_number,
    CASE WHEN metric_type = 'performance' THEN json_extract_string(line, '$.model_version') END AS model_version,
    ndcg, flag AS drift_detected,
    CASE WHEN metric_type = 'drift' THEN list_sort(list_filter(
        coalesce(json_keys(line, '$.drift_metrics'), []),
        lambda name: try_cast(json_extract(line, '/drift_metrics/' || name || '/p_value') AS DOUBLE) < 0.05
    )) END AS drifted_features
FROM recent
"""

_RETRAINING_DECISION_COLUMNS = """arg_min(ndcg, entry_id) AS baseline_ndcg, arg_max(ndcg, entry_id) AS current_ndcg,
    (baseline_ndcg - current_ndcg) / nullif(baseline_ndcg, 0) AS degradation,
    arg_max(flag, entry_id) AS drift_detected,
    count(ndcg) > 0 AND count(flag) > 0 AND coalesce(degradation > 0.1 OR drift_detected, false)
        AS retraining_needed"""

RETRAINING_DECISION = f"WITH {_METRIC_RECORDS_CTE} SELECT max(recorded_at) AS as_of, {_RETRAINING_DECISION_COLUMNS} FROM recent"

METRICS_SUMMARY = f"""
WITH {_METRIC_RECORDS_CTE}
SELECT count(ndcg) AS performance_records, count(flag) AS drift_records, avg(ndcg) AS ndcg_mean,
    stddev_pop(ndcg) AS ndcg_std, CASE WHEN count(ndcg) > 1 THEN regr_slope(ndcg, record_number) END AS ndcg_trend,
    avg(flag::INTEGER) AS drift_frequency, arg_max(flag, entry_id) AS last_drift_detected,
    (SELECT retraining_needed FROM (SELECT {_RETRAINING_DECISION_COLUMNS} FROM recent)) AS retraining_needed
FROM recent HAVING count(ndcg) > 0 AND count(flag) > 0
"""

RETRAINING_HISTORY = f"""
WITH {_METRIC_RECORDS_CTE}, dates AS (SELECT DISTINCT recorded_at::DATE AS as_of_date FROM records)
SELECT as_of_date, {_RETRAINING_DECISION_COLUMNS}
FROM dates JOIN records ON recorded_at::DATE BETWEEN as_of_date - 6 AND as_of_date GROUP BY as_of_date
"""

MONITORING_RUN = f"""
WITH {EVENTS_CTE}, {_METRIC_RECORDS_CTE}, runs AS (
    SELECT model_version, (SELECT max(ts) FROM clean) AS as_of, p.* EXCLUDE (model_version, bounded_rows),
        (SELECT coalesce(bool_or(drifted), false) FROM ({USER_FEATURE_DRIFT})) AS drift_detected,
        coalesce((
            SELECT arg_min(records.ndcg, entry_id) FROM records
            WHERE micros >= (SELECT max(ms) * 1000 FROM clean) - {_WEEK_MICROS}
        ), p.ndcg) AS baseline_ndcg
    FROM ({PERFORMANCE_RECORD}) p
)
SELECT *, coalesce(drift_detected OR (baseline_ndcg - ndcg) / nullif(baseline_ndcg, 0) > 0.1, false)
    AS retraining_needed
FROM runs
"""

FEATURE_FRESHNESS = """
SELECT r.log_id, r.pod, max(f.logged_at) AS last_refresh_at,
    (epoch_us(r.logged_at) - epoch_us(last_refresh_at)) / 1e6 AS age_seconds,
    coalesce(age_seconds > 3600, true) AS stale
FROM service_log r LEFT JOIN (SELECT * FROM service_log WHERE kind = 'refresh' AND status = 'success') f
    ON f.pod = r.pod AND f.logged_at <= r.logged_at
WHERE r.kind = 'request' GROUP BY r.log_id, r.pod, r.logged_at
"""

SERVICE_HEALTH = """
SELECT *, (epoch_us(as_of) - epoch_us(last_refresh_at)) / 1e6 AS age_seconds,
    coalesce(age_seconds > 3600, true) AS stale, '1.0.0' AS model_version
FROM (
    SELECT pod, max(logged_at) AS last_seen_at,
        max(logged_at) FILTER (kind = 'refresh' AND status = 'success') AS last_refresh_at,
        max(max(logged_at)) OVER () AS as_of
    FROM service_log GROUP BY pod
)
"""
