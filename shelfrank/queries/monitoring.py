"""Queries for served prediction quality, drift detection and retraining decisions."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import drift, evaluation, freshness, retraining, uncertainty
from shelfrank.operators.catalogue import item_catalogue
from shelfrank.plans import monitoring, retraining_loop
from shelfrank.plans.ranker_training import publish_alerts
from shelfrank.sources.metric_logs import read_metric_lines
from shelfrank.sources.raw_inputs import read_events
from shelfrank.sources.tables import read_table, write_table
from shelfrank.sources.workspace import new_scratch_path

_NUMERIC_FEATURES = (
    "als_score",
    "user_events",
    "user_purchases",
    "item_events",
    "item_purchases",
    "price",
)
_NUMERIC_COLUMNS = (*_NUMERIC_FEATURES, "actual_score", "purchase_value")


def _read_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_predictions")


def _read_actual_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.actual_outcomes(
        read_events(spark, data_dir, evaluation.ACTUALS_DAYS)
    )


def _read_examples_with_current_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.mark_current(
        read_table(spark, data_dir, "ranking_examples"), "example_at"
    )


def monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance, drift and the retraining decision per model version, and write logs and snapshots."""
    output_dir = new_scratch_path(spark, "monitoring")
    return monitoring.run_monitoring(
        spark, data_dir, data_dir, output_dir, output_dir, archive=data_dir
    )


def monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model version and publish a replacement for those that need retraining."""
    logs_dir, processed_dir, models_dir = (
        new_scratch_path(spark, name) for name in ("monitoring", "processed", "models")
    )
    return retraining_loop.monitor_and_retrain(
        spark, data_dir, data_dir, logs_dir, processed_dir, models_dir, archive=data_dir
    )


def performance_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log ranking quality, CTR, conversion rate and interval coverage per model version."""
    events = read_events(spark, data_dir, evaluation.ACTUALS_DAYS)
    logs_dir = new_scratch_path(spark, "monitoring")
    return monitoring.record_performance(
        _read_served_predictions(spark, data_dir),
        events,
        logs_dir,
        monitoring.latest_event_time(events),
    )


def user_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the latest week's user behaviour for drift against all earlier weeks, and log the result."""
    events = read_events(spark, data_dir)
    return monitoring.record_drift(
        events,
        new_scratch_path(spark, "monitoring"),
        monitoring.latest_event_time(events),
    )


def ndcg_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 and MAP@10 per model version."""
    ranking_metrics = evaluation.served_ranking_quality(
        _read_served_predictions(spark, data_dir),
        _read_actual_outcomes(spark, data_dir),
    )
    return ranking_metrics.select("model_version", "evaluated_users", "ndcg", "mean_ap")


def mrr_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR@10, precision@10 and recall@10 per model version."""
    ranking_metrics = evaluation.served_ranking_quality(
        _read_served_predictions(spark, data_dir),
        _read_actual_outcomes(spark, data_dir),
    )
    return ranking_metrics.drop("ndcg", "mean_ap")


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through and conversion rates of each model version's recommendations."""
    return evaluation.conversion_rates(
        _read_served_predictions(spark, data_dir),
        _read_actual_outcomes(spark, data_dir),
    )


def uncertainty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the uncertainty and score range of each served recommendation list."""
    return uncertainty.summarize_list_uncertainty(
        _read_served_predictions(spark, data_dir)
    )


def uncertainty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the business impact of uncertain predictions against fixed thresholds, and write the reports."""
    prices = item_catalogue(read_table(spark, data_dir, "item_properties"), ["price"])
    predictions_with_outcomes = uncertainty.attach_outcomes(
        _read_served_predictions(spark, data_dir), read_events(spark, data_dir), prices
    )
    return publish_alerts(
        uncertainty.uncertainty_alerts(predictions_with_outcomes),
        new_scratch_path(spark, "monitoring"),
    )


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of each numeric column in the training data."""
    return drift.profile(
        read_table(spark, data_dir, "ranking_examples"), _NUMERIC_COLUMNS
    )


def baseline_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline profile in a single scan, using approximate quartiles."""
    return drift.approximate_profile(
        read_table(spark, data_dir, "ranking_examples"), _NUMERIC_COLUMNS
    )


def moment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ranking feature's mean and standard deviation in the latest week with the baseline."""
    return drift.moment_drift(
        _read_examples_with_current_flag(spark, data_dir), _NUMERIC_FEATURES
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each ranking feature, comparing the latest week with the baseline."""
    return drift.ks_drift(
        _read_examples_with_current_flag(spark, data_dir), _NUMERIC_FEATURES
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ranking feature's drift in the latest week using only a stored profile of earlier weeks."""
    examples = _read_examples_with_current_flag(spark, data_dir)
    baseline = drift.profile(examples.filter("NOT current"), _NUMERIC_FEATURES)
    stored_baseline = write_table(
        baseline, new_scratch_path(spark, "monitoring"), "baseline_profile"
    )
    return drift.profile_drift(
        examples.filter("current"), _NUMERIC_FEATURES, stored_baseline
    )


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week of the performance and drift logs as typed rows, numbered in append order."""
    records = retraining.numbered(monitoring.recent_records(spark, data_dir))
    result_columns = ["model_version", "ndcg", "drift_detected", "drifted_features"]
    return records.select(
        "entry_id", "metric_type", "recorded_at", "record_number", *result_columns
    )


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the last week of monitoring metrics in a single row."""
    return monitoring.summarise_metrics(spark, data_dir)


def retraining_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from the monitoring logs whether retraining is currently needed."""
    return monitoring.decide_retraining(spark, data_dir)


def retraining_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the retraining rule as of each historical date."""
    return retraining.retraining_history(
        retraining.metric_records(read_metric_lines(spark, data_dir))
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the features used to serve each request, and flag stale ones."""
    return freshness.feature_freshness(read_table(spark, data_dir, "service_log"))


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pod's last seen time, last refresh time, feature staleness and served model version."""
    return monitoring.report_health(spark, data_dir, data_dir)
