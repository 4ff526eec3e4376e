"""Streaming jobs that process all available data in an input table and return their output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.cleaning import clean_events
from shelfrank.plans import event_history
from shelfrank.queries.serving import DEPLOYED_HALF_WIDTH
from shelfrank.sources.tables import read_table, stream_table
from shelfrank.sources.workspace import new_scratch_path
from shelfrank.streaming import features, service_metrics
from shelfrank.streaming.ingest import ingest_events
from shelfrank.streaming.recommendations import serve_requests
from shelfrank.streaming.sessions import track_sessions


def _stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(stream_table(spark, data_dir, "visitor_events"))


def _stream_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "service_log")


def _run_dashboard_query(
    track_metric: Callable[[DataFrame, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    return track_metric(
        _stream_service_log(service_metrics.create_dashboard_session(spark), data_dir),
        new_scratch_path(spark, "dashboards"),
    )


def _select_items_and_scores(responses: DataFrame, *extra_columns: str) -> DataFrame:
    item_ids = F.col("recommendations.item_id")
    scores = F.col("recommendations.score")
    return responses.select(
        "log_id",
        "user_id",
        "outcome",
        item_ids.alias("item_ids"),
        scores.alias("scores"),
        *extra_columns
    )


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid posted events as JSON partitioned by date and return the stored rows."""
    return ingest_events(
        stream_table(spark, data_dir, "live_events"), new_scratch_path(spark, "posted")
    )


def merge_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge posted events into the event history and return its daily counts."""
    history_path = new_scratch_path(spark, "history")
    event_history.merge_events(
        clean_events(read_table(spark, data_dir, "visitor_events")), history_path
    )
    event_history.merge_posted_events(
        read_table(spark, data_dir, "live_events"), history_path
    )
    return event_history.summarize_history_by_date(spark, history_path)


def posted_events_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted events, merge those timestamped up to the latest ``received_at``, and return user features."""
    ingest_path, history_path, processed_path = (
        new_scratch_path(spark, name) for name in ("posted", "history", "processed")
    )
    ingest_events(stream_table(spark, data_dir, "live_events"), ingest_path)
    as_of = (
        read_table(spark, data_dir, "live_events")
        .agg(F.max("received_at"))
        .toArrow()[0][0]
        .as_py()
    )
    return event_history.posted_events_to_features(
        spark, ingest_path, data_dir, history_path, processed_path, as_of
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, recommended items and scores for each request."""
    output_path = new_scratch_path(spark, "responses")
    return _select_items_and_scores(
        serve_requests(
            _stream_service_log(spark, data_dir),
            data_dir,
            data_dir,
            output_path,
            DEPLOYED_HALF_WIDTH,
        )
    )


def serve_with_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request using features that include events posted before the start of the request's hour."""
    output_path = new_scratch_path(spark, "responses")
    responses = serve_requests(
        _stream_service_log(spark, data_dir),
        data_dir,
        data_dir,
        output_path,
        DEPLOYED_HALF_WIDTH,
        posted=data_dir,
    )
    return _select_items_and_scores(responses, "feature_timestamp")


def upsert_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert item properties from the change log and return the latest value of each."""
    changes = stream_table(spark, data_dir, "item_properties")
    return features.track_item_properties(changes, new_scratch_path(spark, "features"))


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the time-decayed interaction matrix from the event stream."""
    return features.track_interaction_matrix(
        _stream_clean_events(spark, data_dir), new_scratch_path(spark, "features")
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's lifetime activity from the event stream."""
    return features.track_user_activity(
        _stream_clean_events(spark, data_dir), new_scratch_path(spark, "features")
    )


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-session features from events that may arrive out of order."""
    return track_sessions(
        _stream_clean_events(spark, data_dir), new_scratch_path(spark, "features")
    )


def request_rate_and_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second and mean latency per pod over sliding five-minute windows."""
    return _run_dashboard_query(service_metrics.track_request_rate, spark, data_dir)


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request success rate and its alert colour over sliding five-minute windows."""
    return _run_dashboard_query(service_metrics.track_success_rate, spark, data_dir)


def feature_update_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of failed feature refreshes per pod."""
    return _run_dashboard_query(service_metrics.track_refresh_errors, spark, data_dir)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative request latency histogram per pod."""
    return _run_dashboard_query(
        service_metrics.track_latency_histogram, spark, data_dir
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency over sliding five-minute windows."""
    return _run_dashboard_query(
        service_metrics.track_latency_percentiles, spark, data_dir
    )
