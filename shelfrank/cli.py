"""Command-line interface: ``shelfrank <job> --option value ...``.

A job is a function whose first parameter is the SparkSession. Its other parameters become options: lists are
comma-separated, factor settings are a JSON object, and a grid is ``short``, ``full`` or a JSON object of lists.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factors import FactorSettings
from shelfrank.models.ranker import RankerSettings
from shelfrank.models.tuning import FULL_GRID, SHORT_GRID, Grid
from shelfrank.operators.cleaning import clean_events, build_data_quality_report
from shelfrank.operators.freshness import MAX_AGE_SECONDS
from shelfrank.operators.uncertainty import ALPHA
from shelfrank.plans import (
    event_history,
    feature_build,
    landing,
    model_training,
    monitoring,
    ranker_training,
    retraining_loop,
    serving,
)
from shelfrank.queries import get_all_queries
from shelfrank.session import build_session
from shelfrank.sources.csv_exports import EXPORTS
from shelfrank.sources.tables import read_table, stream_table, write_table
from shelfrank.streaming import features as feature_streams
from shelfrank.streaming import ingest, service_metrics, sessions
from shelfrank.streaming.recommendations import serve_requests


def validate(spark: SparkSession, raw: str) -> DataFrame:
    """Count data quality issues in the three raw tables."""
    return build_data_quality_report(
        *[read_table(spark, raw, export.table) for export in EXPORTS]
    )


def merge_events(
    spark: SparkSession,
    target: str,
    raw: str | None = None,
    posted: str | None = None,
    ingested: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge the ``raw`` clickstream and new ``posted`` or ``ingested`` event files into the event history."""
    if raw:
        event_history.merge_events(
            clean_events(read_table(spark, raw, "visitor_events")), target
        )
    if posted:
        event_history.merge_posted_events(
            read_table(spark, posted, "live_events"), target, as_of
        )
    if ingested:
        event_history.merge_posted_events(
            ingest.read_ingested_events(spark, ingested), target, as_of
        )
    return event_history.summarize_history_by_date(spark, target)


def tune_ranker(
    spark: SparkSession,
    examples: str,
    model: str,
    full_grid: bool = False,
    max_trials: int | None = None,
) -> DataFrame:
    """Tune the ranker's hyperparameters on ranking examples and save the best ones to ``model``."""
    examples_df = read_table(spark, examples, "ranking_examples")
    grid = FULL_GRID if full_grid else SHORT_GRID
    results = ranker_training.tune_ranker(
        examples_df, model, grid, max_trials=max_trials
    )
    return results.orderBy("validation_ndcg", ascending=False)


def train_ranker(
    spark: SparkSession, examples: str, model: str, groupwise: bool = False
) -> None:
    """Train a ranker on ranking examples and publish it to ``model``.

    Uses the tuned hyperparameters saved there, if any; ``groupwise`` selects the groupwise defaults instead.
    """
    settings = RankerSettings(loss="groupwise") if groupwise else None
    ranker_training.train_ranker(
        read_table(spark, examples, "ranking_examples"), model, settings
    )


def train_intervals(
    spark: SparkSession, examples: str, model: str, alpha: float = ALPHA
) -> None:
    """Train a ranker with prediction intervals on ranking examples and publish both to ``model``."""
    ranker_training.train_ranker_with_intervals(
        read_table(spark, examples, "ranking_examples"), model, alpha
    )


def ingest_events(
    spark: SparkSession, source: str, target: str, every: str | None = None
) -> None:
    """Validate the stream of posted events and write them partitioned by day."""
    ingest.ingest_events(stream_table(spark, source, "live_events"), target, every)


def track_features(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update item properties, the interaction matrix, user activity and sessions from raw streams."""
    property_changes = stream_table(spark, source, "item_properties", files_per_batch)
    feature_streams.track_item_properties(property_changes, target, every)
    events = clean_events(
        stream_table(spark, source, "visitor_events", files_per_batch)
    )
    feature_streams.track_interaction_matrix(events, target, every)
    feature_streams.track_user_activity(events, target, every)
    sessions.track_sessions(events, target, every)


def track_service(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    state_stores: int = service_metrics.NUM_STATE_STORES,
) -> None:
    """Incrementally update the five dashboard tables from the service log."""
    session = service_metrics.create_dashboard_session(spark, state_stores)
    for track_metric in (
        service_metrics.track_request_rate,
        service_metrics.track_success_rate,
        service_metrics.track_latency_percentiles,
        service_metrics.track_latency_histogram,
        service_metrics.track_refresh_errors,
    ):
        track_metric(stream_table(session, source, "service_log"), target, every)
    if every:
        session.streams.awaitAnyTermination()


def serve(
    spark: SparkSession,
    requests: str,
    models: str,
    features: str,
    target: str,
    posted: str | None = None,
    half_width: float | None = None,
    every: str | None = None,
    refresh_seconds: float = MAX_AGE_SECONDS,
) -> None:
    """Serve recommendations for the request stream, refreshing features hourly from ``posted`` events if given."""
    service_log = stream_table(spark, requests, "service_log")
    serve_requests(
        service_log,
        models,
        features,
        target,
        half_width,
        every,
        posted,
        refresh_seconds,
    )


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on the tables in ``data`` and write the result to ``output`` if given."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(queries)}."
        )
    result = queries[name](spark, data)
    return write_table(result, output, name) if output else result


JOBS: dict[str, Callable] = {
    "land": landing.land_folder,
    "sample": landing.sample_folder,
    "validate": validate,
    "merge-events": merge_events,
    "build-features": feature_build.build_features,
    "posted-to-features": event_history.posted_events_to_features,
    "train": model_training.train_models,
    "train-and-serve": retraining_loop.train_and_serve,
    "tune-ranker": tune_ranker,
    "train-ranker": train_ranker,
    "train-intervals": train_intervals,
    "recommend": serving.recommend,
    "precompute": serving.precompute_recommendations,
    "monitor": monitoring.run_monitoring,
    "health": monitoring.report_health,
    "summarise-metrics": monitoring.summarise_metrics,
    "decide-retraining": monitoring.decide_retraining,
    "monitor-and-retrain": retraining_loop.monitor_and_retrain,
    "ingest-events": ingest_events,
    "track-features": track_features,
    "track-service": track_service,
    "serve": serve,
    "query": run_query,
}

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    FactorSettings: lambda text: FactorSettings(**json.loads(text)),
    Grid: lambda text: {"short": SHORT_GRID, "full": FULL_GRID}.get(text)
    or json.loads(text),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run a job of the shop recommender."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = parameter.annotation
            arg_type = (
                get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
            )
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if arg_type is bool:
                subparser.add_argument(option, action="store_true")
            elif arg_type in _ARG_PARSERS:
                subparser.add_argument(
                    option,
                    type=_ARG_PARSERS[arg_type],
                    required=default is parameter.empty,
                    default=default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result, and await termination if streaming queries are still active."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = SparkSession.getActiveSession() or build_session(f"shelfrank {job_name}")
    result = JOBS[job_name](spark, **options)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    if spark.streams.active:
        spark.streams.awaitAnyTermination()
