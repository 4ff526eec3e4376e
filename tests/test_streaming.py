"""Tests that streaming jobs match batch results with out-of-order input, multiple micro-batches and crash recovery."""

from math import ceil, floor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from shelfrank.operators.cleaning import clean_events
from shelfrank.queries import streams_sql
from shelfrank.sources.tables import read_table, stream_table
from shelfrank.streaming import features, service_metrics
from shelfrank.streaming.ingest import ingest_events
from shelfrank.streaming.sessions import track_sessions
from tests.odd_tables import write_input_table
from tests.support import (
    DAY_MS,
    MINUTE_MS,
    assert_matches_sql,
    from_epoch_ms,
    append_input_file,
    make_input_table,
    rows,
    run_sql,
    settings,
)


def run_with_checkpoint_recovery(spark, source_dir, table_name, tmp_path, job):
    """Run ``job`` on two batches of a shuffled table, delete its last checkpoint commit, and restart it with a third batch."""
    table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
    shuffled_indices = Random(0).sample(range(table.num_rows), table.num_rows)
    input_dir = tmp_path / "in" / f"{table_name}.parquet"
    output_dir = tmp_path / "out"
    input_dir.mkdir(parents=True)

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return job(
                stream_table(
                    spark, str(input_dir.parent), table_name, files_per_batch=1
                ),
                str(output_dir),
            )

    run_batches(0, 1)
    commit_files = list(output_dir.glob("_checkpoints/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return run_batches(2)


def with_event_cleaning(job):
    return lambda raw_df, output_dir: job(clean_events(raw_df), output_dir)


# Test ID -> (input table, streaming job, reference SQL for the expected result).
STREAMING_JOBS = {
    "ingest": ("live_events", ingest_events, streams_sql.STREAM_INGEST_EVENTS),
    "properties": (
        "item_properties",
        features.track_item_properties,
        streams_sql.UPSERT_ITEM_PROPERTIES,
    ),
    "matrix": (
        "visitor_events",
        with_event_cleaning(features.track_interaction_matrix),
        streams_sql.STREAM_INTERACTION_MATRIX,
    ),
    "users": (
        "visitor_events",
        with_event_cleaning(features.track_user_activity),
        streams_sql.STREAM_USER_ACTIVITY,
    ),
    "sessions": (
        "visitor_events",
        with_event_cleaning(track_sessions),
        streams_sql.STREAM_SESSION_FEATURES,
    ),
    "rate": (
        "service_log",
        service_metrics.track_request_rate,
        streams_sql.REQUEST_RATE_AND_LATENCY,
    ),
    "success": (
        "service_log",
        service_metrics.track_success_rate,
        streams_sql.SUCCESS_RATE,
    ),
    "errors": (
        "service_log",
        service_metrics.track_refresh_errors,
        streams_sql.FEATURE_UPDATE_ERRORS,
    ),
    "histogram": (
        "service_log",
        service_metrics.track_latency_histogram,
        streams_sql.LATENCY_HISTOGRAM,
    ),
}


@pytest.mark.parametrize(
    "name, job, statement", STREAMING_JOBS.values(), ids=list(STREAMING_JOBS)
)
def test_stream_matches_batch_result_after_checkpoint_recovery(
    spark, odd_dir, tmp_path, name, job, statement
):
    result_df = run_with_checkpoint_recovery(spark, odd_dir, name, tmp_path, job)
    assert_matches_sql(result_df, statement, odd_dir)
    if job is ingest_events:
        rejected_df = read_table(
            spark, str(tmp_path / "out"), "rejected_events"
        ).filter("reason IS NOT NULL")
        assert (
            result_df.count() + rejected_df.count()
            == read_table(spark, odd_dir, name).count()
        )


def test_latency_percentiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(0)
    log_rows = [
        (
            n,
            from_epoch_ms(n * 10),
            "a",
            "request",
            None,
            None,
            None,
            None,
            None,
            rng.expovariate(9),
        )
        for n in range(20_000)
    ]
    write_input_table(
        tmp_path,
        "service_log",
        [*log_rows, (-1, from_epoch_ms(0), "a", "request", *[None] * 5, float("nan"))],
    )
    actual = rows(
        run_with_checkpoint_recovery(
            spark,
            tmp_path,
            "service_log",
            tmp_path,
            service_metrics.track_latency_percentiles,
        )
    )
    statement = f"""WITH {streams_sql.REQUEST_WINDOWS_CTE} SELECT window_start, list_sort(list(latency_seconds))
        FROM windowed WHERE isfinite(latency_seconds) GROUP BY window_start"""
    _, expected_windows = run_sql(statement, tmp_path)
    for (start, count, *percentiles), (expected_start, latencies) in zip(
        actual, expected_windows, strict=True
    ):
        assert (start, count) == (expected_start, len(latencies))
        for quantile, value in zip([0.5, 0.95, 0.99], percentiles):
            assert (
                latencies[floor((quantile - 0.003) * count)]
                <= value
                <= latencies[ceil((quantile + 0.003) * count)]
            )


def test_late_event_merges_two_existing_sessions(spark, tmp_path):
    def run_batch(*events):
        records = [
            (minutes * MINUTE_MS, 1, "view", item_id, None)
            for minutes, item_id in events
        ]
        append_input_file(
            make_input_table(spark, "visitor_events", records),
            tmp_path,
            "visitor_events",
        )
        stream_df = clean_events(stream_table(spark, str(tmp_path), "visitor_events"))
        return rows(track_sessions(stream_df, str(tmp_path / "out")))

    assert len(run_batch((0, 5), (60, 5), (61, 6))) == 2
    assert run_batch((30, 6)) == [
        (1, from_epoch_ms(0), from_epoch_ms(61 * MINUTE_MS), 3660.0, 4, 2, 0)
    ]


def test_batch_with_very_late_event_skips_unrelated_day_partitions(spark, tmp_path):
    def run_batch(*timestamps_ms):
        raw_df = make_input_table(
            spark, "visitor_events", [(ms, 1, "view", 5, None) for ms in timestamps_ms]
        )
        append_input_file(raw_df, tmp_path, "visitor_events")
        return track_sessions(
            clean_events(stream_table(spark, str(tmp_path), "visitor_events")),
            str(tmp_path / "out"),
        )

    run_batch(500 * DAY_MS, 900 * DAY_MS - 1)
    # Deliberately corrupt the partition between the next batch's two days, so reading it would fail the stream.
    partition_backup = {
        path: path.read_bytes() for path in tmp_path.glob("out/*/*/day=500/*.parquet")
    }
    assert len(partition_backup) == 2
    for path in partition_backup:
        path.write_text("not parquet")
    run_batch(1000, 900 * DAY_MS + 1)
    for path, content in partition_backup.items():
        path.write_bytes(content)
    expected = [
        (from_epoch_ms(1000), 1),
        (from_epoch_ms(500 * DAY_MS), 1),
        (from_epoch_ms(900 * DAY_MS - 1), 2),
    ]
    assert rows(run_batch(), "session_start", "session_events") == expected


def test_only_rows_older_than_watermark_are_dropped(spark, tmp_path):
    def run_batch(*minutes):
        service_log = [
            (n, from_epoch_ms(n * MINUTE_MS), "a", "request", *[None] * 6)
            for n in minutes
        ]
        append_input_file(
            make_input_table(spark, "service_log", service_log), tmp_path, "service_log"
        )
        service_log = stream_table(spark, str(tmp_path), "service_log")
        return service_metrics.track_request_rate(
            service_log, str(tmp_path / "out"), lateness="1 hour"
        ).count()

    assert run_batch(200) == 5
    assert run_batch(10, 180) == 10


def test_dashboard_session_does_not_modify_parent_session_config(spark):
    dashboard_session = service_metrics.create_dashboard_session(spark, 3)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, dashboard_session)
    ] == ["8", "3"]
    assert dashboard_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
