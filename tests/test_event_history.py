"""Tests for ingesting posted events and merging them exactly once into the history used for features and retraining."""

import shutil

import pytest
from pyspark.sql import functions as F
from shelfrank.plans import event_history
from shelfrank.queries import streams_sql
from shelfrank.sources.raw_inputs import read_events, read_raw_inputs
from shelfrank.sources.tables import read_table, stream_table
from shelfrank.streaming.ingest import ingest_events, read_ingested_events
from tests.odd_tables import NOW_MS
from tests.support import (
    MINUTE_MS,
    assert_matches_sql,
    from_epoch_ms,
    append_input_file,
    make_input_table,
    rows,
)


def ingest(spark, base_dir, *events):
    """Ingest (user_id, timestamp, metadata) tuples as view events and return the output path."""
    records = [
        (from_epoch_ms(NOW_MS), user_id, "5", "view", timestamp, metadata)
        for user_id, timestamp, metadata in events
    ]
    append_input_file(
        make_input_table(spark, "live_events", records), base_dir, "live_events"
    )
    ingest_events(
        stream_table(spark, str(base_dir), "live_events"), str(base_dir / "ingested")
    )
    return str(base_dir / "ingested")


def test_merge_is_idempotent_across_overlapping_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    history_dir = str(tmp_path / "history")
    input_dir = tmp_path / "in"
    posted_df = read_table(spark, odd_dir, "live_events")
    is_early = F.col("received_at") < F.lit(from_epoch_ms(NOW_MS + 100 * MINUTE_MS))

    def merge_and_count(source_dir):
        return sum(
            event_history.merge_posted_events(
                read_table(spark, str(source_dir), "live_events"), history_dir
            ).values()
        )

    append_input_file(posted_df.filter(is_early), input_dir, "live_events")
    assert merge_and_count(input_dir) == posted_df.filter(is_early).count()
    event_history.merge_events(read_events(spark, odd_dir), history_dir)
    append_input_file(posted_df.filter(~is_early), input_dir, "live_events")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(event_history, "publish_version", None)
        merge_and_count(input_dir)
    assert merge_and_count(input_dir) == posted_df.filter(~is_early).count()
    assert merge_and_count(shutil.copytree(input_dir, tmp_path / "copy")) == 0

    assert_matches_sql(
        event_history.summarize_history_by_date(spark, history_dir),
        streams_sql.MERGE_LIVE_EVENTS,
        odd_dir,
    )
    merged_df = read_raw_inputs(spark, odd_dir, history_dir).events
    unmerged_df = read_table(spark, history_dir, "unmerged_events")
    assert merged_df.dtypes == read_events(spark, odd_dir).dtypes
    assert (
        merged_df.count() + unmerged_df.count()
        == read_events(spark, odd_dir).count() + posted_df.count()
    )


def test_malformed_json_metadata_is_quarantined(spark, tmp_path):
    invalid_json = [
        '{"a":NaN}',
        '{"a":Infinity}',
        '{"a":1},{}] junk {}',
        '{"a":1},{"_":"x"}] {}',
        "{},{}",
    ]
    valid_json = ['{"_":{"a":[1e999]},"_":2}', ' {"a":"NaN"}\n']
    output_dir = ingest(
        spark,
        tmp_path,
        *[("1", "2025-05-30", text) for text in invalid_json + valid_json]
    )
    assert rows(read_table(spark, output_dir, "rejected_events"), "metadata") == [
        (text,) for text in sorted(invalid_json)
    ]
    assert rows(read_ingested_events(spark, output_dir), "metadata") == [
        (text,) for text in sorted(valid_json)
    ]
