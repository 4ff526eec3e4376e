"""Tests for monitoring metrics against hand-computed expected values."""

import json
from datetime import date
from math import nan

from shelfrank.queries import monitoring
from tests.odd_tables import NOW_MS, write_input_table
from tests.support import DAY_MS, assert_same_rows, from_epoch_ms, rows


def write_predictions(data_dir, predictions):
    """Write (user, item, score, lower, upper) tuples as served predictions with a fixed model version and timestamp."""
    write_input_table(
        data_dir,
        "served_predictions",
        [(*row, "v", from_epoch_ms(0)) for row in predictions],
    )
    return str(data_dir)


def test_uncertainty_summary_includes_duplicates_and_negative_interval_widths(
    spark, tmp_path
):
    valid_rows = [
        (1, 5, 0.5, 0.0, 1.0),
        (1, 5, 0.5, 0.0, 1.0),
        (1, None, 2.0, 0.0, 0.9),
        (1, 6, -1.0, 0.5, 0.0),
    ]
    input_dir = write_predictions(
        tmp_path,
        [
            *valid_rows,
            (1, 7, nan, 0.0, 9.0),
            (1, 8, 9.0, None, 9.0),
            (None, 5, 1.0, 0.0, 1.0),
        ],
    )
    expected = [("v", 1, from_epoch_ms(0), 4, 0.6, 1.0, 0.5, -1.0, 2.0, 0.5)]
    assert_same_rows(rows(monitoring.uncertainty_summary(spark, input_dir)), expected)


def test_reciprocal_rank_precision_and_recall(spark, tmp_path):
    relevant_events = [
        (0, 1, "view", 6),
        (0, 1, "transaction", 7),
        (0, 1, "view", 8),
        (0, 1, "view", 9),
        (0, 2, "view", 9),
    ]
    ignored_events = [(7, 1, "view", 5), (0, 2, "wishlist", 5), (0, 3, "wishlist", 5)]
    write_input_table(
        tmp_path,
        "visitor_events",
        [
            (NOW_MS - age_days * DAY_MS, *fields, None)
            for age_days, *fields in relevant_events + ignored_events
        ],
    )
    scores = [
        (1, 5, 0.9),
        (1, 6, 0.1),
        (1, 6, 0.9),
        (1, 7, 0.3),
        (2, 5, 0.5),
        (3, 5, 0.5),
    ]
    input_dir = write_predictions(tmp_path, [(*row, None, None) for row in scores])
    # User 1 has four relevant items with hits at ranks 2 and 3, user 2 has no hits, and user 3 is not evaluated.
    assert_same_rows(
        rows(monitoring.mrr_precision_recall(spark, input_dir)),
        [("v", 2, 0.25, 0.1, 0.25)],
    )


def test_retraining_history_uses_six_day_lookback(spark, tmp_path):
    records = [
        (1, "ndcg", 0.8),
        (2, "drift_detected", False),
        (7, "ndcg", 0.6),
        (8, "ndcg", 0.57),
        (9, "ndcg", 0.3),
    ]
    lines = [
        (
            n,
            "performance" if field == "ndcg" else "drift",
            json.dumps({"timestamp": f"2025-05-0{day}", field: value}),
        )
        for n, (day, field, value) in enumerate(records)
    ]
    write_input_table(tmp_path, "metric_lines", lines)
    expected = [
        (date(2025, 5, 1), 0.8, 0.8, 0.0, None, False),
        (date(2025, 5, 2), 0.8, 0.8, 0.0, False, False),
        (date(2025, 5, 7), 0.8, 0.6, 0.25, False, True),
        (date(2025, 5, 8), 0.6, 0.57, 0.05, False, False),
        (date(2025, 5, 9), 0.6, 0.3, 0.5, None, False),
    ]
    assert_same_rows(
        rows(monitoring.retraining_history(spark, str(tmp_path))), expected
    )


def test_features_are_stale_strictly_after_one_hour(spark, tmp_path):
    refreshes = [(1000, "a", "success"), (2000, "a", "error"), (3000, "b", "success")]
    log_rows = [
        (10 + n, from_epoch_ms(ms), pod, "refresh", *[None] * 4, status, None)
        for n, (ms, pod, status) in enumerate(refreshes)
    ]
    log_rows += [
        (n, from_epoch_ms(ms), "a", "request", *[None] * 6)
        for n, ms in enumerate([999, 1000, 3_601_000, 3_601_001])
    ]
    write_input_table(tmp_path, "service_log", log_rows)
    actual = rows(
        monitoring.feature_freshness(spark, str(tmp_path)),
        "log_id",
        "age_seconds",
        "stale",
    )
    assert actual == [
        (0, None, True),
        (1, 0.0, False),
        (2, 3600.0, False),
        (3, 3600.001, True),
    ]
