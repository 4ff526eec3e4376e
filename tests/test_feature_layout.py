"""Tests for the physical layout of the intermediate tables shared within a feature build."""

from itertools import groupby

from shelfrank.operators.interactions import (
    pair_activity,
    pair_activity_by_user,
    add_event_age,
)
from shelfrank.operators.skew import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from tests.support import DAY_MS, assert_same_rows, make_events, rows, settings


def test_pair_activity_is_clustered_by_user_for_non_hot_keys(spark):
    regular_user_events = [
        (day * DAY_MS, user_id, "view", day % 5)
        for day in range(7)
        for user_id in range(1, 41)
    ]
    hot_user_events = [(day * DAY_MS, 0, "transaction", day % 30) for day in range(60)]
    events_df = make_events(spark, regular_user_events + hot_user_events)
    with settings(spark, {HOT_KEY_ROWS_CONF: "20", TASK_ROWS_CONF: "100"}):
        pairs_df = pair_activity_by_user(events_df)
    assert_same_rows(rows(pairs_df), rows(pair_activity(add_event_age(events_df))))
    user_id_runs = [
        user_id
        for user_id, _ in groupby(row.user_id for row in pairs_df.collect())
        if user_id
    ]
    assert sorted(user_id_runs) == list(range(1, 41))
