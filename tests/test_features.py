"""Tests for feature operators against hand-computed expected values."""

from datetime import date

import pytest

from shelfrank.operators import catalogue, interactions, items, users
from shelfrank.operators.cleaning import clean_category_tree
from shelfrank.sources.tables import create_local_dataframe
from tests.support import (
    DAY_MS,
    from_epoch_ms,
    make_events,
    make_input_table,
    get_executed_plan,
    rows,
)


def build_pair_activity(spark, records, as_of=None):
    return interactions.pair_activity(
        interactions.add_event_age(make_events(spark, records), as_of)
    )


def create_catalogue_df(spark, records):
    return create_local_dataframe(
        spark, records, "item_id bigint, price double, category_id bigint"
    )


def test_cleaning_drops_incomplete_rows_and_keeps_unknown_event_types(spark):
    incomplete_rows = [
        (1, 1, "view", None),
        (1, None, "view", 5),
        (None, 1, "view", 5),
        (2**63 - 1, 1, "view", 5),
    ]
    events_df = make_events(
        spark, [*incomplete_rows, (2, 1, "wishlist", 5), (3, 1, "addtocart", 5)]
    )
    assert rows(events_df, "ts", "event", "event_type") == [
        (from_epoch_ms(2), "wishlist", None),
        (from_epoch_ms(3), "addtocart", 2),
    ]


def test_price_ignores_null_update_but_is_nulled_by_unparseable_update(spark):
    updates = [
        (1, 1, "price", "5"),
        (2, 1, "price", "7"),
        (3, 1, "price", None),
        (None, 1, "price", "9"),
    ]
    updates += [
        (1, 2, "price", "5"),
        (2, 2, "price", "n/a"),
        (1, 3, "price", "10"),
        (1, 3, "price", "9"),
    ]
    prices_df = catalogue.item_catalogue(
        make_input_table(spark, "item_properties", updates), ["price"]
    )
    assert rows(prices_df) == [(1, 7.0), (2, None), (3, 9.0)]


def test_price_z_score_requires_two_prices_per_category(spark):
    records = [
        (1, 10.0, 1),
        (2, 20.0, 1),
        (3, 30.0, 1),
        (4, 0.1, 2),
        (5, 0.1, 2),
        (6, 9.0, 3),
        (7, 9.0, None),
    ]
    z_scores = rows(
        catalogue.add_price_features(create_catalogue_df(spark, records)),
        "item_id",
        "price_vs_category",
    )
    assert [z_score for _, z_score in z_scores] == [
        -1.0,
        0.0,
        1.0,
        0.0,
        0.0,
        None,
        None,
    ]


def test_funnel_rates_treat_zero_denominator_as_one(spark):
    pairs_df = build_pair_activity(
        spark,
        [(1, 1, "addtocart", 5), (2, 1, "addtocart", 6), (3, 1, "transaction", 5)],
    )
    assert rows(
        users.user_activity(pairs_df), "view_to_cart_rate", "cart_to_purchase_rate"
    ) == [(2.0, 0.5)]


def test_popularity_is_weighted_sum_of_events_visitors_and_purchases(spark):
    pairs_df = build_pair_activity(
        spark, [(n, n % 4, "transaction" if n == 0 else "view", 5) for n in range(10)]
    )
    assert rows(items.item_activity(pairs_df), "popularity_score") == [
        (pytest.approx(5.5),)
    ]


def test_trailing_windows_include_boundary_and_are_null_when_empty(spark):
    last_seen_ms = {1: 40 * DAY_MS, 2: 33 * DAY_MS, 3: 10 * DAY_MS - 1}
    events_df = make_events(
        spark, [(ms, user_id, "view", 5) for user_id, ms in last_seen_ms.items()]
    )
    trailing_df = users.user_trailing_activity(
        interactions.recent_pair_activity(events_df)
    )
    assert rows(trailing_df, "user_id", "user_1d_events", "user_7d_events") == [
        (1, 1, 1),
        (2, None, 1),
    ]


def test_point_in_time_features_exclude_future_events(spark):
    events_df = make_events(
        spark, [(DAY_MS, 1, "view", 5), (9 * DAY_MS, 1, "transaction", 5)]
    )
    trailing_df = items.item_trailing_activity(
        interactions.recent_pair_activity(events_df, as_of=from_epoch_ms(2 * DAY_MS))
    )
    assert rows(trailing_df) == [(5, 1, 0, 1, 0, 1, 0)]


def test_backfill_carries_item_forward_to_later_event_dates(spark):
    events_df = make_events(
        spark,
        [
            (0, 1, "transaction", 5),
            (7 * DAY_MS, 1, "view", 6),
            (30 * DAY_MS, 1, "view", 6),
        ],
    )
    assert rows(items.item_trailing_backfill(events_df).filter("item_id = 5")) == [
        (date(1970, 1, 1), 5, 1, 1, 1, 1, 1, 1),
        (date(1970, 1, 8), 5, None, None, None, None, 1, 1),
    ]


def test_interaction_strength_decays_with_thirty_day_half_life(spark):
    pairs_df = build_pair_activity(
        spark,
        [(30 * DAY_MS, 1, "view", 5), (0, 1, "transaction", 5), (9, 1, "wishlist", 6)],
    )
    assert rows(interactions.interaction_matrix(pairs_df)) == [
        (1, 5, 2.5, from_epoch_ms(30 * DAY_MS)),
        (1, 6, 0.0, from_epoch_ms(9)),
    ]


def test_preferred_price_range_breaks_ties_by_lower_price(spark):
    events_df = make_events(
        spark, [(1, 1, "view", 5), (2, 1, "view", 6), (1, 2, "view", 7)]
    )
    profile_df = users.user_price_profile(
        events_df, create_catalogue_df(spark, [(5, 200.0, 1), (6, 2.0, 1), (7, 0.0, 1)])
    )
    assert rows(profile_df, "avg_price_viewed", "preferred_price_range") == [
        (0.0, None),
        (101.0, "very_low"),
    ]


def test_entropy_of_two_equally_frequent_categories_is_ln_2(spark):
    events_df = make_events(
        spark,
        [(1, 1, "view", 5), (2, 1, "view", 6), (1, 2, "view", 5), (1, 3, "view", 7)],
    )
    diversity_df = users.category_diversity(
        events_df,
        create_catalogue_df(spark, [(5, None, 1), (6, None, 2), (7, None, None)]),
    )
    assert rows(diversity_df) == [
        (1, pytest.approx(0.693147, abs=1e-6)),
        (2, pytest.approx(2.2026e-9, rel=1e-4)),
    ]


def test_approximate_visitor_count_is_within_tolerance_at_low_and_high_cardinality(
    spark,
):
    events_df = spark.range(400_000).selectExpr(
        "id div 2 AS user_id", "int(log(1.2, id + 1)) AS item_id", "'view' AS event"
    )
    exact_counts = dict(
        rows(events_df.groupBy("item_id", "user_id").count().groupBy("item_id").count())
    )
    approx_df = items.approximate_item_popularity(events_df)
    assert approx_df.count() == len(exact_counts)
    for item_id, total_events, purchases, visitors, score in rows(approx_df):
        assert 1 <= visitors <= total_events
        assert abs(visitors - exact_counts[item_id]) <= max(
            2, 0.05 * exact_counts[item_id]
        )
        assert score == pytest.approx(
            0.4 * total_events + 0.3 * visitors + 0.3 * purchases
        )


def test_backfill_does_not_aggregate_after_exploding_dates(spark):
    records = [(day * DAY_MS, 1, "view", 9) for day in range(7)]
    records += [
        (0, 1, "transaction", 5),
        (DAY_MS, 1, "view", 5),
        (5 * DAY_MS, 1, "view", 5),
    ]
    backfill_df = items.item_trailing_backfill(make_events(spark, records), (1, 3))
    assert [
        (day.day, *counts)
        for day, item_id, *counts in rows(backfill_df)
        if item_id == 5
    ] == [
        (1, 1, 1, 1, 1),
        (2, 1, 0, 2, 1),
        (3, None, None, 2, 1),
        (4, None, None, 1, 0),
        (6, 1, 0, 1, 0),
        (7, None, None, 1, 0),
    ]
    assert "Aggregate" not in get_executed_plan(backfill_df).partition("Generate")[0]
