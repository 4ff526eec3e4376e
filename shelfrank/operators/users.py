"""User features: activity, price preferences and category diversity."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import mean, sample_std
from shelfrank.functions.shop import (
    PRICE_RANGES,
    TRAILING_DAYS,
    funnel_rates,
    price_range,
)
from shelfrank.functions.times import DAY, micros_between
from shelfrank.operators.sessions import user_session_stats
from shelfrank.operators.skew import join_dimension

# Added to every probability in the entropy calculation to avoid log(0).
_ENTROPY_EPSILON = 1e-10
UNVISITED_CATEGORY_ENTROPY = -_ENTROPY_EPSILON * log(_ENTROPY_EPSILON)


def lifetime_aggregates() -> list[Column]:
    """Return aggregate expressions over ``pair_activity`` for a user's lifetime counts, timestamps and funnel rates."""
    views = F.sum("views")
    carts = F.sum("carts")
    purchases = F.sum("purchases")
    first_activity = F.min("first_event_at")
    last_activity = F.max("last_event_at")
    return [
        F.sum("events").alias("total_events"),
        first_activity.alias("first_activity"),
        last_activity.alias("last_activity"),
        F.count("*").alias("unique_items_viewed"),
        purchases.alias("total_purchases"),
        (micros_between(first_activity, last_activity) / DAY).alias(
            "activity_duration_days"
        ),
        views.alias("event_view_count"),
        carts.alias("event_addtocart_count"),
        purchases.alias("event_transaction_count"),
        *funnel_rates(views, carts, purchases),
    ]


def _trailing_aggregates(windows: Sequence[int]) -> list[Column]:
    columns = []
    for days in windows:
        event_count = F.sum(f"events_{days}d")
        counts = {
            "events": event_count,
            "unique_items": F.count_if(F.col(f"events_{days}d") > 0),
            "purchases": F.sum(f"purchases_{days}d"),
        }
        columns += [
            F.when(event_count > 0, count).alias(f"user_{days}d_{name}")
            for name, count in counts.items()
        ]
    return columns


def user_activity(pair_activity: DataFrame, windows: Sequence[int] = ()) -> DataFrame:
    """Compute lifetime activity and funnel rates per user, with trailing counts for the given ``windows``."""
    return pair_activity.groupBy("user_id").agg(
        *lifetime_aggregates(), *_trailing_aggregates(windows)
    )


def user_trailing_activity(
    pair_activity: DataFrame, windows: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count events, distinct items and purchases per user and window. Counts are null for windows without events."""
    return pair_activity.groupBy("user_id").agg(*_trailing_aggregates(windows))


def user_price_profile(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute price statistics and the most frequent price range of each user's events, using current prices.

    Ties go to the cheapest price range.
    """
    priced_events = join_dimension(
        events, catalogue.select("item_id", "price"), "item_id"
    )
    range_counts = {
        name: F.count_if(F.col("price_range") == name) for name in PRICE_RANGES
    }
    max_count = F.nullifzero(F.greatest(*range_counts.values()))
    preferred_range = F.coalesce(
        *[F.when(count == max_count, name) for name, count in range_counts.items()]
    )
    return (
        priced_events.withColumn("price_range", price_range(F.col("price")))
        .groupBy("user_id")
        .agg(
            mean("price").alias("avg_price_viewed"),
            sample_std("price").alias("std_price_viewed"),
            F.max("price").alias("max_price_viewed"),
            F.min("price").alias("min_price_viewed"),
            preferred_range.alias("preferred_price_range"),
        )
    )


def _select_item_categories(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("item_id", "category_id").filter(
        F.col("category_id").isNotNull()
    )


def user_category_counts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count events per user and current category, from events or ``pair_activity``. Uncategorised items are excluded."""
    categorised_events = join_dimension(
        events, _select_item_categories(catalogue), "item_id", "inner"
    )
    event_count = F.sum("events") if "events" in events.columns else F.count("*")
    return categorised_events.groupBy("user_id", "category_id").agg(
        event_count.alias("event_count")
    )


def category_diversity(
    events: DataFrame, catalogue: DataFrame, num_categories: int | None = None
) -> DataFrame:
    """Compute the entropy of each user's events across categories.

    ``num_categories`` defaults to the number of categories visited by any user. Every category a user never visited
    contributes the same small constant, so those terms are computed from a count instead of one row each.
    """
    visited_items = _select_item_categories(catalogue).join(
        events.select("item_id").distinct(), "item_id", "left_semi"
    )
    category_count = (
        visited_items.agg(F.count_distinct("category_id")).scalar()
        if num_categories is None
        else num_categories
    )
    # Safe from skew: each user's window partition has at most one row per category.
    probability = F.col("event_count") / F.sum("event_count").over(
        Window.partitionBy("user_id")
    )
    category_probabilities = user_category_counts(events, catalogue).withColumn(
        "share", probability + _ENTROPY_EPSILON
    )
    entropy_terms = category_probabilities.groupBy("user_id").agg(
        F.sum(F.col("share") * F.log("share")).alias("terms"),
        F.count("*").alias("categories"),
    )
    unvisited_entropy = (
        category_count - F.col("categories")
    ) * UNVISITED_CATEGORY_ENTROPY
    return entropy_terms.select(
        "user_id", (unvisited_entropy - F.col("terms")).alias("category_diversity")
    )


def user_feature_table(
    events: DataFrame,
    pair_activity: DataFrame,
    sessions: DataFrame,
    catalogue: DataFrame,
    num_categories: int | None = None,
) -> DataFrame:
    """Build all features for users with events. Feature groups that do not apply to a user are null.

    Every feature group is already partitioned by user, so the joins need no further shuffle.
    """
    return (
        user_activity(pair_activity, TRAILING_DAYS)
        .join(user_session_stats(sessions).drop("total_purchases"), "user_id", "left")
        .join(user_price_profile(events, catalogue), "user_id", "left")
        .join(
            category_diversity(pair_activity, catalogue, num_categories),
            "user_id",
            "left",
        )
    )
