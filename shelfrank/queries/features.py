"""Catalogue, user, item, session, sequence and interaction features."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.shop import TRAILING_DAYS
from shelfrank.operators import (
    catalogue,
    hierarchy,
    interactions,
    items,
    sequences,
    sessions,
    users,
)
from shelfrank.plans.feature_build import build_features
from shelfrank.queries.raw_zone import clean_category_tree
from shelfrank.session import run_concurrently
from shelfrank.sources.raw_inputs import read_events
from shelfrank.sources.tables import read_table
from shelfrank.sources.workspace import materialize, new_scratch_path


def _aggregate_pair_activity(events: DataFrame) -> DataFrame:
    return interactions.pair_activity(interactions.add_event_age(events))


def _read_recent_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.recent_pair_activity(
        read_events(spark, data_dir, max(TRAILING_DAYS))
    )


def _read_item_catalogue(
    spark: SparkSession, data_dir: str, *property_names: str, every_item: bool = False
) -> DataFrame:
    return catalogue.item_catalogue(
        read_table(spark, data_dir, "item_properties"), property_names, every_item
    )


def daily_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all feature tables and return the row count of each."""
    return build_features(spark, data_dir, new_scratch_path(spark, "processed"))


def latest_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each property per item."""
    return catalogue.latest_properties(read_table(spark, data_dir, "item_properties"))


def pivot_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per item with typed price, availability and category, plus its other properties."""
    return catalogue.full_catalogue(read_table(spark, data_dir, "item_properties"))


def price_vs_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's price bucket and its price z-score within its category."""
    return catalogue.add_price_features(
        _read_item_catalogue(spark, data_dir, "price", "categoryid", every_item=True)
    )


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ancestors and descendants of each category."""
    return hierarchy.category_hierarchy(clean_category_tree(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime activity and funnel conversion rates per user."""
    return users.user_activity(_aggregate_pair_activity(read_events(spark, data_dir)))


def user_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's activity over trailing 1, 7 and 30 day windows."""
    return users.user_trailing_activity(_read_recent_pair_activity(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a per-user session ID to each event."""
    return sessions.sessionize(
        read_events(spark, data_dir).select("user_id", "item_id", "event", "ts")
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, duration, distinct item count and purchase count per session."""
    return sessions.session_features(read_events(spark, data_dir))


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and maximum of session metrics per user."""
    return sessions.user_session_stats(session_features(spark, data_dir))


def user_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics and the preferred price range per user."""
    return users.user_price_profile(
        read_events(spark, data_dir), _read_item_catalogue(spark, data_dir, "price")
    )


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and category."""
    return users.user_category_counts(
        read_events(spark, data_dir),
        _read_item_catalogue(spark, data_dir, "categoryid"),
    )


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each user's event distribution over categories."""
    return users.category_diversity(
        read_events(spark, data_dir),
        _read_item_catalogue(spark, data_dir, "categoryid"),
    )


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full user feature table."""
    events = read_events(spark, data_dir)
    pair_activity_df, sessions_df, catalogue_df = run_concurrently(
        spark,
        lambda: materialize(_aggregate_pair_activity(events)),
        lambda: sessions.session_features(events),
        lambda: materialize(
            _read_item_catalogue(spark, data_dir, "price", "categoryid")
        ),
    )
    return users.user_feature_table(events, pair_activity_df, sessions_df, catalogue_df)


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, funnel conversion rates and popularity per item."""
    return items.item_activity(_aggregate_pair_activity(read_events(spark, data_dir)))


def item_popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item popularity using approximate distinct visitor counts."""
    return items.approximate_item_popularity(read_events(spark, data_dir))


def item_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each item's traffic and purchases over trailing 1, 7 and 30 day windows."""
    return items.item_trailing_activity(_read_recent_pair_activity(spark, data_dir))


def item_trailing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trailing-window item features as of each historical date."""
    return items.item_trailing_backfill(read_events(spark, data_dir))


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full item feature table, including catalogue attributes and the category path."""
    return items.item_feature_table(
        _aggregate_pair_activity(read_events(spark, data_dir)),
        materialize(_read_item_catalogue(spark, data_dir, *catalogue.TYPED_PROPERTIES)),
        clean_category_tree(spark, data_dir),
    )


def decayed_event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's contribution to the interaction matrix, with its age and time-decay weight."""
    weighted_events = interactions.add_decayed_weights(
        interactions.add_event_age(read_events(spark, data_dir))
    )
    return weighted_events.select(
        "user_id",
        "item_id",
        "ts",
        "event",
        "days_ago",
        "time_weight",
        "interaction_value",
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-decayed interaction strength of each user-item pair."""
    return interactions.interaction_matrix(
        _aggregate_pair_activity(read_events(spark, data_dir))
    )


def user_top_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five items by time-decayed interaction strength."""
    return interactions.top_interests(interaction_matrix(spark, data_dir))


def user_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all of each user's event names into one chronological path."""
    return sequences.user_event_paths(read_events(spark, data_dir))


def common_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten full-history event paths by user count."""
    return sequences.common_event_paths(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities between consecutive event types."""
    return sequences.event_transitions(read_events(spark, data_dir))
