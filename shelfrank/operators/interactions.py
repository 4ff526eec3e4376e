"""User-item interaction aggregates.

The per-pair aggregation is the one large shuffle shared by user features, item features and the interaction matrix.
It spreads hot keys, such as crawlers and best-sellers, over many keys and turns distinct counts into plain counts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.shop import (
    CART,
    HALF_LIFE_DAYS,
    PURCHASE,
    TRAILING_DAYS,
    VIEW,
    count_events_named,
)
from shelfrank.functions.times import (
    DAY,
    decay_weight,
    timestamp_literal,
    max_timestamp_subquery,
    micros_between,
)
from shelfrank.operators.ordering import number_rows, top_n
from shelfrank.operators.skew import (
    KeySplit,
    split_and_repartition_by_key,
    transform_with_skew_split,
    join_dimension,
)


def add_event_age(
    events: DataFrame, as_of: datetime | None = None, among: DataFrame | None = None
) -> DataFrame:
    """Add each event's ``age`` in microseconds at ``as_of``, which defaults to the latest event time.

    Events after an explicit ``as_of`` are dropped to prevent leakage into historical features. If ``events`` is a
    subset, pass the full history as ``among`` to take the latest event time from it.
    """
    if as_of is None:
        return events.withColumn(
            "age",
            micros_between(
                "ts", max_timestamp_subquery(events if among is None else among)
            ),
        )
    return events.filter(F.col("ts") <= timestamp_literal(as_of)).withColumn(
        "age", micros_between("ts", timestamp_literal(as_of))
    )


def add_decayed_weights(
    events_with_age: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Add ``time_weight`` and ``interaction_value``, the time-decayed event type weight (0 for unknown types)."""
    time_weight = decay_weight(F.col("age"), half_life_days)
    return events_with_age.withColumns(
        {
            "days_ago": F.col("age") / DAY,
            "time_weight": time_weight,
            "interaction_value": F.zeroifnull("event_type") * time_weight,
        }
    )


def pair_activity(
    events_with_age: DataFrame,
    windows: Sequence[int] = TRAILING_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate counts, first and last event times, trailing counts and decayed strength per user-item pair.

    The input must have an ``age`` column, and ``by`` lists additional grouping columns. Spark prunes any aggregates
    that the downstream query does not use.
    """
    trailing_aggs = []
    for days in windows:
        in_window = F.col("age") <= days * DAY
        trailing_aggs.append(F.count_if(in_window).alias(f"events_{days}d"))
        trailing_aggs.append(
            F.count_if(in_window & (F.col("event") == PURCHASE)).alias(
                f"purchases_{days}d"
            )
        )
    grouped = add_decayed_weights(events_with_age, half_life_days).groupBy(
        "user_id", "item_id", *by
    )
    return grouped.agg(
        F.count("*").alias("events"),
        count_events_named(VIEW).alias("views"),
        count_events_named(CART).alias("carts"),
        count_events_named(PURCHASE).alias("purchases"),
        F.min("ts").alias("first_event_at"),
        F.max("ts").alias("last_event_at"),
        F.sum("interaction_value").alias("interaction_value"),
        *trailing_aggs,
    )


def pair_activity_by_user(events: DataFrame | KeySplit) -> DataFrame:
    """Compute all ``pair_activity`` columns for storage, with the rows of non-skewed users clustered by user.

    An event row is narrower than its pair's aggregates and most pairs have a single event, so the events are
    shuffled without pre-aggregation. Downstream per-user aggregations then reduce to one row per user before their
    shuffle. Skewed users remain distributed by item.
    """
    split = split_and_repartition_by_key(events, ["user_id"])

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        return pair_activity(add_event_age(df, among=split.whole))

    def aggregate_and_sort(non_skewed_df: DataFrame) -> DataFrame:
        return aggregate_pairs(non_skewed_df).sortWithinPartitions(
            "user_id", "last_event_at"
        )

    return transform_with_skew_split(
        split, ["user_id"], aggregate_and_sort, aggregate_pairs
    )


def recent_pair_activity(
    events: DataFrame,
    windows: Sequence[int] = TRAILING_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute ``pair_activity`` over only the longest window, which is sufficient for trailing features."""
    return pair_activity(
        add_event_age(events, as_of).filter(F.col("age") <= max(windows) * DAY), windows
    )


def filter_weighted_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with at least one view, cart or purchase event, regardless of age."""
    return pairs.filter(F.col("views") + F.col("carts") + F.col("purchases") > 0)


def interaction_matrix(pairs: DataFrame) -> DataFrame:
    """Return the decayed strength of every pair. Pairs with only unknown event names are kept with strength 0."""
    return pairs.select("user_id", "item_id", "interaction_value", "last_event_at")


def top_interests(interactions: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's top ``n`` items by strength rounded to nine decimals, breaking ties by lowest item id."""
    order_by = [F.round("interaction_value", 9).desc(), "item_id"]
    top_items = top_n(interactions, ["user_id"], order_by, n)
    return top_items.select("user_id", "item_rank", "item_id", "interaction_value")


def build_id_map(interactions: DataFrame, entity: str) -> tuple[DataFrame, int]:
    """Map ``entity`` (``user`` or ``item``) ids to dense zero-based indices in id order; return the map and its size."""
    ids = interactions.select(f"{entity}_id").distinct()
    return number_rows(ids, [f"{entity}_id"], f"{entity}_index", start=0)


def index_interactions(
    interactions: DataFrame, user_map: DataFrame, item_map: DataFrame
) -> DataFrame:
    """Add the user and item matrix indices to each interaction."""
    indexed = join_dimension(
        join_dimension(interactions, user_map, "user_id", "inner"),
        item_map,
        "item_id",
        "inner",
    )
    return indexed.select(
        "user_id", "item_id", "user_index", "item_index", "interaction_value"
    )
