"""Item features: traffic, popularity and catalogue attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.shop import (
    PURCHASE,
    TRAILING_DAYS,
    count_events_named,
    funnel_rates,
    popularity_score,
)
from shelfrank.functions.times import utc_date
from shelfrank.operators.catalogue import add_price_features
from shelfrank.operators.skew import repartition_by_row_count, join_dimension

_CATALOGUE_COLUMNS = (
    "available",
    "price",
    "category_id",
    "price_bucket",
    "category_mean",
    "category_std",
    "price_vs_category",
)


def _window_columns(
    days: int, event_count: Column, purchase_count: Column
) -> list[Column]:
    """Return a window's view and purchase columns, both null if it has no events. Views include all event types."""
    return [
        F.when(event_count > 0, event_count).alias(f"item_{days}d_views"),
        F.when(event_count > 0, purchase_count).alias(f"item_{days}d_purchases"),
    ]


def _trailing_aggregates(windows: Sequence[int]) -> list[Column]:
    return [
        column
        for days in windows
        for column in _window_columns(
            days, F.sum(f"events_{days}d"), F.sum(f"purchases_{days}d")
        )
    ]


def item_totals(pair_activity: DataFrame) -> DataFrame:
    """Sum the count columns of ``pair_activity`` per item and add the number of distinct ``visitors``."""
    count_columns = [
        name
        for name, dtype in pair_activity.drop("user_id", "item_id").dtypes
        if dtype == "bigint"
    ]
    return pair_activity.groupBy("item_id").agg(
        F.count("*").alias("visitors"),
        *(F.sum(name).alias(name) for name in count_columns),
    )


def item_activity(
    pair_activity: DataFrame, windows: Sequence[int] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute traffic, funnel rates and popularity per item, with trailing counts for the given ``windows``.

    ``pair_activity`` may also be pre-aggregated, as by ``item_totals``. ``by`` lists additional grouping columns.
    """
    event_count = F.sum("events")
    purchase_count = F.sum("purchases")
    visitor_count = (
        F.sum("visitors") if "visitors" in pair_activity.columns else F.count("*")
    )
    return pair_activity.groupBy("item_id", *by).agg(
        event_count.alias("total_interactions"),
        visitor_count.alias("unique_visitors"),
        purchase_count.alias("total_purchases"),
        *funnel_rates(F.sum("views"), F.sum("carts"), purchase_count),
        popularity_score(event_count, visitor_count, purchase_count).alias(
            "popularity_score"
        ),
        *_trailing_aggregates(windows),
    )


def item_trailing_activity(
    pair_activity: DataFrame, windows: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count events and purchases per item and trailing window. Counts are null for windows without events."""
    return pair_activity.groupBy("item_id").agg(*_trailing_aggregates(windows))


def item_trailing_backfill(
    events: DataFrame, windows: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Backfill point-in-time trailing item features for each UTC date with events, using data up to and including it.

    An item's totals change only when one of its days enters or leaves a window. They are computed as running sums
    of those deltas and forward-filled to the next change, so the per-date rows are never buffered or aggregated.
    """
    dated_events = events.withColumn("event_date", utc_date("ts"))
    as_of_dates = dated_events.select(
        F.col("event_date").alias("as_of_date")
    ).distinct()
    daily_counts = dated_events.groupBy("item_id", "event_date").agg(
        F.count("*").alias("events"), count_events_named(PURCHASE).alias("purchases")
    )
    item_window = Window.partitionBy("item_id").orderBy("since")
    day_offset = F.col("days_later")
    cumulative_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        f"{name}_{days}d": F.sum(
            F.col(name)
            * ((day_offset == 0).cast("int") - (day_offset == days).cast("int"))
        ).over(cumulative_window)
        for days in windows
        for name in ("events", "purchases")
    }
    feature_columns = []
    for days in windows:
        feature_columns += _window_columns(
            days, F.col(f"events_{days}d"), F.col(f"purchases_{days}d")
        )
    return (
        repartition_by_row_count(daily_counts, ["item_id"], events.count())
        .withColumn("days_later", F.explode(F.lit(sorted({0, *windows}))))
        .withColumn("since", F.date_add("event_date", day_offset))
        .withColumns({**running_totals, "until": F.lead("since").over(item_window)})
        # When several deltas share a date, only the last row has the complete running total.
        .filter(
            (F.col("since") < F.col("until")) & (F.col(f"events_{max(windows)}d") > 0)
        )
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.date_diff("until", "since") - 1))
        )
        .select(
            F.date_add("since", "day").alias("as_of_date"), "item_id", *feature_columns
        )
        # Safe to broadcast: even ten thousand years contain fewer than four million dates.
        .join(F.broadcast(as_of_dates), "as_of_date", "left_semi")
    )


def approximate_item_popularity(events: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Compute item popularity in a single shuffle, estimating distinct visitors with a HyperLogLog sketch.

    The standard error is about 1.04 / sqrt(2 ** sketch_bits). Sketches of items with few visitors stay small.
    """
    event_count = F.count("*")
    purchase_count = count_events_named(PURCHASE)
    estimated_visitors = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits))
    item_counts = events.groupBy("item_id").agg(
        event_count.alias("total_interactions"),
        purchase_count.alias("total_purchases"),
        F.greatest(F.least(estimated_visitors, event_count), F.lit(1)).alias(
            "unique_visitors"
        ),
    )
    score = popularity_score(
        F.col("total_interactions"), F.col("unique_visitors"), F.col("total_purchases")
    )
    return item_counts.withColumn("popularity_score", score)


def item_static_features(catalogue: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Return the event-independent features, one row per item, using the first category path in sort order."""
    category_paths = category_tree.groupBy("category_id").agg(
        F.min("category_path").alias("category_path")
    )
    items_with_paths = join_dimension(
        add_price_features(catalogue), category_paths, "category_id"
    )
    return items_with_paths.select("item_id", "category_path", *_CATALOGUE_COLUMNS)


def item_feature_table(
    pair_activity: DataFrame, catalogue: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Build all features for items with events, with one row per item and parent of its category.

    Category price statistics cover the whole catalogue, including items without events.
    """
    activity = item_activity(pair_activity, TRAILING_DAYS)
    enriched_items = activity.join(add_price_features(catalogue), "item_id", "left")
    items_with_paths = join_dimension(
        enriched_items,
        category_tree.select("category_id", "category_path"),
        "category_id",
    )
    return items_with_paths.select(
        "item_id", "category_path", *activity.columns[1:], *_CATALOGUE_COLUMNS
    )
