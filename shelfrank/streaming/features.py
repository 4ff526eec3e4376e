"""Feature tables updated incrementally from streams, without reprocessing history.

Each job maintains its table in ``target`` and returns it. Late rows are never dropped, and the result does
not depend on arrival order or micro-batch boundaries.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.shop import (
    CART,
    HALF_LIFE_DAYS,
    PURCHASE,
    VIEW,
    count_events_named,
    funnel_rates,
)
from shelfrank.functions.times import (
    decay_weight,
    max_timestamp_subquery,
    micros_between,
)
from shelfrank.operators.catalogue import change, filter_valid_changes
from shelfrank.operators.interactions import pair_activity, add_event_age
from shelfrank.streaming.output_table import OutputTable, keep_aggregate
from shelfrank.streaming.runner import run_foreach_batch

_PROPERTY_SCHEMA = (
    "item_id bigint, property string, property_value string, timestamp_ms bigint"
)
_MATRIX_SCHEMA = (
    "user_id bigint, item_id bigint, interaction_value double, event_count bigint, last_event_at timestamp, "
    "valid_at timestamp"
)


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("item_id", "property").agg(F.max(change()).alias("change"))
    return latest.select(
        "item_id", "property", "change.property_value", "change.timestamp_ms"
    )


def _property_table(spark: SparkSession, target: str) -> OutputTable:
    return OutputTable(
        spark, f"{target}/item_properties", _PROPERTY_SCHEMA, _get_latest_changes
    )


def track_item_properties(
    changes: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest change for each item and property. An older change never overwrites a newer one."""
    table = _property_table(changes.sparkSession, target)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_get_latest_changes(batch_df), batch_id)

    non_null_changes = filter_valid_changes(changes).filter(
        F.col("property_value").isNotNull()
    )
    run_foreach_batch(non_null_changes, upsert, target, "item_properties", every)
    return read_item_properties(changes.sparkSession, target)


def read_item_properties(spark: SparkSession, target: str) -> DataFrame:
    return _property_table(spark, target).read()


def _decayed_strength_at(as_of: Column) -> Column:
    return F.col("interaction_value") * decay_weight(
        micros_between("valid_at", as_of), HALF_LIFE_DAYS
    )


def _merge_interactions(rows: DataFrame) -> DataFrame:
    # Each user-item pair has one row per stored directory, so the window partitions stay small.
    with_latest_ts = rows.withColumn(
        "newest", F.max("valid_at").over(Window.partitionBy("user_id", "item_id"))
    )
    return with_latest_ts.groupBy("user_id", "item_id").agg(
        F.sum(_decayed_strength_at(F.col("newest"))).alias("interaction_value"),
        F.sum("event_count").alias("event_count"),
        F.max("last_event_at").alias("last_event_at"),
        F.max("valid_at").alias("valid_at"),
    )


def _matrix_table(spark: SparkSession, target: str) -> OutputTable:
    return OutputTable(
        spark, f"{target}/interaction_matrix", _MATRIX_SCHEMA, _merge_interactions
    )


def track_interaction_matrix(
    events: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain the time-decayed strength, event count and last event time of each user-item pair.

    Each strength is stored with its ``valid_at`` timestamp and decayed on read. A micro-batch therefore writes
    only the pairs it contains, even though it advances the reference time for all pairs.
    """
    table = _matrix_table(events.sparkSession, target)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs = pair_activity(add_event_age(batch_df), windows=()).withColumnRenamed(
            "events", "event_count"
        )
        updates = pairs.select(
            "user_id", "item_id", "interaction_value", "event_count", "last_event_at"
        )
        table.add(
            updates.withColumn("valid_at", max_timestamp_subquery(batch_df)), batch_id
        )

    run_foreach_batch(
        events.drop("transactionid"), merge_batch, target, "interaction_matrix", every
    )
    return read_interaction_matrix(events.sparkSession, target)


def read_interaction_matrix(spark: SparkSession, target: str) -> DataFrame:
    """Read the interaction matrix, decayed to the latest event time in the stream."""
    table = _matrix_table(spark, target)
    as_of = max_timestamp_subquery(table.unmerged(), "valid_at")
    return (
        table.read()
        .withColumn("interaction_value", _decayed_strength_at(as_of))
        .drop("valid_at")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, as streaming deduplication sends all copies to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def track_user_activity(
    events: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain each user's lifetime counts, activity timestamps, exact distinct item count and funnel rates.

    A per-user item set could grow to the whole catalogue for a crawler. Instead, the state store holds one key
    per user-item pair, and the first occurrence of a pair increments that user's count.
    """
    pairs = events.select("user_id", "item_id")
    distinct_pairs = pairs.mapInArrow(
        _deduplicate_batches, pairs.schema
    ).dropDuplicates()
    purchases = count_events_named(PURCHASE)
    user_activity = (
        events.select("user_id", "ts", "event")
        .unionByName(distinct_pairs, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("ts").alias("total_events"),
            F.min("ts").alias("first_activity"),
            F.max("ts").alias("last_activity"),
            F.count("item_id").alias("unique_items_viewed"),
            purchases.alias("total_purchases"),
            *funnel_rates(
                count_events_named(VIEW), count_events_named(CART), purchases
            ),
        )
    )
    return keep_aggregate(user_activity, ["user_id"], target, "user_activity", every)
