"""Validation and conversion of client-posted events, which arrive as unvalidated strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.functions.shop import event_code
from shelfrank.functions.text import is_json_object, to_instant, to_integer
from shelfrank.functions.times import SECOND

_REQUIRED_FIELDS = ("user_id", "item_id", "event_type", "event_time")


def validate_posted_events(posted: DataFrame, numeric_ids: bool = False) -> DataFrame:
    """Add the parsed timestamp ``ts`` and a rejection ``reason``, which is null for valid events.

    Events of any age or type are accepted. ``numeric_ids`` also rejects guest ids and other non-integer ids,
    which the event history cannot store.
    """
    rejection_rules = {
        f"{name} is missing": F.col(name).isNull() for name in _REQUIRED_FIELDS
    }
    rejection_rules["event_time is not a valid time"] = F.col("ts").isNull()
    rejection_rules["metadata is not a JSON object"] = F.col(
        "metadata"
    ).isNotNull() & ~is_json_object(F.col("metadata"))
    if numeric_ids:
        rejection_rules |= {
            f"{name} is not an integer": to_integer(F.col(name)).isNull()
            for name in ("user_id", "item_id")
        }
    reason = F.coalesce(
        *[F.when(condition, message) for message, condition in rejection_rules.items()]
    )
    return posted.withColumn("ts", to_instant(F.col("event_time"))).withColumn(
        "reason", with_optimizer_barrier(reason)
    )


def rejected(validated_events: DataFrame) -> DataFrame:
    return validated_events.filter(F.col("reason").isNotNull()).drop("ts")


def to_storage_records(validated_events: DataFrame) -> DataFrame:
    """Convert valid events to the storage schema.

    ``event_date`` and ``event_id`` are derived from the raw ``event_time`` string. ``event_id`` is not unique.
    """
    return validated_events.filter(F.col("reason").isNull()).select(
        F.concat_ws("_", "user_id", "event_time").alias("event_id"),
        "user_id",
        "item_id",
        "event_type",
        (F.unix_micros("ts") / SECOND).alias("epoch_seconds"),
        F.substring("event_time", 1, 10).alias("event_date"),
        "metadata",
    )


def to_clean_events(validated_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid events to the clean events schema, followed by any ``extra_columns``."""
    return validated_events.filter(F.col("reason").isNull()).select(
        "ts",
        to_integer(F.col("user_id")).alias("user_id"),
        to_integer(F.col("item_id")).alias("item_id"),
        F.col("event_type").alias("event"),
        event_code(F.col("event_type")).alias("event_type"),
        F.lit(None).cast("bigint").alias("transactionid"),
        *extra_columns,
    )
