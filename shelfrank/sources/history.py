"""Readers for the event history, which merges the clickstream export with posted events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.schemas import CLEAN_EVENTS_SCHEMA
from shelfrank.sources.tables import table_path
from shelfrank.sources.versions import get_latest_version, read_manifest

# The ``delivery`` partition for the full clickstream export. A newer export overwrites it per date.
EXPORT_DELIVERY = "export"

# The folder in which each merge of posted events is recorded as a version.
MERGES = "merges"


def posted_until(spark: SparkSession, history_path: str) -> int | None:
    """Return the inclusive cutoff for posted events in epoch microseconds, if the latest merge set one."""
    merges_path = f"{history_path}/{MERGES}"
    return read_manifest(
        spark, merges_path, get_latest_version(spark, merges_path)
    ).get("posted_until")


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read clean events with their ``event_date`` and ``delivery``, excluding posted events after the cutoff."""
    reader = spark.read.schema(
        f"{CLEAN_EVENTS_SCHEMA}, event_date date, delivery string"
    )
    events = reader.parquet(table_path(history_path, "events_clean"))
    cutoff = posted_until(spark, history_path)
    if cutoff is None:
        return events
    return events.filter(
        (F.col("delivery") == EXPORT_DELIVERY)
        | (F.col("ts") <= F.timestamp_micros(F.lit(cutoff)))
    )
