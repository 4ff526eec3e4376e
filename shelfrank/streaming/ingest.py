"""Validate posted events and store them partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.posted_events import (
    to_storage_records,
    validate_posted_events,
    rejected,
)
from shelfrank.sources.schemas import INGESTED_EVENTS_SCHEMA
from shelfrank.sources.tables import table_path
from shelfrank.streaming.runner import start


def ingest_events(
    posted: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Write a stream of posted events to ``target`` and return the valid events stored so far.

    Valid events are written to ``events`` as JSON partitioned by date; invalid ones go to the ``rejected_events``
    table with a rejection reason. Spark's file sinks log the files of each committed batch, so a restart
    neither loses nor duplicates rows.
    """
    validated = validate_posted_events(posted)
    records = to_storage_records(validated)
    events_path = f"{target}/events"
    valid_writer = (
        records.writeStream.format("json")
        .partitionBy("event_date")
        .option("path", events_path)
    )
    rejected_writer = (
        rejected(validated)
        .writeStream.format("parquet")
        .option("path", table_path(target, "rejected_events"))
    )
    queries = [
        start(valid_writer, target, "events", every),
        start(rejected_writer, target, "rejected_events", every),
    ]
    if every is None:
        for query in queries:
            query.awaitTermination()
    return (
        posted.sparkSession.read.schema(records.schema)
        .json(events_path)
        .select(records.columns)
    )


def read_ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """Read the events that ``ingest_events`` wrote to ``target``, in their posted form plus the source ``file``.

    The event time is extracted from the event ID, which preserves the original value; a double cannot represent
    every timestamp with microsecond precision.
    """
    stored_events = spark.read.schema(INGESTED_EVENTS_SCHEMA).json(f"{target}/events")
    event_time = F.substr("event_id", F.length("user_id") + 2).alias("event_time")
    source_file = F.col("_metadata.file_path").alias("file")
    return stored_events.select(
        "user_id", "item_id", "event_type", event_time, "metadata", source_file
    )
