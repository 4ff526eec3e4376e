"""Merge the clickstream export and posted events into a single event history for the feature build.

The ``events_clean`` table is partitioned by UTC date and then by delivery, so late-arriving events are added to a
date without rewriting its existing rows. Merging posted events is incremental: it processes only files that no
previous merge has recorded, and commits that record last. If a merge fails before the commit, the next one
overwrites the same delivery.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.shop import PURCHASE, count_events_named
from shelfrank.functions.times import epoch_micros, utc_date
from shelfrank.operators.posted_events import (
    to_clean_events,
    validate_posted_events,
    rejected,
)
from shelfrank.plans.feature_build import build_features
from shelfrank.session import run_concurrently
from shelfrank.sources.history import EXPORT_DELIVERY, MERGES, read_history
from shelfrank.sources.raw_inputs import read_raw_inputs
from shelfrank.sources.tables import (
    read_table,
    table_path,
    overwrite_partitions,
    write_table,
)
from shelfrank.sources.versions import (
    get_current_folder,
    get_latest_version,
    publish_version,
    get_version_folder,
)
from shelfrank.sources.workspace import materialize, scratch_scope
from shelfrank.streaming.ingest import read_ingested_events

_POSTED_EVENT_COLUMNS = ("user_id", "item_id", "event_type", "event_time", "metadata")


def merge_events(
    events: DataFrame, target: str, delivery: str = EXPORT_DELIVERY
) -> None:
    """Write clean events to the history in ``target`` under the given ``delivery`` partition."""
    dated_events = events.withColumns(
        {"event_date": utc_date("ts"), "delivery": F.lit(delivery)}
    )
    # Rebalancing writes a small date partition as one file and splits a large one across several tasks.
    overwrite_partitions(
        dated_events.hint("rebalance", "event_date"),
        target,
        "events_clean",
        ["event_date", "delivery"],
    )


def merge_posted_events(
    posted: DataFrame, target: str, as_of: datetime | None = None
) -> dict[str, int]:
    """Merge new files from a scan of posted events into the history, and return merged and unmerged event counts.

    Files are identified by name and content, so each is merged only once, even if redelivered from another path.
    Invalid events go to ``unmerged_events`` with the rejection reason. If ``as_of`` is set, readers of the history
    exclude posted events with a later timestamp until a subsequent merge updates the cutoff.
    """
    spark = posted.sparkSession
    merges_path = f"{target}/{MERGES}"
    version = get_latest_version(spark, merges_path) + 1
    delivery = f"posted-{version}"
    file_path = F.col("file" if "file" in posted.columns else "_metadata.file_path")
    with scratch_scope():
        new_files = _find_unmerged_files(
            posted.withColumn("file", file_path), merges_path
        )
        new_files = write_table(
            new_files, get_version_folder(merges_path, version), "files"
        )
        new_events = posted.select(
            file_path.alias("file"), *_POSTED_EVENT_COLUMNS
        ).join(new_files, "file", "left_semi")
        validated_events = materialize(
            validate_posted_events(new_events, numeric_ids=True)
        )
        rejected_events = rejected(validated_events).withColumn(
            "delivery", F.lit(delivery)
        )
        *_, counts = run_concurrently(
            spark,
            lambda: merge_events(to_clean_events(validated_events), target, delivery),
            lambda: overwrite_partitions(
                rejected_events, target, "unmerged_events", ["delivery"]
            ),
            validated_events.agg(
                F.count_if(F.isnull("reason")).alias("merged"),
                F.count("reason").alias("unmerged"),
            ).first,
        )
    publish_version(
        spark,
        merges_path,
        version,
        {**counts.asDict(), "posted_until": as_of and epoch_micros(as_of)},
    )
    return counts.asDict()


def _find_unmerged_files(posted: DataFrame, merges_path: str) -> DataFrame:
    """Return the ``file`` and ``fingerprint`` of each file whose fingerprint no committed merge has recorded."""
    spark = posted.sparkSession
    content_hash = F.sum(F.xxhash64(*posted.drop("file").columns).cast("decimal(38,0)"))
    fingerprint = F.concat_ws(
        "/", F.substring_index("file", "/", -1), F.count("*"), content_hash
    )
    files = posted.groupBy("file").agg(fingerprint.alias("fingerprint"))
    manifest_paths = [
        table_path(get_version_folder(merges_path, n + 1), "files")
        for n in range(get_latest_version(spark, merges_path))
    ]
    return files.join(
        spark.read.schema(files.schema).parquet(*manifest_paths),
        "fingerprint",
        "left_anti",
    )


def posted_events_to_features(
    spark: SparkSession,
    ingested: str,
    raw: str,
    history: str,
    processed: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge ingested and exported events into the history, then build and publish the next feature set from it.

    Posted events later than ``as_of`` are stored but excluded from the features. Returns the published user
    features with each user's count of posted events.
    """
    exported_events = read_raw_inputs(spark, raw).events
    merge_posted_events(read_ingested_events(spark, ingested), history, as_of)
    merge_events(exported_events, history)
    build_features(spark, raw, processed, history)
    posted_counts = (
        read_history(spark, history)
        .filter(F.col("delivery") != EXPORT_DELIVERY)
        .groupBy("user_id")
        .count()
    )
    user_features = read_table(
        spark, get_current_folder(spark, processed), "user_features"
    )
    return user_features.join(posted_counts, "user_id", "left").select(
        *user_features.columns, F.zeroifnull("count").alias("posted_events")
    )


def summarize_history_by_date(spark: SparkSession, target: str) -> DataFrame:
    """Count rows by source, distinct users, distinct items and purchases for each date in the merged history."""
    is_exported = F.col("delivery") == EXPORT_DELIVERY
    return (
        read_history(spark, target)
        .groupBy("event_date")
        .agg(
            F.count_if(is_exported).alias("history_rows"),
            F.count_if(~is_exported).alias("live_rows"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("item_id").alias("unique_items"),
            count_events_named(PURCHASE).alias("purchases"),
        )
    )
