"""Feature freshness metrics for the serving pods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.times import (
    MINUTE,
    SECOND,
    max_timestamp_subquery,
    micros_between,
    period_number,
)
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize

# Features older than this many seconds are stale.
MAX_AGE_SECONDS = 3600


def _refreshed_at() -> Column:
    return F.when(
        (F.col("kind") == "refresh") & (F.col("status") == "success"),
        F.col("logged_at"),
    )


def _staleness_columns(as_of_col: str, max_age_seconds: float) -> list[Column]:
    age = micros_between("last_refresh_at", as_of_col) / SECOND
    return [
        age.alias("age_seconds"),
        F.coalesce(age > max_age_seconds, F.lit(True)).alias("stale"),
    ]


def service_health(
    service_log: DataFrame, max_age_seconds: float = MAX_AGE_SECONDS
) -> DataFrame:
    """Return each pod's last-seen time and feature age as of the latest log entry."""
    pods = service_log.groupBy("pod").agg(
        F.max("logged_at").alias("last_seen_at"),
        F.max(_refreshed_at()).alias("last_refresh_at"),
    )
    return pods.withColumn(
        "as_of", max_timestamp_subquery(service_log, "logged_at")
    ).select("*", *_staleness_columns("as_of", max_age_seconds))


def feature_freshness(
    service_log: DataFrame, max_age_seconds: float = MAX_AGE_SECONDS
) -> DataFrame:
    """For each request, return the latest successful refresh on its pod, the feature age and a staleness flag.

    This is an as-of join that avoids having to sort or shuffle the requests. Only each pod's one-minute buckets are
    sorted. A bucket holds its own refreshes and the latest earlier one, and requests join on pod and minute.
    """
    log = service_log.withColumn("minute", period_number("logged_at", MINUTE))
    preceding_window = (
        Window.partitionBy("pod")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_buckets = materialize(
        log.groupBy("pod", "minute")
        .agg(F.collect_set(_refreshed_at()).alias("refreshes"))
        .withColumn(
            "refresh_before", F.max(F.array_max("refreshes")).over(preceding_window)
        )
    )
    latest_in_bucket = F.array_max(
        F.filter("refreshes", lambda refresh: refresh <= F.col("logged_at"))
    )
    return (
        join_dimension(
            log.filter(F.col("kind") == "request"), minute_buckets, ["pod", "minute"]
        )
        .withColumn("last_refresh_at", F.coalesce(latest_in_bucket, "refresh_before"))
        .select(
            "log_id",
            "pod",
            "last_refresh_at",
            *_staleness_columns("logged_at", max_age_seconds)
        )
    )
