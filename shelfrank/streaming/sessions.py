"""Incremental sessionization of out-of-order events.

Spark's session windows require a watermark, which drops late events, and do not emit open sessions. Instead, each
micro-batch is merged into its users' stored sessions. Only the affected sessions are rewritten, and a session
that a late event merges into an earlier one gets a tombstone (``absorbed``).

Both tables are partitioned by UTC day, and a session has a row in every partition it spans. A micro-batch therefore
reads only the partitions that its sessions overlap, regardless of how late an event is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.shop import PURCHASE, count_events_named
from shelfrank.functions.times import DAY, MINUTE, SECOND, micros_between, period_number
from shelfrank.operators.sessions import TIMEOUT_MINUTES, chain_spans, with_slot
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize
from shelfrank.streaming.output_table import OutputTable, newest_rows
from shelfrank.streaming.runner import run_foreach_batch

_SESSION_SCHEMA = (
    "user_id bigint, span_start timestamp, span_end timestamp, events bigint, purchases bigint, items bigint, "
    "absorbed boolean, batch bigint, day bigint"
)
_VISIT_SCHEMA = "user_id bigint, slot bigint, item_id bigint, day bigint"
_SPAN_COLUMNS = ["user_id", "span_start", "span_end", "events", "purchases"]


def track_sessions(
    events: DataFrame,
    target: str,
    every: str | None = None,
    timeout_minutes: int = TIMEOUT_MINUTES,
) -> DataFrame:
    """Maintain a table of all sessions, including open ones, in ``target`` and return it."""
    spark = events.sparkSession
    sessions = _session_table(spark, target)
    # Items per user and time slot, used to compute exact distinct item counts for updated sessions.
    visits = OutputTable(
        spark, f"{target}/session_visits", _VISIT_SCHEMA, partition_by=["day"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        slotted_events = with_slot(batch_df, timeout_minutes)
        events_with_day = slotted_events.withColumn("day", period_number("ts", DAY))
        visits.add(
            events_with_day.select("user_id", "slot", "item_id", "day").distinct(),
            batch_id,
        )
        stored_sessions = _find_adjacent_sessions(
            sessions.unmerged(before=batch_id), batch_df, timeout_minutes
        )
        updated_sessions = materialize(
            _compute_updated_sessions(slotted_events, stored_sessions, timeout_minutes)
        )
        upserts = _with_distinct_item_counts(
            updated_sessions, visits.unmerged(), timeout_minutes
        )
        changes = upserts.unionByName(
            _build_tombstones(updated_sessions), allowMissingColumns=True
        )
        versioned_changes = changes.withColumn("batch", F.lit(batch_id).cast("bigint"))
        sessions.add(
            versioned_changes.withColumn("day", F.explode(_days_spanned())), batch_id
        )

    run_foreach_batch(
        events.select("user_id", "item_id", "ts", "event"),
        merge_batch,
        target,
        "sessions",
        every,
    )
    return read_sessions(spark, target)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored sessions, one row per session."""
    return (
        _session_table(spark, target)
        .read()
        .filter(~F.col("absorbed") & (F.col("day") == period_number("span_start", DAY)))
        .select(
            "user_id",
            F.col("span_start").alias("session_start"),
            F.col("span_end").alias("session_end"),
            (micros_between("span_start", "span_end") / SECOND).alias(
                "session_duration"
            ),
            F.col("events").alias("session_events"),
            F.col("items").alias("session_unique_items"),
            F.col("purchases").alias("session_purchases"),
        )
    )


def _session_table(spark: SparkSession, target: str) -> OutputTable:
    return OutputTable(
        spark,
        f"{target}/sessions",
        _SESSION_SCHEMA,
        _get_latest_sessions,
        partition_by=["day"],
    )


def _get_latest_sessions(rows: DataFrame) -> DataFrame:
    return newest_rows(rows, ["user_id", "span_start", "day"])


def _days_spanned() -> Column:
    return F.sequence(period_number("span_start", DAY), period_number("span_end", DAY))


def _prune_day_partitions(
    partitioned_df: DataFrame, rows: DataFrame, days: Column
) -> DataFrame:
    """Filter to the ``days`` referenced by ``rows``. The driver collects only one value per partition to read."""
    return partitioned_df.filter(
        F.col("day").isin(
            [day for (day,) in rows.select(F.explode(days)).distinct().collect()]
        )
    )


def _find_adjacent_sessions(
    versions: DataFrame, batch_df: DataFrame, timeout_minutes: int
) -> DataFrame:
    """Return the current sessions of the batch's users on days within one timeout of any event in the batch."""
    day = period_number("ts", DAY)
    day_offset = F.pmod(F.unix_micros("ts"), F.lit(DAY))
    day_range = F.sequence(
        *(
            day + F.floor((day_offset + sign * timeout_minutes * MINUTE) / DAY)
            for sign in (-1, 1)
        )
    )
    candidates = _prune_day_partitions(versions, batch_df, day_range).join(
        batch_df.select("user_id").distinct(), "user_id", "left_semi"
    )
    # A newer version of a session spans all days of its older versions, so any of its partitions has the latest.
    return newest_rows(candidates, ["user_id", "span_start"]).filter(~F.col("absorbed"))


def _compute_updated_sessions(
    slotted_events: DataFrame, stored_sessions: DataFrame, timeout_minutes: int
) -> DataFrame:
    """Return sessions containing a new event, with the ``former_starts`` of the stored sessions merged into them."""
    new_spans = slotted_events.groupBy("user_id", "slot").agg(
        F.min("ts").alias("span_start"),
        F.max("ts").alias("span_end"),
        F.count("*").alias("events"),
        count_events_named(PURCHASE).alias("purchases"),
    )
    spans = new_spans.select(*_SPAN_COLUMNS, F.lit(True).alias("fresh")).union(
        stored_sessions.select(*_SPAN_COLUMNS, F.lit(False))
    )
    return (
        chain_spans(spans, timeout_minutes)
        .groupBy("user_id", "session_id")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.collect_list(F.when(~F.col("fresh"), F.col("span_start"))).alias(
                "former_starts"
            ),
            F.bool_or("fresh").alias("fresh"),
        )
        .filter("fresh")
    )


def _with_distinct_item_counts(
    updated_sessions: DataFrame, visits: DataFrame, timeout_minutes: int
) -> DataFrame:
    """Count each session's distinct items. All slots from a session's first to its last belong to that session."""
    first_slot, last_slot = (
        period_number(column, timeout_minutes * MINUTE)
        for column in ("span_start", "span_end")
    )
    slots = updated_sessions.select(
        *_SPAN_COLUMNS, F.explode(F.sequence(first_slot, last_slot)).alias("slot")
    )
    visits_by_session = join_dimension(
        _prune_day_partitions(visits, updated_sessions, _days_spanned()),
        slots,
        ["user_id", "slot"],
        "inner",
    ).groupBy(*_SPAN_COLUMNS)
    return visits_by_session.agg(
        F.count_distinct("item_id").alias("items"), F.lit(False).alias("absorbed")
    )


def _build_tombstones(updated_sessions: DataFrame) -> DataFrame:
    superseded_start = F.explode(F.array_except("former_starts", F.array("span_start")))
    return updated_sessions.select(
        "user_id",
        superseded_start.alias("span_start"),
        "span_end",
        F.lit(True).alias("absorbed"),
    )
