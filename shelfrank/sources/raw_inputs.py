"""Readers for the three raw inputs of the feature build, from Parquet tables or CSV exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import DAY
from shelfrank.operators.cleaning import clean_events, untimeable_events
from shelfrank.sources.csv_exports import (
    EXPORTS,
    Export,
    accepted_rows,
    file_headers,
    parse_records,
)
from shelfrank.sources.history import read_history
from shelfrank.sources.lines import read_lines
from shelfrank.sources.tables import has_table, read_table, table_path
from shelfrank.sources.versions import get_current_folder
from shelfrank.sources.workspace import materialize


class RawInputs(NamedTuple):
    """Clean events, the raw item change log and category tree, and quarantined records keyed by name."""

    events: DataFrame
    properties: DataFrame
    tree: DataFrame
    set_aside: dict[str, DataFrame]


def read_events(
    spark: SparkSession, folder: str, lookback_days: int | None = None
) -> DataFrame:
    """Read the folder's ``events_clean`` table if it exists; otherwise read and clean ``visitor_events``.

    ``lookback_days`` keeps only events within that many days of the latest one. The filter is applied directly
    to the stored timestamp column, so predicate pushdown can skip older Parquet row groups.
    """
    folder = get_current_folder(spark, folder)
    if has_table(spark, folder, "events_clean"):
        history = read_history(spark, folder)
        if lookback_days is not None:
            start = F.timestamp_micros(F.unix_micros(F.max("ts")) - lookback_days * DAY)
            history = history.filter(F.col("ts") >= history.agg(start).scalar())
        return history.drop("event_date", "delivery")
    raw_events = read_table(spark, folder, "visitor_events")
    if lookback_days is not None:
        start = F.unix_millis(F.max("ts")) - lookback_days * DAY // 1000
        raw_events = raw_events.filter(
            F.col("timestamp_ms") >= clean_events(raw_events).agg(start).scalar()
        )
    return clean_events(raw_events)


def read_raw_inputs(
    spark: SparkSession, folder: str, history_path: str | None = None
) -> RawInputs:
    """Read the raw tables in ``folder``, falling back to its CSV exports if none of the tables exist.

    ``history_path`` optionally points to a history that includes posted events, used instead of the clickstream.
    Raises ``FileNotFoundError`` for a missing input and ``ValueError`` for a missing required column.
    """
    quarantined = {}
    if any(has_table(spark, folder, export.table) for export in EXPORTS):
        events, properties, tree = [
            _read_validated_table(spark, folder, export) for export in EXPORTS
        ]
    else:
        events, properties, tree, quarantined["rejected_lines"] = (
            _read_validated_exports(spark, folder)
        )
    quarantined["untimeable_events"] = untimeable_events(events)
    cleaned = read_events(spark, history_path) if history_path else clean_events(events)
    return RawInputs(cleaned, properties, tree, quarantined)


def _read_validated_exports(spark: SparkSession, folder: str) -> list[DataFrame]:
    lines = read_lines(spark, folder, "*.csv")
    headers = file_headers(lines)
    for export in EXPORTS:
        _validate_headers(headers, export, folder)
    records = parse_records(lines, headers)
    rejected = records.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
    return [
        *(
            materialize(accepted_rows(records, export).drop("file_name", "line_no"))
            for export in EXPORTS
        ),
        rejected,
    ]


def _read_validated_table(
    spark: SparkSession, folder: str, export: Export
) -> DataFrame:
    df = read_table(spark, folder, export.table)
    stored_columns = spark.read.parquet(table_path(folder, export.table)).columns
    _raise_on_missing_columns(
        [column for column in export.required.values() if column not in stored_columns],
        export,
    )
    return df


def _validate_headers(headers: DataFrame, export: Export, folder: str) -> None:
    """Check that each required field is in at least one of the export's files. Files without it read it as null."""
    field_counts = [
        F.count_if(F.array_contains("header_columns", field)).alias(field)
        for field in export.required
    ]
    counts = (
        headers.filter(export.holds(F.col("file_name")))
        .agg(F.count("*").alias("files"), *field_counts)
        .first()
    )
    if counts["files"] == 0:
        raise FileNotFoundError(f"There is no export of {export.table} in {folder}.")
    _raise_on_missing_columns(
        [field for field in export.required if counts[field] == 0], export
    )


def _raise_on_missing_columns(missing: list[str], export: Export) -> None:
    if missing:
        raise ValueError(
            f"{export.table} lacks required columns: {', '.join(missing)}."
        )
