"""Queries that ingest, validate and clean the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import cleaning
from shelfrank.plans.landing import land_lines, sample_lines
from shelfrank.sources.csv_exports import (
    CATEGORIES,
    EVENTS,
    EXPORTS,
    PROPERTIES,
    read_export,
)
from shelfrank.sources.tables import read_table
from shelfrank.sources.workspace import new_scratch_path


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending CSV exports into raw tables and return row counts per file."""
    return land_lines(
        read_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "raw")
    )


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all clickstream exports into typed rows, regardless of each file's column layout."""
    return read_export(read_table(spark, data_dir, "csv_lines"), EVENTS).drop(
        "transactionid"
    )


def union_property_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines of all item property exports into one change log."""
    return read_export(read_table(spark, data_dir, "csv_lines"), PROPERTIES)


def read_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all category tree exports into typed rows. Unparseable parent IDs become null."""
    return read_export(read_table(spark, data_dir, "csv_lines"), CATEGORIES)


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows of each export and write them as sample files for development."""
    return sample_lines(
        read_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "samples")
    )


def raw_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of the twelve data quality checks on the raw inputs."""
    return cleaning.build_data_quality_report(
        *[read_table(spark, data_dir, export.table) for export in EXPORTS]
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream as typed events with numeric event codes."""
    return cleaning.clean_events(read_table(spark, data_dir, "visitor_events"))


def clean_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the category rows and add each one's parent path."""
    return cleaning.clean_category_tree(read_table(spark, data_dir, "category_tree"))
