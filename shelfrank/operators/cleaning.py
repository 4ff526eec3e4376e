"""Normalize raw exports to the project's standard schema and report on their data quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.shop import event_code
from shelfrank.functions.text import to_number
from shelfrank.operators.skew import join_dimension

# The largest offset from the Unix epoch that a Spark timestamp can represent, about 292,000 years.
_MAX_MILLIS = 2**63 // 1000


def _filter_complete_events(raw_df: DataFrame, has_timestamp: bool) -> DataFrame:
    in_range = F.col("timestamp_ms").between(-_MAX_MILLIS, _MAX_MILLIS)
    return raw_df.filter(
        F.col("visitorid").isNotNull()
        & F.col("itemid").isNotNull()
        & (in_range if has_timestamp else ~in_range)
    )


def untimeable_events(raw_df: DataFrame) -> DataFrame:
    """Return the complete rows that ``clean_events`` drops because their timestamp is out of range."""
    return _filter_complete_events(raw_df, has_timestamp=False)


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Return typed events with a visitor, item and valid timestamp. Duplicates and unknown event names are kept."""
    return _filter_complete_events(raw_df, has_timestamp=True).select(
        F.timestamp_millis("timestamp_ms").alias("ts"),
        F.col("visitorid").alias("user_id"),
        F.col("itemid").alias("item_id"),
        "event",
        event_code(F.col("event")).alias("event_type"),
        "transactionid",
    )


def clean_category_tree(raw_df: DataFrame) -> DataFrame:
    """Return distinct (category, parent) pairs, each with a one-level path such as ``7/12`` or ``root/7``."""
    parent = F.coalesce(F.col("parent_id").cast("string"), F.lit("root"))
    return (
        raw_df.filter(F.col("categoryid").isNotNull())
        .select(
            F.col("categoryid").alias("category_id"),
            F.col("parentid").alias("parent_id"),
        )
        .distinct()
        .withColumn("category_path", F.concat_ws("/", parent, "category_id"))
    )


def build_data_quality_report(
    events: DataFrame, properties: DataFrame, tree: DataFrame
) -> DataFrame:
    """Count the rows of the three raw inputs that fail each check. Checks are independent and include duplicates."""
    value = F.col("property_value")
    event_checks = {
        "missing_time": F.col("timestamp_ms").isNull(),
        "missing_visitor": F.col("visitorid").isNull(),
        "missing_item": F.col("itemid").isNull(),
        "unknown_event": event_code(F.col("event")).isNull(),
    }
    property_checks = {
        "missing_key": F.col("itemid").isNull() | F.col("property").isNull(),
        "missing_value": value.isNull(),
        "bad_price": (F.col("property") == "price")
        & value.isNotNull()
        & to_number(value).isNull(),
    }
    tree_checks = {
        "missing_category": F.col("categoryid").isNull(),
        "unknown_parent": F.col("parentid").isNotNull() & F.col("has_row").isNull(),
    }
    parent_lookup = tree.select(
        F.col("categoryid").alias("parentid"), F.lit(True).alias("has_row")
    ).distinct()
    return (
        _count_failures("visitor_events", _count_duplicates(events), event_checks)
        .union(
            _count_failures(
                "item_properties", _count_duplicates(properties), property_checks
            )
        )
        .union(
            _count_failures(
                "category_tree",
                join_dimension(_count_duplicates(tree), parent_lookup, "parentid"),
                tree_checks,
            )
        )
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _count_failures(
    table_name: str, distinct_df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    copies = F.col("copies")
    counts = distinct_df.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum(copies)).alias("total_rows"),
        *[
            F.zeroifnull(F.sum(F.when(failed, copies))).alias(name)
            for name, failed in checks.items()
        ],
        F.zeroifnull(F.sum(copies - 1)).alias("repeated_row"),
    )
    report = counts.unpivot(
        ["table_name", "total_rows"], None, "check_name", "failed_rows"
    )
    return report.select("table_name", "check_name", "failed_rows", "total_rows")
