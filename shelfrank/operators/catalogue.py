"""Build the item catalogue from the item property change log.

The *current* value of an item's property is its latest non-null value. Null timestamps sort as oldest and ties
are broken by the greatest string value, so the result does not depend on the order of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import mean, sample_std
from shelfrank.functions.shop import price_range
from shelfrank.functions.text import to_integer, to_number
from shelfrank.operators.skew import join_dimension

# Properties that become typed columns, as property name -> (column name, parser).
TYPED_PROPERTIES = {
    "price": ("price", to_number),
    "available": ("available", to_number),
    "categoryid": ("category_id", to_integer),
}

# Lower bound on the standard deviation used in price z-scores.
_MIN_CATEGORY_STD = 1e-6


def change() -> Column:
    """Return a (timestamp, value) struct whose maximum is the latest change; null if the value is null."""
    return F.when(
        F.col("property_value").isNotNull(), F.struct("timestamp_ms", "property_value")
    )


def filter_valid_changes(properties: DataFrame) -> DataFrame:
    """Keep change log rows with a non-null item id and property name."""
    valid_df = properties.filter(
        F.col("itemid").isNotNull() & F.col("property").isNotNull()
    )
    return valid_df.withColumnRenamed("itemid", "item_id")


def latest_properties(properties: DataFrame) -> DataFrame:
    """Return the current ``property_value`` per item and property; null if it never had a value."""
    grouped = filter_valid_changes(properties).groupBy("item_id", "property")
    return grouped.agg(F.max(change())["property_value"].alias("property_value"))


def current_values(
    properties: DataFrame, names: Sequence[str], include_all_items: bool = False
) -> DataFrame:
    """Pivot the current values of the named properties into string columns, in a single shuffle.

    The scan is filtered to the named properties unless ``include_all_items`` is set, which also keeps items that
    have none of them.
    """
    changes = filter_valid_changes(properties)
    is_requested = F.col("property").isin(*names)
    if not include_all_items:
        changes = changes.filter(is_requested)
    projected = changes.select(
        "item_id", "property", F.when(is_requested, change()).alias("change")
    )
    latest_changes = {
        name: F.max(F.when(F.col("property") == name, F.col("change")))
        for name in names
    }
    return projected.groupBy("item_id").agg(
        *[
            latest["property_value"].alias(name)
            for name, latest in latest_changes.items()
        ]
    )


def item_catalogue(
    properties: DataFrame,
    names: Sequence[str] = tuple(TYPED_PROPERTIES),
    include_all_items: bool = False,
) -> DataFrame:
    """Return typed current values per item. An unparseable value becomes null, with no fallback to older values."""
    return current_values(properties, names, include_all_items).select(
        "item_id", *_parse_typed_columns(names)
    )


def full_catalogue(properties: DataFrame) -> DataFrame:
    """Return every item's typed columns, plus its ``other_properties`` as an array sorted by name."""
    name = F.col("property")
    value = F.col("property_value")
    other_property = F.when(
        ~name.isin(*TYPED_PROPERTIES) & value.isNotNull(), F.struct(name, value)
    )
    pivoted = (
        latest_properties(properties)
        .groupBy("item_id")
        .agg(
            *[
                F.max(F.when(name == typed_name, value)).alias(typed_name)
                for typed_name in TYPED_PROPERTIES
            ],
            F.sort_array(F.collect_list(other_property)).alias("other_properties"),
        )
    )
    return pivoted.select(
        "item_id", *_parse_typed_columns(list(TYPED_PROPERTIES)), "other_properties"
    )


def _parse_typed_columns(names: Sequence[str]) -> list[Column]:
    return [
        parse(F.col(name)).alias(column)
        for name in names
        for column, parse in [TYPED_PROPERTIES[name]]
    ]


def add_price_features(catalogue: DataFrame) -> DataFrame:
    """Add each item's price bucket and the z-score of its price within its category."""
    category_stats = (
        catalogue.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            mean("price").alias("category_mean"),
            sample_std("price").alias("category_std"),
        )
    )
    clamped_std = F.when(
        F.col("category_std").isNotNull(),
        F.greatest("category_std", F.lit(_MIN_CATEGORY_STD)),
    )
    return join_dimension(catalogue, category_stats, "category_id").select(
        *catalogue.columns,
        price_range(F.col("price")).alias("price_bucket"),
        "category_mean",
        "category_std",
        ((F.col("price") - F.col("category_mean")) / clamped_std).alias(
            "price_vs_category"
        ),
    )
