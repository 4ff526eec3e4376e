"""E-commerce domain definitions: event names, funnel rates, popularity and price ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

# Numeric code for each known event name, also used as its interaction weight.
EVENT_CODES = {VIEW: 1, CART: 2, PURCHASE: 3}

# Lengths of the trailing activity windows, in days.
TRAILING_DAYS = (1, 7, 30)

# Half-life of an event's time-decayed weight, in days.
HALF_LIFE_DAYS = 30

# Price ranges and their inclusive upper bounds. The first range has an exclusive lower bound of 0.
PRICE_RANGES = {
    "very_low": 10.0,
    "low": 50.0,
    "medium": 100.0,
    "high": 500.0,
    "very_high": float("inf"),
}


def event_code(event: Column) -> Column:
    """Map an event name to its code, or null if there is no exact match."""
    return F.coalesce(
        *[F.when(event == name, code) for name, code in EVENT_CODES.items()]
    )


def count_events_named(event_name: str) -> Column:
    """Count the events in a group whose name exactly matches ``event_name``."""
    return F.count_if(F.col("event") == event_name)


def funnel_rates(views: Column, carts: Column, purchases: Column) -> list[Column]:
    """Compute view-to-cart and cart-to-purchase rates. Denominators are floored at 1, and a rate may exceed 1."""
    return [
        (carts / F.greatest(views, F.lit(1))).alias("view_to_cart_rate"),
        (purchases / F.greatest(carts, F.lit(1))).alias("cart_to_purchase_rate"),
    ]


def popularity_score(events: Column, visitors: Column, purchases: Column) -> Column:
    """Compute an unnormalised weighted sum of an item's event, visitor and purchase counts."""
    return 0.4 * events + 0.3 * visitors + 0.3 * purchases


def price_range(price: Column) -> Column:
    """Bucket a price into its named range, or return null if it is not positive."""
    buckets = [
        F.when(price <= upper_bound, name) for name, upper_bound in PRICE_RANGES.items()
    ]
    return F.when(price > 0, F.coalesce(*buckets))
