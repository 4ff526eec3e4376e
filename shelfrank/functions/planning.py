"""Identity expressions that affect Spark's query plan without changing any values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to avoid re-evaluating an expensive column that is filtered on or reused.

    Predicate pushdown through a projection inlines the projected expression into the filter, once per reference.
    Spark cannot inline a generator's output.
    """
    return F.explode(F.array(value))


def mask_partitioning(key: str) -> Column:
    """Return the ``key`` column unchanged, hiding from the planner that the data is partitioned by it."""
    return F.greatest(key, key)
