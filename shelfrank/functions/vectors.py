"""Expressions on factor vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that the vector has exactly ``dimensions`` elements, all finite."""
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: is_finite(x))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
