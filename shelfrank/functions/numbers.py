"""Numeric expressions that treat NaN and infinite values as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite (null for null). Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(is_finite(number), number)


def mean(value: Column | str) -> Column:
    """Compute the group mean, avoiding floating-point summation error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value).cast("double")).otherwise(
        F.avg(value)
    )


def sample_std(value: Column | str) -> Column:
    """Compute the sample standard deviation: null for a single value, exactly 0 when all values are equal."""
    stddev = F.stddev_samp(value)
    return F.when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )


def share(condition: Column) -> Column:
    """Compute the fraction of a group's rows where ``condition`` is true, or null for an empty group."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def kolmogorov_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Compute the asymptotic two-sided p-value of a Kolmogorov-Smirnov statistic for sample sizes n and m."""
    scaled = statistic * F.sqrt(n.cast("double") * m / (n + m))
    series = 2 * F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.pow(F.lit(-1.0), j - 1) * F.exp(-2.0 * j * j * scaled * scaled),
    )
    # The series converges too slowly below 0.2, where the true value is 1 to twelve decimal places.
    return F.when(scaled < 0.2, 1.0).when(series < 1e-300, 0.0).otherwise(series)
