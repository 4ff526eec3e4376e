"""Prediction intervals: adding bounds, filtering by width, and measuring the business impact of uncertainty."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite, is_true, share
from shelfrank.functions.shop import PURCHASE
from shelfrank.operators.ordering import top_n
from shelfrank.operators.skew import join_dimension

# Target miscoverage rate. A prediction is uncertain if its interval width exceeds 1 - ALPHA.
ALPHA = 0.1

# Alert threshold for each business metric. User coverage is a minimum; the others are maximums.
ALERT_THRESHOLDS = {
    "uncertain_ctr_ratio": 0.3,
    "user_coverage": 0.7,
    "revenue_at_risk": 1000.0,
    "cold_start_uncertainty": 0.5,
}

# Users with fewer positive rows than this are cold-start users.
COLD_START_POSITIVES = 5

# The columns that identify a served recommendation list.
SERVED_LIST_KEYS = ["model_version", "user_id", "predicted_at"]

BOUND_COLUMNS = ["confidence_lower", "confidence_upper"]


def has_user_and_item() -> Column:
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def has_bounds() -> Column:
    return is_finite("confidence_lower") & is_finite("confidence_upper")


def interval_width() -> Column:
    return F.col("confidence_upper") - F.col("confidence_lower")


def within_bounds(column_name: str) -> Column:
    return F.col(column_name).between(
        F.col("confidence_lower"), F.col("confidence_upper")
    )


def add_confidence_bounds(
    predictions: DataFrame,
    half_width: float | None,
    clamp: bool = False,
    score_column: str = "score",
) -> DataFrame:
    """Add ``confidence_lower`` and ``confidence_upper``, both null if ``half_width`` is None.

    With ``clamp``, the lower bound is at least 0 and the upper at most 1. The score itself is never modified.
    """
    margin = F.lit(half_width).cast("double")
    lower = F.col(score_column) - margin
    upper = F.col(score_column) + margin
    if clamp and half_width is not None:
        lower = F.greatest(lower, F.lit(0.0))
        upper = F.least(upper, F.lit(1.0))
    return predictions.withColumns(
        {"confidence_lower": lower, "confidence_upper": upper}
    )


def summarize_list_uncertainty(
    predictions: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Summarize interval widths and scores per served list, using only rows with a finite score and bounds."""
    valid_predictions = predictions.filter(
        F.col("user_id").isNotNull() & is_finite("score") & has_bounds()
    )
    return valid_predictions.groupBy(*SERVED_LIST_KEYS).agg(
        F.count("*").alias("predictions"),
        F.avg(interval_width()).alias("mean_uncertainty"),
        F.max(interval_width()).alias("max_uncertainty"),
        share(interval_width() > 1 - alpha).alias("uncertain_predictions"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )


def confident_top_n(
    predictions: DataFrame, n: int = 10, min_confidence: float = 0.0
) -> DataFrame:
    """Return the top ``n`` distinct items per served list whose interval width is at most 1 - ``min_confidence``."""
    confident_predictions = predictions.filter(
        has_user_and_item()
        & is_finite("score")
        & has_bounds()
        & (interval_width() <= 1 - min_confidence)
    )
    sort_key = F.struct(
        (-F.col("score")).alias("lack"), "confidence_lower", "confidence_upper", "score"
    )
    deduplicated = confident_predictions.groupBy(*SERVED_LIST_KEYS, "item_id").agg(
        F.min(sort_key).alias("kept")
    )
    top_items = top_n(
        deduplicated.select(*SERVED_LIST_KEYS, "item_id", "kept.*"),
        SERVED_LIST_KEYS,
        [F.desc("score"), "item_id"],
        n,
    )
    return top_items.select(
        *SERVED_LIST_KEYS,
        "item_rank",
        "item_id",
        "score",
        "confidence_lower",
        "confidence_upper",
    )


def attach_outcomes(
    predictions: DataFrame, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the predictions that have a user, an item and finite bounds, joined to their observed outcomes.

    ``positive`` is true if the user had an event of a known type on the item at or after the prediction time.
    ``revenue`` is the item's price if such an event was a purchase.
    """
    interactions = (
        events.filter(F.col("event_type").isNotNull())
        .filter(F.col("ts") >= predictions.agg(F.min("predicted_at")).scalar())
        .groupBy("user_id", "item_id")
        .agg(
            F.max("ts").alias("reacted_at"),
            F.max(F.when(F.col("event") == PURCHASE, F.col("ts"))).alias("bought_at"),
        )
    )
    priced_interactions = join_dimension(
        interactions, catalogue.select("item_id", "price"), "item_id"
    )
    return join_dimension(
        predictions.filter(has_user_and_item() & has_bounds()),
        priced_interactions,
        ["user_id", "item_id"],
    ).select(
        *predictions.columns,
        is_true(F.col("reacted_at") >= F.col("predicted_at")).alias("positive"),
        F.when(F.col("bought_at") >= F.col("predicted_at"), F.col("price")).alias(
            "revenue"
        ),
    )


def uncertainty_alerts(
    labelled_predictions: DataFrame,
    alpha: float = ALPHA,
    thresholds: Mapping[str, float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Compute four business metrics per model version and compare each with its alert threshold.

    ``labelled_predictions`` must have bounds, ``positive`` and ``revenue``. The metrics are the fraction of positive
    rows that are uncertain, the fraction of users with at least one confident prediction, the revenue on uncertain
    rows, and the mean interval width for cold-start users.
    """
    is_uncertain = interval_width() > 1 - alpha
    user_stats = labelled_predictions.groupBy("model_version", "user_id").agg(
        F.count("*").alias("rows"),
        F.sum(interval_width()).alias("widths"),
        F.count_if("positive").alias("positives"),
        F.count_if(F.col("positive") & is_uncertain).alias("uncertain_positives"),
        F.bool_or(~is_uncertain).alias("covered"),
        F.sum(F.when(is_uncertain, F.col("revenue"))).alias("at_risk"),
    )
    is_cold_start = F.col("positives") < COLD_START_POSITIVES
    metrics = user_stats.groupBy("model_version").agg(
        F.try_divide(F.sum("uncertain_positives"), F.sum("positives")).alias(
            "uncertain_ctr_ratio"
        ),
        share(F.col("covered")).alias("user_coverage"),
        F.zeroifnull(F.sum("at_risk")).alias("revenue_at_risk"),
        (
            F.sum(F.when(is_cold_start, F.col("widths")))
            / F.sum(F.when(is_cold_start, F.col("rows")))
        ).alias("cold_start_uncertainty"),
    )
    metric_name = F.col("metric")
    metric_value = F.col("metric_value")
    threshold = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(map(float, thresholds.values())))
    )[metric_name]
    is_breached = F.when(
        metric_name == "user_coverage", metric_value < threshold
    ).otherwise(metric_value > threshold)
    unpivoted_metrics = metrics.unpivot("model_version", None, "metric", "metric_value")
    return unpivoted_metrics.withColumns(
        {"threshold": threshold, "alert": is_true(is_breached)}
    )


def uncertainty_reports(alerts: DataFrame) -> DataFrame:
    """Build a text ``report`` per model version, with an ``alert`` flag set if any metric breached its threshold."""

    def format_status(alert: Column) -> Column:
        return F.when(alert, ": ALERT").otherwise(": ok")

    value_text = F.coalesce(F.format_number("metric_value", 4), F.lit("unknown"))
    threshold_text = F.concat(
        F.lit(" (threshold "), F.col("threshold").cast("string"), F.lit(")")
    )
    metric_line = F.concat(
        "metric",
        F.lit(" is "),
        value_text,
        threshold_text,
        format_status(F.col("alert")),
    )
    title = F.concat(
        F.lit("Uncertainty of model "),
        "model_version",
        format_status(F.bool_or("alert")),
    )
    report = F.array_join(
        F.array_prepend(F.sort_array(F.collect_list(metric_line)), title), "\n  "
    )
    return alerts.groupBy("model_version").agg(
        F.bool_or("alert").alias("alert"), report.alias("report")
    )
