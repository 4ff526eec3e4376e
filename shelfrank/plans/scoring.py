"""Apply a saved ranker to labelled examples: ranking, calibration and prediction intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.conformal import Calibration, calibrate
from shelfrank.models.ranker import Ranker
from shelfrank.operators.ordering import number_within
from shelfrank.operators.splits import time_quantile_split
from shelfrank.operators.uncertainty import ALPHA, add_confidence_bounds, within_bounds


def rank_examples(ranker: Ranker, examples: DataFrame) -> DataFrame:
    """Return each example's ``score`` and per-user ``item_rank``, breaking ties by the lower ``example_id``."""
    scored = ranker.score(examples).select("example_id", "user_id", "item_id", "score")
    ranked = number_within(
        scored, ["user_id"], [F.desc("score"), "example_id"], "item_rank"
    )
    return ranked.withColumn("item_rank", F.col("item_rank").cast("int"))


def calibrate_on_latest_examples(
    ranker: Ranker,
    examples: DataFrame,
    alpha: float = ALPHA,
    holdout_fraction: float = 0.2,
) -> Calibration:
    """Recalibrate a ranker on the most recent ``holdout_fraction`` of examples, which it must not have been trained on."""
    holdout = time_quantile_split(examples, 1 - holdout_fraction).filter(
        F.col("split") == "validation"
    )
    return calibrate(ranker.score(holdout), alpha)


def predict_intervals(
    ranker: Ranker, calibration: Calibration, examples: DataFrame
) -> DataFrame:
    """Return each example's score and prediction interval, with ``covered`` set if the interval contains its label."""
    predictions = add_confidence_bounds(ranker.score(examples), calibration.half_width)
    is_covered = within_bounds("actual_score").alias("covered")
    return predictions.select(
        "example_id", "score", "confidence_lower", "confidence_upper", is_covered
    )
