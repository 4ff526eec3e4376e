"""Item-to-item similarity and per-factor explanations of recommendation scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.functions.vectors import norm
from shelfrank.operators.skew import join_dimension
from shelfrank.retrieval.neighbours import nearest_by_cosine


def similar_items(
    items: DataFrame,
    k: int = 10,
    search: Callable[[DataFrame, DataFrame, int], DataFrame] = nearest_by_cosine,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine similarity, including the item itself.

    Zero vectors are excluded because their cosine similarity is undefined.
    """
    nonzero_items = items.withColumn(
        "norm", with_optimizer_barrier(norm("factors"))
    ).filter(F.col("norm") > 0)
    unit_vectors = nonzero_items.select(
        "item_id", F.transform("factors", lambda x: x / F.col("norm")).alias("factors")
    )
    matches = search(
        unit_vectors.withColumnRenamed("item_id", "user_id"), unit_vectors, k
    )
    return matches.toDF("item_id", "item_rank", "similar_item_id", "similarity")


def factor_profile(matches: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Explode each match into user and item factor values per dimension. Their products sum to the match's score."""

    def select_factors(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            f"{entity}_id",
            F.col("factors").cast("array<double>").alias(f"{entity}_factor"),
        )

    matches_with_factors = join_dimension(
        matches, select_factors(items, "item"), "item_id"
    ).join(select_factors(users, "user"), "user_id")
    factors = F.posexplode(F.arrays_zip("user_factor", "item_factor")).alias(
        "factor_index", "factor"
    )
    exploded = matches_with_factors.select("user_id", "item_rank", "item_id", factors)
    return exploded.select(
        "user_id", "item_rank", "factor_index", "item_id", "factor.*"
    )
