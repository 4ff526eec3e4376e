"""Data skew handling for hot keys, such as a crawler or a best-seller, that hold a large share of the rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import mask_partitioning

Transform = Callable[[DataFrame], DataFrame]

# A key with at most this many rows is never treated as hot. The session config overrides the default.
HOT_KEY_ROWS_CONF = "spark.shelfrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Target number of rows for one task to sort or aggregate. The session config overrides the default.
TASK_ROWS_CONF = "spark.shelfrank.taskRows"
DEFAULT_TASK_ROWS = 400_000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per join key.

    Spark broadcasts the dimension if it is small. Otherwise adaptive query execution (AQE) splits skewed partitions,
    but only if the join reads directly from two shuffles and no downstream operator relies on its partitioning.
    Aggregating by the join key, in the dimension or after the join, would silently disable that optimization,
    so the partitioning is masked in both places.
    """
    keys = [on] if isinstance(on, str) else list(on)
    masked_keys = {key: mask_partitioning(key) for key in keys}
    return facts.join(dimension.withColumns(masked_keys), keys, how).withColumns(
        masked_keys
    )


def get_hot_key_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )


def get_rows_per_task(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    table: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition ``table`` by ``keys`` into enough partitions for ``rows`` rows, unless they fit in one task.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory a sort or wide aggregation needs.
    """
    spark = table.sparkSession
    num_partitions = ceil(rows / get_rows_per_task(table))
    return (
        table.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), *keys
        )
        if num_partitions > 1
        else table
    )


class KeySplit(NamedTuple):
    """A table split by key frequency.

    ``whole`` holds all rows, ``ordinary`` the rows of non-hot keys, and ``hot`` the rows of hot keys, or None if
    there are none. ``gathered`` is true if the ordinary rows are already partitioned by the key.
    """

    whole: DataFrame
    ordinary: DataFrame
    hot: DataFrame | None = None
    gathered: bool = False

    @classmethod
    def of(cls, table: "DataFrame | KeySplit", keys: Sequence[str]) -> "KeySplit":
        """Split ``table`` into ordinary and hot keys. An existing split is assumed to use ``keys`` and returned as is.

        Hot key detection costs one scan of the key columns. With P shuffle partitions, only the P largest keys can
        exceed the average partition size, so at most P keys are collected and broadcast.
        """
        if isinstance(table, KeySplit):
            return table
        spark = table.sparkSession
        key_struct = F.struct(*keys)
        hot_key_counts = (
            table.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > get_hot_key_threshold(table))
        )
        top_keys = hot_key_counts.orderBy(F.desc("_rows")).limit(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        collected_keys = top_keys.select(key_struct.alias("_key")).toArrow()
        if collected_keys.num_rows == 0:
            return cls(table, table)
        hot_keys = F.broadcast(spark.createDataFrame(collected_keys))
        return cls(
            table,
            *(
                table.join(hot_keys, key_struct == F.col("_key"), how)
                for how in ("left_anti", "left_semi")
            ),
        )

    def transform(self, func: Transform) -> "KeySplit":
        """Apply ``func`` to each part of the split. It may only filter rows or select columns, and must keep the key."""
        hot = None if self.hot is None else func(self.hot)
        return KeySplit(func(self.whole), func(self.ordinary), hot, self.gathered)


def transform_with_skew_split(
    table: DataFrame | KeySplit,
    keys: Sequence[str],
    ordinary_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply the cheap ``ordinary_transform`` to ordinary keys and ``hot_transform`` to hot keys, and union the results.

    ``ordinary_transform`` may shuffle all rows of a key to one task; ``hot_transform`` must produce the same result
    without doing so.
    """
    split = KeySplit.of(table, keys)
    ordinary_result = ordinary_transform(split.ordinary)
    return (
        ordinary_result
        if split.hot is None
        else ordinary_result.unionByName(hot_transform(split.hot))
    )


def split_and_repartition_by_key(
    table: DataFrame | KeySplit, keys: Sequence[str]
) -> KeySplit:
    """Split ``table`` into ordinary and hot keys, and repartition the ordinary rows into bounded-size partitions."""
    split = KeySplit.of(table, keys)
    if split.gathered:
        return split
    return split._replace(
        ordinary=repartition_by_row_count(split.ordinary, keys, split.whole.count())
    )


@contextmanager
def shared_split(
    table: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int
) -> Iterator[KeySplit]:
    """Split and persist ``table``, whose row count is ``rows``, for reuse by all operators inside the block.

    Ordinary rows are shuffled into bounded-size partitions, if they need more than one, and sorted by ``keys`` and
    ``order``. Hot rows keep their input partitioning. Both are persisted to executor disk. Unlike temporary Parquet
    files, this keeps the partitioning visible to Spark, so aggregations and windows by key need no further shuffle.
    Partitions on a lost executor are recomputed.
    """
    split = KeySplit.of(table, keys)
    ordinary = repartition_by_row_count(
        split.ordinary, keys, rows
    ).sortWithinPartitions(*keys, *order)
    persisted_parts = [
        part.persist(StorageLevel.DISK_ONLY)
        for part in (ordinary, split.hot)
        if part is not None
    ]
    try:
        combined = reduce(DataFrame.unionByName, persisted_parts)
        # The planner only uses the partitioning of cached data once the cache is materialized.
        combined.count()
        yield KeySplit(
            combined, ordinary, split.hot, gathered=rows > get_rows_per_task(table)
        )
    finally:
        for part in persisted_parts:
            part.unpersist()
