"""Skew-safe ranks, row numbers and running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.skew import transform_with_skew_split, get_hot_key_threshold
from shelfrank.sources.tables import create_local_dataframe
from shelfrank.sources.workspace import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row's index within its partition in the lower 33 bits.
_ROW_BITS = 33


def top_n(
    table: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    n: int,
    rank_column: str = "item_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_column``.

    When ``n`` is within Spark's window group limit threshold, each task keeps only its local top ``n`` rows per
    group before the shuffle, so a hot group is never sent to a single task in full.
    """
    if n <= int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = table.withColumn(
            rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        ranked = number_within(table, group, order, rank_column)
    return ranked.filter(F.col(rank_column) <= n).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def number_rows(
    table: DataFrame, order: SortOrder, output_column: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from ``start``, and return the numbered table and its row count.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of preceding partitions.
    """
    range_partitioned = table.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        range_partitioned.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    partition_sizes = sorted(indexed.groupBy("_range").count().collect())
    start_offsets = list(
        accumulate((size for _, size in partition_sizes), initial=start)
    )
    partition_offsets = create_local_dataframe(
        table.sparkSession,
        zip((partition_id for partition_id, _ in partition_sizes), start_offsets),
        "_range bigint, _first bigint",
    )
    row_number = F.col("_first") + F.col("_place") % (1 << _ROW_BITS)
    numbered = indexed.join(F.broadcast(partition_offsets), "_range").select(
        *table.columns, row_number.alias(output_column)
    )
    return numbered, start_offsets[-1] - start


def number_within(
    table: DataFrame, group: Sequence[str], order: SortOrder, output_column: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, regardless of group size."""
    return add_running_totals(table, group, order, {output_column: F.lit(1)})


def add_running_totals(
    table: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each expression in ``totals``.

    Hot groups are range-partitioned by ``order``; the others need a single shuffle. Hot key detection is skipped
    if ``max_group_size``, a known upper bound, is within the hot key threshold.
    """
    window_transform = partial(
        _running_totals_by_window, group=group, order=order, totals=totals
    )
    if max_group_size is not None and max_group_size <= get_hot_key_threshold(table):
        return window_transform(table)
    return transform_with_skew_split(
        table,
        group,
        window_transform,
        partial(_running_totals_by_range, group=group, order=order, totals=totals),
    )


def _running_totals_by_window(
    table: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return table.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in totals.items()}
    )


def _running_totals_by_range(
    table: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals within each range partition, then add the group's totals from preceding partitions."""
    range_partitioned = materialize(
        table.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_keys = ["_range", *group]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per hot group plus one per range boundary, so at most twice the number of shuffle partitions.
    segment_offsets = (
        range_partitioned.groupBy(*segment_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            F.struct(*segment_keys).alias("_piece"),
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carried"),
        )
    )
    return (
        _running_totals_by_window(range_partitioned, segment_keys, order, totals)
        .join(F.broadcast(segment_offsets), F.struct(*segment_keys) == F.col("_piece"))
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_carried")[name])
                for name in totals
            }
        )
        .drop("_range", "_piece", "_carried")
    )
