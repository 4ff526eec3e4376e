"""Exact top-k retrieval by dot product or cosine similarity, without a full user-item cross join.

Items are split into blocks by descending vector norm. The first block has a bounded size and is broadcast, so
users are scored against it within their partitions. A single-block catalogue needs no further work. Otherwise,
this pass gives each user a score threshold, and blocks whose maximum norm cannot reach it are pruned. The
remaining blocks are searched in batches to avoid writing a copy of every user vector per block to disk at once.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.functions.vectors import norm
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.skew import join_dimension
from shelfrank.retrieval.cells import with_own_cells
from shelfrank.retrieval.kernels import MATCH_SCHEMA, Block, BlockSearch
from shelfrank.retrieval.tiles import (
    BLOCK_BYTES,
    USERS_PER_TILE,
    get_item_count_and_block_size,
    merge_matches,
    get_scoring_task_count,
    search_tiles,
)
from shelfrank.sources.tables import create_local_dataframe
from shelfrank.sources.workspace import materialize, scratch_scope, short_lived_shuffles

# Inflate the product of two norms by well over its floating-point error, so that pruning never drops a tie.
_NORM_SAFETY_FACTOR = 1 + 1e-12


class ItemBlocks(NamedTuple):
    """A reusable item index: the first block (``head``), its broadcast, and the remaining blocks (``tail``)."""

    count: int
    head: DataFrame
    shared_head: Broadcast | None = None
    tail: DataFrame | None = None

    @classmethod
    def of(
        cls,
        items: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        count_and_block_size: tuple[int, int] | None = None,
        by_direction: bool = False,
    ) -> "ItemBlocks":
        """Split ``items`` into blocks and broadcast the first one.

        ``count_and_block_size`` is an optional precomputed result of ``get_item_count_and_block_size``.
        ``by_direction`` clusters the first block into cells. Use it for vectors of equal norm, without ``seen`` items.
        """
        head = items.select("item_id", "factors")
        tail = None
        item_count, block_size = count_and_block_size or get_item_count_and_block_size(
            head, block_bytes
        )
        if item_count == 0:
            return cls(0, head)
        if item_count > block_size:
            ranked_items, _ = number_rows(
                head.withColumn("norm", norm("factors")),
                [F.desc("norm"), "item_id"],
                "place",
                0,
            )
            block_columns = {
                "block": F.floor(F.col("place") / block_size),
                "is_longest": F.col("place") % block_size == 0,
            }
            head = ranked_items.filter(F.col("place") < block_size).select(
                "item_id", "factors"
            )
            tail = ranked_items.filter(F.col("place") >= block_size).withColumns(
                block_columns
            )
        head_block = Block.of(
            with_own_cells(head.toArrow()) if by_direction else head.toArrow()
        )
        head_broadcast = items.sparkSession.sparkContext.broadcast(tuple(head_block))
        return cls(-(-item_count // block_size), head, head_broadcast, tail)


def top_items(
    users: DataFrame,
    items: DataFrame | ItemBlocks,
    k: int | Column,
    seen: DataFrame | None = None,
    decimals: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each user's top ``k`` items by dot product, breaking ties by ascending item id.

    ``users`` and ``items`` must contain ids and finite ``factors`` of the same dimension. ``k`` may be a column of
    ``users``. User-item pairs in ``seen`` are excluded before top-k selection, with no limit on their number. The
    output columns are ``user_id``, ``item_rank`` (1-based), ``item_id`` and ``als_score``.
    """
    users = users.select(
        "user_id", "factors", F.lit(k).cast("int").alias("wanted")
    ).filter(F.col("wanted") > 0)
    blocks = (
        items if isinstance(items, ItemBlocks) else ItemBlocks.of(items, block_bytes)
    )
    if blocks.count == 0:
        matches = create_local_dataframe(users.sparkSession, [], MATCH_SCHEMA)
    elif blocks.count == 1:
        matches = _search_broadcast(users, blocks, seen, decimals)
    else:
        matches = _search_with_norm_pruning(users, blocks, seen, decimals)
    return matches.select(
        "user_id", "item_rank", "item_id", F.col("score").alias("als_score")
    )


def _collect_seen_items(seen_in_blocks: DataFrame, *keys: str) -> DataFrame:
    """Collect distinct seen item ids into one array per group. Array length is bounded by the block size."""
    return seen_in_blocks.groupBy(*keys).agg(F.collect_set("item_id").alias("seen"))


def _search_broadcast(
    users: DataFrame, blocks: ItemBlocks, seen: DataFrame | None, decimals: int | None
) -> DataFrame:
    spark = users.sparkSession
    head_broadcast = blocks.shared_head
    if seen is not None:
        seen_in_head = seen.join(
            F.broadcast(blocks.head.select("item_id")), "item_id", "left_semi"
        )
        users = users.join(
            _collect_seen_items(seen_in_head, "user_id"), "user_id", "left"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from BlockSearch(
                batch, Block(*head_broadcast.value), decimals
            ).everywhere()

    return users.repartition(get_scoring_task_count(spark), "user_id").mapInArrow(
        search_partition, MATCH_SCHEMA
    )


def _search_with_norm_pruning(
    users: DataFrame, blocks: ItemBlocks, seen: DataFrame | None, decimals: int | None
) -> DataFrame:
    with short_lived_shuffles(users.sparkSession), scratch_scope():
        partial_matches = [
            materialize(
                _search_broadcast(users, blocks, seen, decimals), outlive_scope=True
            )
        ]
        candidate_blocks = _find_candidate_blocks(
            users, partial_matches[0], blocks.tail, decimals
        )
        tail_items = blocks.tail.select("block", "item_id", "factors")
        if (block_batches := _batch_blocks(candidate_blocks)) and seen is not None:
            seen_in_blocks = join_dimension(
                seen, tail_items.select("item_id", "block"), "item_id", "inner"
            )
            seen = materialize(_collect_seen_items(seen_in_blocks, "user_id", "block"))
        for block_ids in block_batches:
            in_batch = F.col("block").isin(block_ids)
            batch_users = candidate_blocks.filter(in_batch)
            if seen is not None:
                batch_users = batch_users.join(
                    seen.filter(in_batch), ["user_id", "block"], "left"
                )
            matches = search_tiles(
                batch_users,
                tail_items.filter(in_batch),
                blocks.count - 1,
                BlockSearch.everywhere,
                decimals,
            )
            partial_matches.append(materialize(matches, outlive_scope=True))
    return merge_matches(
        reduce(DataFrame.union, partial_matches),
        users.agg(F.max("wanted")).first()[0] or 1,
        decimals,
    )


def _find_candidate_blocks(
    users: DataFrame, head_matches: DataFrame, tail: DataFrame, decimals: int | None
) -> DataFrame:
    """Return one row per user and ``block`` that could improve on ``head_matches``, materializing each user only once."""
    kth_scores = head_matches.filter(F.col("item_rank") == F.col("wanted")).select(
        "user_id", F.col("score").alias("floor")
    )
    max_norms = tail.filter("is_longest").agg(F.collect_list("norm")).scalar()
    score_threshold = F.col("floor") - (10.0**-decimals if decimals else 0.0)
    # Blocks are sorted by descending norm, so the candidate blocks always form a prefix.
    last_block = F.size(
        F.filter(
            "longest", lambda max_norm: max_norm * F.col("reach") >= score_threshold
        )
    )
    remaining_users = materialize(
        users.join(kth_scores, "user_id", "left")
        .fillna({"floor": float("-inf")})
        .withColumns(
            {"reach": norm("factors") * _NORM_SAFETY_FACTOR, "longest": max_norms}
        )
        .select(
            *users.columns, "floor", with_optimizer_barrier(last_block).alias("block")
        )
        .filter(F.col("block") > 0)
    )
    return remaining_users.withColumn(
        "block", F.explode(F.sequence(F.lit(1), F.col("block").cast("bigint")))
    )


def _batch_blocks(candidate_blocks: DataFrame) -> list[list[int]]:
    """Group candidate blocks into batches of about one tile per task. A block with more tiles gets its own batch."""
    batches, remaining_capacity = [], 0
    for block_id, user_count in sorted(
        candidate_blocks.groupBy("block").count().collect()
    ):
        tile_count = ceil(user_count / USERS_PER_TILE)
        if tile_count > remaining_capacity:
            batches.append([])
            remaining_capacity = get_scoring_task_count(candidate_blocks.sparkSession)
        batches[-1].append(block_id)
        remaining_capacity -= tile_count
    return batches
