"""Shuffle-based search that cogroups users with item blocks, for catalogues that are not broadcast."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.ordering import top_n
from shelfrank.retrieval.kernels import MATCH_SCHEMA, Block, BlockSearch, to_match_table

# Maximum size of one block's vectors as float64. This bounds both a broadcast and the item side of a tile.
BLOCK_BYTES = 64 << 20

USERS_PER_TILE = 65_536
_USER_BATCH_SIZE = 4096


def get_item_count_and_block_size(
    items: DataFrame, block_bytes: int
) -> tuple[int, int]:
    """Return the total number of items and the number that fit in one block."""
    item_count, dimensions = items.agg(F.count("*"), F.max(F.size("factors"))).first()
    return item_count, max(1, block_bytes // (8 * (dimensions or 1)))


def get_scoring_task_count(spark: SparkSession) -> int:
    """Return the number of scoring tasks. Scoring is CPU-heavy for its input size, so Spark would choose too few."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), 4 * cores
    )


def search_tiles(
    visits: DataFrame,
    members: DataFrame,
    block_count: int,
    method: Callable[[BlockSearch], Iterator[pa.RecordBatch]],
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's matches within every ``block`` that ``visits`` routes them to.

    To handle skew, each block's users are sharded according to their count and the block is replicated to every
    shard. A tile (one shard and one block) has a bounded size even if all users are routed to the same block.
    """
    task_count = get_scoring_task_count(visits.sparkSession)
    shard_count = F.greatest(
        F.ceil(F.count("*") / USERS_PER_TILE),
        F.lit(max(1, 2 * task_count // block_count)),
    )
    # Small enough to broadcast: one row per block, or per 64 MB of vectors.
    shards = F.broadcast(visits.groupBy("block").agg(shard_count.alias("shards")))
    tile_keys = ["block", "shard"]
    users = visits.join(shards, "block").withColumn(
        "shard", F.pmod(F.xxhash64("user_id"), "shards")
    )
    items = members.join(shards, "block").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )

    def search(tile_users: pa.Table, block_items: pa.Table) -> pa.Table:
        if not tile_users.num_rows or not block_items.num_rows:
            return to_match_table(iter(()))
        block = Block.of(block_items)
        batches = tile_users.to_batches(_USER_BATCH_SIZE)
        return to_match_table(
            matches
            for batch in filter(len, batches)
            for matches in method(BlockSearch(batch, block, decimals))
        )

    users, items = (
        df.drop("shards").repartition(task_count, *tile_keys).groupBy(*tile_keys)
        for df in (users, items)
    )
    return users.cogroup(items).applyInArrow(search, MATCH_SCHEMA)


def merge_matches(
    matches: DataFrame, max_k: int, decimals: int | None = None
) -> DataFrame:
    """Merge each user's per-block matches into one ranking of up to ``wanted`` items.

    The literal limit ``max_k`` lets every task drop excess rows before the shuffle.
    """
    score = F.round("score", decimals) if decimals else F.col("score")
    return top_n(matches, ["user_id"], [score.desc(), "item_id"], max_k).filter(
        "item_rank <= wanted"
    )
