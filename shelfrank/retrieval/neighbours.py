"""Exact nearest-neighbour search over unit vectors, where all norms are equal and only angular pruning applies.

Blocks are ranges of neighbouring cells. Each query first searches its own block to get a cosine threshold. It is
then routed only to blocks with a cell whose bounding cone (centroid and angular radius) can reach that threshold.
The same test selects the cells to search within a block, including when the catalogue fits in a single block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.retrieval.cells import (
    Cells,
    as_lists,
    fit_cells,
    in_blocks,
    in_slices,
    with_cell,
)
from shelfrank.retrieval.exact import ItemBlocks, top_items
from shelfrank.retrieval.kernels import BlockSearch, to_double_matrix
from shelfrank.retrieval.tiles import (
    BLOCK_BYTES,
    get_item_count_and_block_size,
    merge_matches,
    search_tiles,
)
from shelfrank.sources.workspace import materialize

# Compare cosines to nine decimals, so that parallel vectors tie regardless of their original norms.
_DECIMALS = 9

# Widens each cone by far more than the error in an angle or rounded cosine, so that pruning never drops a tie.
_TOLERANCE = 1e-6


def nearest_by_cosine(
    asking: DataFrame, items: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``k`` nearest ``items`` for each query in ``asking``. Like ``top_items``, but for unit vectors."""
    item_count, block_size = get_item_count_and_block_size(items, block_bytes)
    if item_count <= block_size:
        block = ItemBlocks.of(
            items, block_bytes, (item_count, block_size), by_direction=True
        )
        return top_items(asking, block, k, decimals=_DECIMALS)

    cells, members = fit_cells(items, item_count, k)
    blocks = in_blocks(members, cells, block_size)
    block_count = cells.block_count(block_size)
    queries = in_blocks(
        with_cell(asking, cells.centres), cells, block_size, "user_id"
    ).drop("cell")
    queries = materialize(queries.withColumn("wanted", F.lit(k)))
    initial_matches = materialize(
        search_tiles(queries, blocks, block_count, BlockSearch.everywhere, _DECIMALS)
    )

    thresholds = initial_matches.filter(F.col("item_rank") == k).select(
        "user_id", F.col("score").alias("floor")
    )
    with_thresholds = queries.join(thresholds, "user_id", "left").fillna(
        {"floor": float("-inf")}
    )
    probes = materialize(
        _route_to_additional_blocks(
            with_thresholds, cells, _compute_angular_radii(members, cells), block_size
        )
    )
    additional_matches = search_tiles(
        probes, blocks, block_count, BlockSearch.everywhere, _DECIMALS
    )
    merged = merge_matches(initial_matches.union(additional_matches), k, _DECIMALS)
    return merged.select(
        "user_id", "item_rank", "item_id", F.col("score").alias("als_score")
    )


def _normalize_centroids(cells: Cells) -> np.ndarray:
    """Scale each centroid to unit norm. A zero centroid stays zero and counts as orthogonal to everything."""
    norms = np.linalg.norm(cells.centres, axis=1, keepdims=True)
    return cells.centres / np.where(norms > 0, norms, 1)


def _compute_angular_radii(members: DataFrame, cells: Cells) -> np.ndarray:
    """Return the maximum angle between each cell's axis and any of its members."""
    axes = _normalize_centroids(cells)

    @F.arrow_udf("double")
    def cosine(factors: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array((to_double_matrix(factors) * axes[cell.to_numpy()]).sum(axis=1))

    min_cosines = (
        members.groupBy("cell").agg(F.min(cosine("factors", "cell"))).toArrow()
    )
    radii = np.zeros(len(axes))
    radii[min_cosines[0].to_numpy()] = np.arccos(min_cosines[1].to_numpy().clip(-1, 1))
    return radii


def _route_to_additional_blocks(
    queries: DataFrame, cells: Cells, radii: np.ndarray, block_size: int
) -> DataFrame:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = _normalize_centroids(cells)
        overlaps = cells.overlaps(block_size)
        for batch in in_slices(batches):
            angles = np.arccos(
                (to_double_matrix(batch["factors"]) @ axes.T).clip(-1, 1)
            )
            reachable = (
                np.cos(np.maximum(angles - radii, 0)) + _TOLERANCE
                >= batch["floor"].to_numpy()[:, None]
            )
            yield batch.append_column(
                "blocks",
                as_lists(reachable.astype(np.float32) @ overlaps > 0, pa.int64()),
            )

    routed = queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, blocks array<bigint>"
    )
    return routed.withColumn(
        "block", F.explode(F.array_remove("blocks", F.col("block")))
    ).drop("blocks")
