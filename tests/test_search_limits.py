"""Tests for the peak disk and worker memory usage of exact search."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfrank.retrieval import exact
from shelfrank.retrieval.kernels import Block, BlockSearch, to_match_table
from shelfrank.retrieval.tiles import get_scoring_task_count
from shelfrank.sources.tables import create_local_dataframe
from tests.support import rows


def generate_equal_norm_vectors(count, seed):
    """Generate unit vectors, so that norm-based pruning cannot eliminate any of them."""
    matrix = np.random.default_rng(seed).normal(size=(count, 20))
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def create_factors_df(spark, entity, matrix):
    return create_local_dataframe(
        spark, enumerate(matrix.tolist()), f"{entity}_id bigint, factors array<float>"
    )


def test_exact_search_probes_blocks_in_batches(spark, monkeypatch):
    user_factors = generate_equal_norm_vectors(64, 0)
    item_factors = generate_equal_norm_vectors(250, 1)
    probe_counts = []
    original_search_tiles = exact.search_tiles

    def spy_search_tiles(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search_tiles(probes_df, *args)

    monkeypatch.setattr(exact, "search_tiles", spy_search_tiles)
    monkeypatch.setattr(
        exact,
        "USERS_PER_TILE",
        len(user_factors) / (get_scoring_task_count(spark) // 2),
        raising=False,
    )
    rankings = np.argsort(-user_factors.astype(float) @ item_factors.T, axis=1).tolist()
    seen_df = create_local_dataframe(
        spark,
        [(user_id, ranking[0]) for user_id, ranking in enumerate(rankings)],
        "user_id bigint, item_id bigint",
    )
    factor_dfs = create_factors_df(spark, "user", user_factors), create_factors_df(
        spark, "item", item_factors
    )
    result_df = exact.top_items(*factor_dfs, 3, seen_df, block_bytes=8 * 20 * 50)
    expected = [
        (user_id, rank, ranking[rank])
        for user_id, ranking in enumerate(rankings)
        for rank in (1, 2, 3)
    ]
    assert rows(result_df, "user_id", "item_rank", "item_id") == expected
    assert probe_counts == [2 * len(user_factors)] * 2


def test_block_scoring_has_bounded_peak_memory():
    block = Block.of(
        pa.table(
            {
                "item_id": range(30_000),
                "factors": list(generate_equal_norm_vectors(30_000, 0)),
            }
        )
    )
    queries = {
        "user_id": range(1000),
        "factors": list(generate_equal_norm_vectors(1000, 1)),
        "wanted": np.full(1000, 10, np.int32),
    }
    search = BlockSearch(pa.record_batch(queries), block, None)
    tracemalloc.start()
    try:
        assert len(to_match_table(search.everywhere())) == 10_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 << 20
