"""Tests for retrieval against brute-force scoring, and for the factor model against synthetic user preferences."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfrank.models.factors import FactorModel
from shelfrank.queries import retrieval_sql
from shelfrank.retrieval import neighbours
from shelfrank.retrieval.exact import top_items
from shelfrank.retrieval.insights import similar_items
from shelfrank.retrieval.kernels import Block, BlockSearch, to_match_table
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan, rows

DIMENSIONS = 8
SINGLE_BLOCK_BYTES = 1 << 20
SMALL_BLOCK_BYTES = 8 * DIMENSIONS * 170


def vectors(count, seed):
    """Generate IDs and vectors with widely varying norms. Some vectors are zero and about a third are identical."""
    rng = np.random.default_rng(seed)
    matrix = (
        np.rint(
            rng.normal(size=(count, DIMENSIONS)) * rng.lognormal(size=(count, 1)) * 64
        )
        / 64
    )
    matrix[rng.random(count) < 1 / 3] = 2.0
    matrix[::41] = 0.0
    return rng.permutation(count) * 2**33 - 2**40, matrix


def create_factors_df(spark, entity, ids, matrix):
    return create_local_dataframe(
        spark,
        zip(ids.tolist(), matrix.tolist()),
        f"{entity}_id bigint, factors array<float>",
    )


@pytest.mark.parametrize("block_bytes", [SINGLE_BLOCK_BYTES, SMALL_BLOCK_BYTES])
def test_exact_search_matches_brute_force(spark, block_bytes):
    (user_ids, user_factors), (item_ids, item_factors) = vectors(90, 1), vectors(
        1500, 2
    )
    k_per_user = np.resize([1, 10, 10, 200, 5000, 0, 10], len(user_factors))
    rng = np.random.default_rng(3)
    seen_mask = rng.random((len(user_factors), len(item_factors))) < np.resize(
        [0, 0.02, 0.5, 0.999, 1], (len(user_factors), 1)
    )

    expected = []
    for user_id, scores, k, is_seen in zip(
        user_ids, user_factors @ item_factors.T, k_per_user, seen_mask
    ):
        top_indices = [
            item_idx
            for item_idx in np.lexsort((item_ids, -scores))
            if not is_seen[item_idx]
        ][:k]
        expected += [
            (user_id, rank, item_ids[item_idx], scores[item_idx])
            for rank, item_idx in enumerate(top_indices, start=1)
        ]

    limits_df = create_local_dataframe(
        spark, zip(user_ids.tolist(), k_per_user.tolist()), "user_id bigint, k int"
    )
    seen_pairs = [
        (int(user_ids[user_idx]), int(item_ids[item_idx]))
        for user_idx, item_idx in zip(*np.nonzero(seen_mask))
    ]
    history_df = create_local_dataframe(
        spark,
        [*seen_pairs, *seen_pairs[:50], (int(user_ids[0]), 7)],
        "user_id bigint, item_id bigint",
    )
    queries_df = create_factors_df(spark, "user", user_ids, user_factors).join(
        limits_df, "user_id"
    )
    result_df = top_items(
        queries_df,
        create_factors_df(spark, "item", item_ids, item_factors),
        F.col("k"),
        history_df,
        block_bytes=block_bytes,
    )
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_ranking_is_exact_for_score_differences_below_float32_precision(scale):
    rng = np.random.default_rng(0)
    item_factors = scale * (
        rng.normal(size=DIMENSIONS) + 1e-8 * rng.normal(size=(5000, DIMENSIONS))
    )
    user_factors = scale * rng.normal(size=(20, DIMENSIONS))
    block = Block.of(pa.table({"item_id": range(5000), "factors": list(item_factors)}))
    queries = pa.record_batch(
        {
            "user_id": range(20),
            "factors": list(user_factors),
            "wanted": np.full(20, 7, np.int32),
        }
    )
    matches = (
        to_match_table(BlockSearch(queries, block, None).everywhere())
        .to_pandas()
        .sort_values(["user_id", "item_rank"])
    )
    assert (
        matches.item_id.tolist()
        == np.argsort(-user_factors @ item_factors.T, axis=1)[:, :7].ravel().tolist()
    )


def test_similar_items_matches_sql_with_multiple_blocks(spark, data_dir):
    items_df = FactorModel.load(spark, data_dir).items
    result_df = similar_items(
        items_df, search=partial(neighbours.nearest_by_cosine, block_bytes=8 * 20 * 50)
    )
    assert_matches_sql(result_df, retrieval_sql.SIMILAR_ITEMS, data_dir)


def test_similar_items_prunes_blocks_by_angular_distance(spark, monkeypatch):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_search_tiles = neighbours.search_tiles
    matrix = rng.normal(size=(20, DIMENSIONS))[np.arange(3000) % 20] + rng.normal(
        0, 0.1, (3000, DIMENSIONS)
    )
    matrix[::3] = matrix[0]
    items_df = create_factors_df(spark, "item", np.arange(3000), matrix)

    def spy_search_tiles(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search_tiles(probes_df, *args)

    monkeypatch.setattr(neighbours, "search_tiles", spy_search_tiles)
    result_df = similar_items(
        items_df,
        search=partial(neighbours.nearest_by_cosine, block_bytes=8 * DIMENSIONS * 100),
    )
    assert_same_rows(rows(result_df), rows(similar_items(items_df)))
    # Without pruning, each item would probe 20 additional blocks.
    assert probe_counts[0] == 3000 and probe_counts[1] < 3 * 3000
    assert "WindowGroupLimit" in get_executed_plan(result_df)


def compute_recall_at_k(approx_rows, exact_rows, k):
    """Return the fraction of approximate results that score at least the exact k-th best score. Both lists must be complete."""
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert len({(user_id, item_id) for user_id, _, item_id, _ in approx_rows}) == len(
        approx_rows
    )
    assert all(
        a[3] >= b[3] for a, b in zip(approx_rows, approx_rows[1:]) if a[0] == b[0]
    )
    kth_scores = {user_id: score for user_id, rank, _, score in exact_rows if rank == k}
    return np.mean(
        [score >= kth_scores[user_id] - 1e-9 for user_id, _, _, score in approx_rows]
    )


def test_large_block_build_and_search_have_bounded_peak_memory():
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        rng.normal(size=(count, 20)).astype(np.float32) for count in (60, 200_000)
    )
    top_indices = np.argsort(
        -user_factors.astype(float) @ item_factors.T.astype(float), axis=1
    )[:, :8]
    item_table = pa.table(
        {
            "item_id": range(len(item_factors)),
            "factors": pa.FixedSizeListArray.from_arrays(item_factors.ravel(), 20),
        }
    )
    queries = {
        "user_id": range(60),
        "factors": list(user_factors),
        "wanted": np.full(60, 5, np.int32),
    }
    queries = pa.record_batch({**queries, "seen": top_indices[:, :3].tolist()})

    tracemalloc.start()
    try:
        matches = to_match_table(
            BlockSearch(queries, Block.of(item_table), None).everywhere()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        matches.to_pandas().sort_values(["user_id", "item_rank"]).item_id.tolist()
        == top_indices[:, 3:].ravel().tolist()
    )
    assert peak_bytes < 3 * item_factors.nbytes
