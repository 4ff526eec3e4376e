"""Tests that cone pruning within a block scores fewer pairs without changing the search results."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.retrieval import neighbours
from shelfrank.retrieval.exact import top_items
from shelfrank.retrieval.insights import similar_items
from shelfrank.retrieval.kernels import Block, BlockSearch, to_match_table
from shelfrank.sources.tables import create_local_dataframe
from tests.support import rows

RNG = np.random.default_rng(0)
RANDOM_VECTORS = RNG.normal(size=(3000, 20))
CLUSTERED_VECTORS = RANDOM_VECTORS[np.arange(3000) % 30] + RNG.normal(
    0, 0.2, RANDOM_VECTORS.shape
)
ITEM_MATRICES = {
    "scattered": RANDOM_VECTORS,
    "grouped": CLUSTERED_VECTORS,
    "copies": np.vstack(
        [CLUSTERED_VECTORS[:500], np.tile(CLUSTERED_VECTORS[0], (1500, 1))]
    ),
    "near copies": np.vstack(
        [CLUSTERED_VECTORS[:500], CLUSTERED_VECTORS[0] + 1e-6 * RANDOM_VECTORS[:1200]]
    ),
    "ties and zeros": RNG.integers(-1, 2, (900, 3)).astype(float),
    "any lengths": CLUSTERED_VECTORS * RNG.lognormal(size=(3000, 1)),
    "few and opposed": np.vstack([CLUSTERED_VECTORS[:3], -CLUSTERED_VECTORS[:3]]),
}


def build_search_inputs(matrix):
    items = pa.table({"item_id": -np.arange(len(matrix)), "factors": matrix.tolist()})
    users = items.rename_columns(["user_id", "factors"]).append_column(
        "wanted", [np.full(len(matrix), 10, np.int32)]
    )
    return items, users.to_batches()[0]


def test_similar_items_prunes_most_pairs_in_single_block(spark, monkeypatch):
    captured_blocks = []
    score_counts = []
    original_cone_scores = BlockSearch._cone_scores

    def spy_top_items(queries_df, blocks, *args, **kwargs):
        captured_blocks.append(Block(*blocks.shared_head.value))
        return top_items(queries_df, blocks, *args, **kwargs)

    def spy_cone_scores(search, k):
        for score_batch in original_cone_scores(search, k):
            score_counts.append(score_batch[2].size)
            yield score_batch

    monkeypatch.setattr(neighbours, "top_items", spy_top_items)
    similar_items(
        create_local_dataframe(
            spark,
            enumerate(CLUSTERED_VECTORS.tolist()),
            "item_id bigint, factors array<float>",
        )
    )
    monkeypatch.setattr(BlockSearch, "_cone_scores", spy_cone_scores)
    assert len(
        to_match_table(
            BlockSearch(
                build_search_inputs(CLUSTERED_VECTORS)[1], captured_blocks[0], 9
            ).everywhere()
        )
    ) == 10 * len(CLUSTERED_VECTORS)
    assert 0 < sum(score_counts) < len(CLUSTERED_VECTORS) ** 2 / 4


@pytest.mark.parametrize("count", [0, 1, 4, 200])
def test_similar_items_matches_unpruned_search_with_duplicate_ids_and_invalid_vectors(
    spark, count
):
    valid_rows = list(enumerate(CLUSTERED_VECTORS[:count].tolist()))
    invalid_rows = [(-1, None), (-2, []), (-3, [0.0] * 20), (-4, [None] * 20)]
    items_df = create_local_dataframe(
        spark,
        valid_rows + valid_rows[1:30] + invalid_rows,
        "item_id bigint, factors array<float>",
    )
    unpruned_df = similar_items(
        items_df,
        search=lambda queries_df, unit_vectors, k: top_items(
            queries_df, unit_vectors, k, decimals=9
        ),
    )
    assert rows(similar_items(items_df)) == rows(unpruned_df)
