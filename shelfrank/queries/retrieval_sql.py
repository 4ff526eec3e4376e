"""DuckDB SQL equivalents of the retrieval queries. They use brute-force scoring, so only suit small tables."""

from shelfrank.queries.shared_sql import (
    EVENTS_CTE,
    INTERACTIONS_CTE,
    IS_UNSEEN,
    VECTORS_CTE,
    rank_items_sql,
)

INDEX_INTERACTIONS = f"""
WITH {EVENTS_CTE}, {INTERACTIONS_CTE}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY item_id) - 1 AS item_index, interaction_value
FROM interactions
"""

TOP_K_CANDIDATES = f"""
WITH {VECTORS_CTE}
SELECT user_id, als_rank AS item_rank, item_id, als_score FROM ({rank_items_sql()}) WHERE als_rank <= 100
"""

UNSEEN_TOP_ITEMS = f"""
WITH {VECTORS_CTE}, {EVENTS_CTE}
SELECT user_id, als_rank AS item_rank, item_id, als_score FROM ({rank_items_sql(IS_UNSEEN)}) WHERE als_rank <= 10
"""

SIMILAR_ITEMS = f"""
WITH {VECTORS_CTE}, directed AS (
    SELECT item_id, v, sqrt(list_dot_product(v, v)) AS norm FROM item_vectors WHERE norm > 0
), cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM directed a, directed b
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INTEGER
        AS item_rank,
    similar_item_id, similarity
FROM cosines QUALIFY item_rank <= 10
"""

FACTOR_PROFILE = f"""
WITH {VECTORS_CTE}
SELECT user_id, als_rank AS item_rank, unnest(range(20))::INTEGER AS factor_index, item_id,
    unnest(u) AS user_factor, unnest(v) AS item_factor
FROM ({rank_items_sql()}) JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)
WHERE als_rank <= 10
"""
