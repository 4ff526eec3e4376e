"""Shared DuckDB SQL expressions and CTEs."""

DAY_MS = 86_400_000


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS BIGINT) END"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim({text}) AS DOUBLE)) THEN try_cast(trim({text}) AS DOUBLE) END"""


def parse_epoch_micros_sql(text: str) -> str:
    """Return SQL that parses the ISO 8601 timestamp ``text`` to epoch microseconds, or null if invalid."""
    hour_minute = "([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{hour_minute}:[0-5][0-9]([.][0-9]{{1,6}})?(Z|[+-]{hour_minute})?)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') THEN
        epoch_us(try_cast(regexp_replace({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP))
        - CASE WHEN regexp_matches({text}, '[+-][0-9]{{2}}:[0-9]{{2}}$')
            THEN (try_cast({text}[-5:-4] AS BIGINT) * 60 + try_cast({text}[-2:] AS BIGINT)) * 60000000
                * CASE WHEN {text}[-6] = '-' THEN -1 ELSE 1 END
            ELSE 0 END END"""


def mean(value: str) -> str:
    """Return SQL for the mean, avoiding floating-point summation error when all values are equal."""
    return (
        f"CASE WHEN min({value}) = max({value}) THEN min({value}) ELSE avg({value}) END"
    )


def stddev_sql(value: str) -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 when all values are equal."""
    return f"CASE WHEN count({value}) > 1 AND min({value}) = max({value}) THEN 0 ELSE stddev_samp({value}) END"


PURCHASE_COUNT = "count(*) FILTER (event = 'transaction')"

EVENTS_CTE = """clean AS (
    SELECT timestamp_ms AS ms, make_timestamp((timestamp_ms * 1000)::BIGINT) AS ts, visitorid AS user_id,
        itemid AS item_id, event, transactionid,
        CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END AS event_type,
        max(timestamp_ms) OVER () - timestamp_ms AS age_ms
    FROM visitor_events
    WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND timestamp_ms IS NOT NULL
)"""

INTERACTION_STRENGTH = (
    f"sum(coalesce(event_type, 0) * pow(2::DOUBLE, -(age_ms / {DAY_MS}::DOUBLE) / 30))"
)

INTERACTIONS_CTE = f"""interactions AS (
    SELECT user_id, item_id, {INTERACTION_STRENGTH} AS interaction_value, max(ts) AS last_event_at, count(*) AS event_count
    FROM clean GROUP BY user_id, item_id
)"""

CATALOGUE_CTE = f"""current_values AS (
    SELECT itemid AS item_id, property, property_value, timestamp_ms
    FROM item_properties
    WHERE itemid IS NOT NULL AND property IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY itemid, property
        ORDER BY property_value IS NULL, timestamp_ms DESC NULLS LAST, property_value DESC) = 1
), catalogue AS (
    SELECT item_id,
        max({number("property_value")}) FILTER (property = 'price') AS price,
        max({number("property_value")}) FILTER (property = 'available') AS available,
        max({parse_integer_sql("property_value")}) FILTER (property = 'categoryid') AS category_id,
        max(property_value) FILTER (property = 'categoryid') AS category_text
    FROM current_values GROUP BY item_id
)"""

CATEGORY_PATHS_CTE = """category_paths AS (
    SELECT DISTINCT categoryid AS category_id, parentid AS parent_id,
        coalesce(parentid::VARCHAR, 'root') || '/' || categoryid::VARCHAR AS category_path
    FROM category_tree WHERE categoryid IS NOT NULL
)"""

_HAS_VALID_FACTORS = (
    "len(factors) = 20 AND len(list_filter(factors, lambda x: isfinite(x))) = 20"
)

VECTORS_CTE = f"""user_vectors AS (
    SELECT user_id, factors::DOUBLE[] AS u FROM user_factors WHERE {_HAS_VALID_FACTORS}
), item_vectors AS (
    SELECT item_id, factors::DOUBLE[] AS v FROM item_factors WHERE {_HAS_VALID_FACTORS}
)"""


def rank_items_sql(condition: str = "true") -> str:
    """Return SQL that ranks each user's items by dot product, using a cross join filtered by ``condition``."""
    return f"""SELECT user_id, item_id, list_dot_product(u, v) AS als_score,
        row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(u, v) DESC, item_id)::INTEGER
            AS als_rank
    FROM user_vectors, item_vectors WHERE {condition}"""


IS_UNSEEN = """NOT EXISTS (
    SELECT 1 FROM clean WHERE clean.user_id = user_vectors.user_id AND clean.item_id = item_vectors.item_id)"""

_TREE_FEATURES = (
    "als_score",
    "user_events",
    "user_purchases",
    "item_events",
    "item_purchases",
    "price",
)


def tree_scores_sql(table: str) -> str:
    """Return SQL that adds the deployed ranker's ``score`` to ``table``, which needs distinct rows and all six features."""
    feature_value = (
        "CASE s.feature "
        + " ".join(f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in _TREE_FEATURES)
        + " END"
    )
    return f"""SELECT r.*, sum(leaves[1 + coalesce(list_sum(list_transform(splits,
        lambda s, i: CASE WHEN NOT isnan({feature_value}) AND {feature_value} > s.border THEN 1 << (i - 1) ELSE 0 END
    )), 0)::BIGINT]) AS score
    FROM {table} r, ranker_trees GROUP BY ALL"""
