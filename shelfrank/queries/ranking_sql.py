"""DuckDB SQL equivalents of the deterministic ranking queries."""

from shelfrank.queries.shared_sql import tree_scores_sql

_SPLIT_CUTOFF = (
    "(SELECT quantile_cont(epoch_us(example_at), 0.8) FROM ranking_examples)"
)

TIME_QUANTILE_SPLIT = f"""
SELECT example_id, user_id, example_at,
    CASE WHEN epoch_us(example_at) <= {_SPLIT_CUTOFF} THEN 'train' ELSE 'validation' END AS split
FROM ranking_examples
"""

POSITIONAL_SPLIT = """
SELECT example_id, row_number() OVER (ORDER BY example_id) AS row_position,
    CASE WHEN row_position <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'validation' END AS split
FROM ranking_examples
"""

TIME_SERIES_FOLDS = """
WITH placed AS (
    SELECT example_id, row_number() OVER (ORDER BY example_at, example_id) AS row_position,
        count(*) OVER () AS n
    FROM ranking_examples
)
SELECT example_id, row_position,
    CASE WHEN n < 6 THEN 0 ELSE greatest(0, 5 - (n - row_position) // (n // 6)) END::INTEGER AS validation_fold
FROM placed
"""

_SCORED_CTE = f"scored AS ({tree_scores_sql('ranking_examples')})"

RANKER_SCORE = f"""
WITH {_SCORED_CTE}
SELECT example_id, user_id, item_id, score,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, example_id)::INTEGER AS item_rank
FROM scored
"""

_CALIBRATION_CTE = f"""{_SCORED_CTE}, residuals AS (
    SELECT abs(actual_score - score) AS residual FROM scored WHERE epoch_us(example_at) > {_SPLIT_CUTOFF}
), calibrated AS (
    SELECT residual AS q FROM residuals
    QUALIFY row_number() OVER (ORDER BY residual) = (9 * (count(*) OVER () + 1) + 9) // 10
)"""

CONFORMAL_CALIBRATE = f"""
WITH {_CALIBRATION_CTE}
SELECT count(*) AS calibration_rows, max(q) AS half_width, avg((residual <= q)::INTEGER) AS coverage,
    2 * max(q) AS avg_interval_width, 0.9::DOUBLE AS target_coverage
FROM residuals LEFT JOIN calibrated ON true
"""

PREDICT_INTERVALS = f"""
WITH {_CALIBRATION_CTE}
SELECT example_id, score, score - q AS confidence_lower, score + q AS confidence_upper,
    actual_score BETWEEN score - q AND score + q AS covered
FROM scored LEFT JOIN calibrated ON true
"""
