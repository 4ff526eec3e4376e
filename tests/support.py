"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from shelfrank.operators.cleaning import clean_events
from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.tables import create_local_dataframe, table_path

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def from_epoch_ms(epoch_ms):
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def make_input_table(spark, table_name, values):
    return create_local_dataframe(spark, values, SCHEMAS[table_name])


def make_events(spark, values):
    """Build a cleaned events DataFrame from (epoch ms, user ID, event name, item ID) tuples."""
    return clean_events(
        make_input_table(spark, "visitor_events", [(*row, None) for row in values])
    )


def append_input_file(df, data_dir, table_name):
    """Append ``df`` to the input table ``table_name`` as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(table_path(str(data_dir), table_name))


def rows(df, *columns):
    """Collect ``df`` as sorted tuples, converting arrays and structs to tuples and timestamps to UTC."""
    selected_df = df.select(*columns) if columns else df
    values = [column.to_pylist() for column in selected_df.toArrow().columns]
    return sorted((_normalize_value(row) for row in zip(*values)), key=_sort_key)


def reference_ndcg(pdf, score_col):
    def compute_ndcg(relevance):
        discounts = 1 / np.log2(np.arange(len(relevance)) + 2)
        return relevance.to_numpy() @ discounts / (np.sort(relevance)[::-1] @ discounts)

    relevance_by_user = (
        pdf.sort_values([score_col, "example_id"], ascending=[False, True])
        .groupby("user_id")
        .actual_score
    )
    return np.mean(
        [
            compute_ndcg(relevance)
            for _, relevance in relevance_by_user
            if relevance.max() > 0
        ]
    )


def read_json_lines(output_dir):
    """Recursively read JSON Lines records from the Spark part files under ``output_dir``, in path order."""
    return [
        json.loads(line)
        for path in sorted(output_dir.rglob("part-*"))
        for line in path.read_text().splitlines()
    ]


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(str(data_dir), table_name))
            if path.exists():
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{parquet_glob}')"
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return column_names, sorted(
            (_normalize_value(row) for row in result.fetchall()), key=_sort_key
        )


def assert_matches_sql(df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(rows(df), expected_rows)


def assert_same_rows(actual, expected):
    expected = sorted((_normalize_value(row) for row in expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(element) for element in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(_sort_key(element) for element in value)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.13g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted):
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
