"""DuckDB SQL equivalents of the raw zone queries."""

from shelfrank.queries.shared_sql import (
    CATEGORY_PATHS_CTE,
    EVENTS_CTE,
    parse_integer_sql,
    number,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _field_by_name(name: str) -> str:
    return f"nullif(fields[list_position(header_columns, '{name}')], '')"


_INTEGER_FIELDS_VALID = " AND ".join(
    f"({_field_by_name(name)} IS NULL OR {parse_integer_sql(_field_by_name(name))} IS NOT NULL)"
    for name in ("timestamp", "visitorid", "itemid", "categoryid")
)

_CSV_RECORDS_CTE = f"""split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        string_split(file_name, '/')[-1] AS base_name,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM csv_lines WHERE ends_with(file_name, '.csv')
), headers AS (
    SELECT file_name, fields AS header_columns FROM split_lines WHERE is_header
), records AS (
    SELECT *, line_text <> '' AND coalesce(len(fields) = len(header_columns), false)
        AND {_INTEGER_FIELDS_VALID} AS accepted
    FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header
)"""

LAND_RAW_FILES = f"""
WITH {_CSV_RECORDS_CTE}
SELECT h.file_name, h.header_columns,
    count(*) FILTER (accepted) AS accepted_rows,
    count(*) FILTER (NOT accepted AND line_text <> '') AS rejected_rows,
    count(*) FILTER (line_text = '') AS skipped_rows
FROM headers h LEFT JOIN records r ON r.file_name = h.file_name
GROUP BY h.file_name, h.header_columns
"""

READ_EVENT_FILES = f"""
WITH {_CSV_RECORDS_CTE}
SELECT file_name, line_no, {parse_integer_sql(_field_by_name("timestamp"))} AS timestamp_ms,
    {parse_integer_sql(_field_by_name("visitorid"))} AS visitorid, {_field_by_name("event")} AS event,
    {parse_integer_sql(_field_by_name("itemid"))} AS itemid
FROM records WHERE accepted AND base_name = 'events.csv'
"""

UNION_PROPERTY_FILES = f"""
WITH {_CSV_RECORDS_CTE}
SELECT file_name, line_no, {parse_integer_sql(_field_by_name("timestamp"))} AS timestamp_ms,
    {parse_integer_sql(_field_by_name("itemid"))} AS itemid, {_field_by_name("property")} AS property,
    {_field_by_name("value")} AS property_value
FROM records WHERE accepted AND starts_with(base_name, 'item_properties')
"""

READ_CATEGORY_FILES = f"""
WITH {_CSV_RECORDS_CTE}
SELECT file_name, line_no, {parse_integer_sql(_field_by_name("categoryid"))} AS categoryid,
    {parse_integer_sql(_field_by_name("parentid"))} AS parentid
FROM records WHERE accepted AND base_name = 'category_tree.csv'
"""

HEAD_SAMPLE = f"""
WITH {_CSV_RECORDS_CTE}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS sample_row,
    line_no, line_text
FROM records WHERE line_text <> '' QUALIFY sample_row <= 1000
"""

_CHECKS = {
    "visitor_events": {
        "missing_time": "timestamp_ms IS NULL",
        "missing_visitor": "visitorid IS NULL",
        "missing_item": "itemid IS NULL",
        "unknown_event": "event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction')",
    },
    "item_properties": {
        "missing_key": "itemid IS NULL OR property IS NULL",
        "missing_value": "property_value IS NULL",
        "bad_price": f"property = 'price' AND property_value IS NOT NULL AND {number('property_value')} IS NULL",
    },
    "category_tree": {
        "missing_category": "categoryid IS NULL",
        "unknown_parent": "parentid NOT IN (SELECT categoryid FROM category_tree WHERE categoryid IS NOT NULL)",
    },
}

RAW_INPUT_VALIDATION = "\nUNION ALL\n".join(
    [
        f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS failed_rows,
            (SELECT count(*) FROM {table}) AS total_rows FROM {table} WHERE {failure_condition}"""
        for table, checks in _CHECKS.items()
        for check_name, failure_condition in checks.items()
    ]
    + [
        f"""SELECT '{table}', 'repeated_row',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), count(*) FROM {table}"""
        for table in _CHECKS
    ]
)

CLEAN_EVENTS = f"WITH {EVENTS_CTE} SELECT ts, user_id, item_id, event, event_type, transactionid FROM clean"

CLEAN_CATEGORY_TREE = f"WITH {CATEGORY_PATHS_CTE} SELECT * FROM category_paths"
