"""Small edge-case input tables with many nulls, ties, duplicates, boundary IDs and malformed strings.

All values, including the corrupt CSV and JSON, are synthetic test data.
"""

import json
from datetime import timedelta
from math import inf, nan
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.tables import table_path
from tests.support import DAY_MS, MINUTE_MS, from_epoch_ms

NOW_MS = 1_748_563_200_000
USER_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(2**33, 2**33 + 26)]
ITEM_IDS = [-(2**63), -7, 0, 2**63 - 1, *range(100, 136)]
EVENT_NAMES = (
    ["view"] * 6
    + ["addtocart"] * 3
    + ["transaction"] * 2
    + ["View", "view ", "é", "a->b", "", None]
)
VALID_NUMBER_STRINGS = [
    "10",
    "10.01",
    "50",
    " 100 ",
    "5e2",
    "501",
    "0",
    "-3",
    ".5",
    "7.",
    "0.1",
    "0.1",
    "0.1",
]
INVALID_NUMBER_STRINGS = [
    "NaN",
    "Infinity",
    "1e999",
    "12,50",
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "٣",
    "",
    None,
]
INTEGER_STRINGS = [
    "1",
    "2",
    "+3",
    " 4 ",
    "5",
    "5",
    "-1",
    "007",
    "9223372036854775808",
    "2.0",
    "x",
    "",
    None,
]
DOUBLES = [0.0, -0.0, 0.25, 0.25, 0.5, 0.75, 1.0, 1.5, -0.5, nan, inf, -inf, None]
TIMESTAMP_STRINGS = [
    "2025-05-30",
    "2025-05-30T23:59:59.999999",
    "2025-05-30 01:02:03.5+14:00",
    "2025-05-30T22:00:00-23:59",
    "2024-02-29T00:00:00Z",
    "1969-12-31T23:59:59.25",
    "2025-02-29",
    "2025-05-30T24:00:00",
    "2025-05-30T10:15:60",
    "2025-05-30T10:15",
    "2025-05-30Z",
    "2025-05-30T10:15:00.1234567",
    "2025-05-30T10:15:00+0200",
    "2025-05-30\n",
    " 2025-05-30",
    "",
    None,
]
VALID_JSON = [None, None, "{}", ' {"a": [1, {"b": null}]} ', '{"_": 1}']
INVALID_JSON = ['{"a": 1} x', "{}{}", "{'a': 1}", "[{}]", "", "null"]
CSV_INTEGERS = ["1", "22", " 3 ", '"4"', "", '""']
CSV_TEXTS = ["view", '"a,b"', '"say ""hi"""', "a\\b", "🧦 ", '"open', 'mid"dle', '"a"b']


def write_edge_case_tables(data_dir, seed):
    """Generate all twelve input tables and write them to ``data_dir``."""
    random = Random(seed)
    for table_name in SCHEMAS:
        write_input_table(data_dir, table_name, list(_BUILDERS[table_name](random)))


def write_input_table(data_dir, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_path(str(data_dir), table_name))


def _maybe_null(random, value):
    return None if random.random() < 0.06 else value


def _random_user_id(random):
    return USER_IDS[4] if random.random() < 1 / 3 else random.choice(USER_IDS)


def _random_user_id_string(random):
    user_id = _random_user_id(random)
    return random.choice(
        [str(user_id)] * 8
        + [f" {user_id}", f"0{user_id}", f"+{user_id}", "guest", "", None]
    )


def _random_time_ms(random):
    """Return an epoch-millisecond timestamp on or adjacent to a window or session boundary."""
    days_ago = random.choice([0, 0, 1, 2, 6, 7, 7, 8, 14, 29, 30, 31, 45])
    return (
        NOW_MS
        - days_ago * DAY_MS
        - random.randrange(4) * 30 * MINUTE_MS
        - random.choice([0, 0, 1])
    )


def _with_duplicates(random, rows):
    return rows + random.choices(rows, k=len(rows) // 8)


def _visitor_events(random):
    rows = [
        (NOW_MS, USER_IDS[0], "view", ITEM_IDS[0], None),
        (-1, USER_IDS[1], "view", ITEM_IDS[1], None),
    ]
    for _ in range(700):
        fields = (
            _random_time_ms(random),
            _random_user_id(random),
            random.choice(EVENT_NAMES),
            random.choice(ITEM_IDS[:-4]),
            9,
        )
        rows.append(tuple(_maybe_null(random, field) for field in fields))
    return _with_duplicates(
        random, [row for row in rows if row[1] not in USER_IDS[-3:]]
    )


def _item_properties(random):
    values_by_property = {
        "price": VALID_NUMBER_STRINGS * 2 + INVALID_NUMBER_STRINGS,
        "available": ["1", "0", "1.0", "yes", None],
        "categoryid": INTEGER_STRINGS,
        "Price": VALID_NUMBER_STRINGS,
        "title": ["a", "Z", "é", "￮", "🧦", "", None],
        None: ["orphan"],
    }
    rows = []
    for _ in range(400):
        property_name = random.choice(list(values_by_property))
        item_id = _maybe_null(random, random.choice(ITEM_IDS[2:]))
        rows.append(
            (
                random.choice([None, -1, 5, 5]),
                item_id,
                property_name,
                random.choice(values_by_property[property_name]),
            )
        )
    return _with_duplicates(random, rows)


def _category_tree(random):
    chain_edges = [(node + 1, node) for node in range(100, 140)]
    random_edges = [
        (_maybe_null(random, random.randrange(12)), random.choice([None, *range(14)]))
        for _ in range(22)
    ]
    return _with_duplicates(random, [*chain_edges, *random_edges, (50, 50), (60, None)])


def _csv_lines(random):
    headers = {
        "a/events.csv": "timestamp,visitorid,event,itemid,transactionid",
        "b c/events.csv": 'event,"itemid",timestamp',
        "b c/Events.csv": "timestamp,visitorid",
        "../events.csv": "visitorid",
        "a/item_properties_1.csv": "timestamp,itemid,property,value",
        "é=%/item_properties.csv": "value,feed,itemid",
        "a/itemXproperties_2.csv": "itemid,value",
        "a/category_tree.csv": "parentid,categoryid",
        "a/events.csv.tmp": "timestamp",
        "a/blank_header.csv": "",
    }
    yield "c/item_properties_9.csv", 1, "timestamp,itemid,property,value"
    yield "a/item_properties_1.csv", 9000, '1,2,description,"' + 'long, ""text"" ' * 8000 + '"'
    for file_name, header in headers.items():
        yield file_name, 3, header
        for line_no in range(4, 4000 if file_name == "a/events.csv" else 300, 3):
            num_fields = header.count(",") + random.choice([1] * 8 + [0, 2])
            fields = [
                random.choice(CSV_INTEGERS * 5 + CSV_TEXTS) for _ in range(num_fields)
            ]
            yield file_name, line_no, random.choice(
                [",".join(fields)] * 12 + ["", header]
            )


def _live_events(random):
    rows = [
        (
            from_epoch_ms(NOW_MS + random.randrange(5 * 60) * MINUTE_MS),
            _random_user_id_string(random),
            random.choice([str(random.choice(ITEM_IDS))] * 6 + INTEGER_STRINGS[-5:]),
            random.choice(EVENT_NAMES),
            random.choice(TIMESTAMP_STRINGS[:6] * 3 + TIMESTAMP_STRINGS),
            random.choice(VALID_JSON * 4 + INVALID_JSON),
        )
        for _ in range(400)
    ]
    return _with_duplicates(random, rows)


def _service_log(random):
    for log_id in random.sample(range(10_000), 400):
        yield (
            log_id,
            from_epoch_ms(NOW_MS + random.randrange(20) * 15 * MINUTE_MS)
            + timedelta(microseconds=random.choice([-1, 0, 0, 1])),
            random.choice(["a", "a", "b", "c"]),
            random.choice(["request"] * 10 + ["refresh", "Request"]),
            _random_user_id_string(random),
            random.choice([None, None, -(2**31), 0, 1, 3, 60, 2**31 - 1]),
            random.choice([None, True, False]),
            random.choice([None] * 8 + DOUBLES),
            random.choice(["success"] * 4 + ["error", "Success", None]),
            random.choice(DOUBLES),
        )


def _vectors(random, ids):
    base_vector = [random.randrange(-8, 9) / 16 for _ in range(20)]
    edge_case_vectors = [
        [0.0] * 20,
        base_vector,
        base_vector,
        base_vector,
        [2 * x for x in base_vector],
    ]
    edge_case_vectors += [
        [nan] * 20,
        [inf, *base_vector[1:]],
        [None, *base_vector[1:]],
        base_vector[:19],
        [*base_vector, 1.0],
        [],
    ]
    random_vectors = [
        [random.randrange(-4, 5) / 8 for _ in range(20)]
        for _ in ids[len(edge_case_vectors) :]
    ]
    return zip(random.sample(ids, len(ids)), edge_case_vectors + random_vectors)


def _ranker_trees(random):
    borders = {
        "als_score": 0.25,
        "user_events": 15.0,
        "item_events": 16.0,
        "item_purchases": 1.0,
        "price": 50.0,
    }
    borders |= {"user_purchases": -1.0, "no_such_feature": -1.0}
    for tree_id in random.sample(range(100), 12):
        features = random.choices(list(borders), k=random.randrange(7))
        splits = [
            {"feature": name, "border": borders[name] * random.choice([0.5, 1])}
            for name in features
        ]
        yield tree_id, splits, [
            random.randrange(-32, 64) / 256 for _ in range(2 ** len(splits))
        ]


def _ranking_examples(random):
    for example_id in random.sample(range(-50, 10_000), 303):
        counts = [_maybe_null(random, random.randrange(30)) for _ in range(3)]
        yield (
            example_id,
            _random_user_id(random),
            random.choice(ITEM_IDS),
            from_epoch_ms(_random_time_ms(random)),
            random.choice(DOUBLES),
            counts[0],
            None,
            *counts[1:],
            random.choice([0.1, 0.1, nan, None]),
            random.choice(["a", "b", "", None]),
            random.choice([0.0] * 5 + [0.5, 1.0, 3.0]),
            random.choice([None] * 5 + [nan, 20.0]),
        )


def _served_predictions(random):
    rows = [(None, None, None, None, None, "empty", from_epoch_ms(0))]
    for _ in range(900):
        version = random.choice(["1", "1", "two/2", "unbounded"])
        bounds = [
            None if version == "unbounded" else random.choice(DOUBLES[:9] + DOUBLES)
            for _ in range(2)
        ]
        user_id = _maybe_null(random, _random_user_id(random))
        item_id = _maybe_null(random, random.choice(ITEM_IDS))
        rows.append(
            (
                user_id,
                item_id,
                random.choice(DOUBLES),
                *bounds,
                version,
                from_epoch_ms(NOW_MS - random.choice([2, 7]) * DAY_MS),
            )
        )
    return _with_duplicates(random, rows)


def _metric_lines(random):
    for entry_id in random.sample(range(10_000), 200):
        timestamp = (
            from_epoch_ms(_random_time_ms(random)).replace(tzinfo=None).isoformat()
        )
        drift_metrics = {
            name: {"p_value": random.choice([0.01, 0.05, 0, 0.5, nan, None])}
            for name in random.sample("Zaé", 2)
        }
        payload = {
            "drift_metrics": random.choice(
                [
                    drift_metrics,
                    drift_metrics,
                    drift_metrics | {"odd": {"p_value": "low"}},
                    {},
                    None,
                    3,
                ]
            ),
            "timestamp": random.choice([timestamp] * 8 + ["yesterday", 5, None]),
            "model_version": random.choice(["1.0.0", None]),
            "ndcg": random.choice([0.2, 0.4, 0.41, 0.8, 1, 0, nan, None, "0.5", True]),
            "business_metrics": {"ctr": random.choice([0.1, nan])},
            "drift_detected": random.choice(
                [True, False, False, False, None, "true", 1]
            ),
        }
        json_line = json.dumps(payload)
        raw_line = random.choice(
            [json_line] * 12
            + [json_line[:-1], json_line + json_line, f"[{json_line}]", ""]
        )
        yield entry_id, random.choice(
            ["performance"] * 4 + ["drift"] * 4 + ["other"]
        ), raw_line


_BUILDERS = {
    "visitor_events": _visitor_events,
    "item_properties": _item_properties,
    "category_tree": _category_tree,
    "csv_lines": _csv_lines,
    "live_events": _live_events,
    "service_log": _service_log,
    "user_factors": lambda random: _vectors(random, USER_IDS),
    "item_factors": lambda random: _vectors(random, ITEM_IDS),
    "ranker_trees": _ranker_trees,
    "ranking_examples": _ranking_examples,
    "served_predictions": _served_predictions,
    "metric_lines": _metric_lines,
}
