from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.operators.ordering import number_rows, add_running_totals, top_n
from shelfrank.operators.skew import HOT_KEY_ROWS_CONF
from shelfrank.sources.tables import create_local_dataframe
from tests.support import from_epoch_ms, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(0, 5000, numPartitions=5).withColumn("tied", F.col("id") % 3)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, row_count = number_rows(df, [F.desc("tied"), "id"], "place")
    expected = sorted(range(5000), key=lambda row_id: (-(row_id % 3), row_id))
    assert row_count == 5000
    assert rows(numbered_df, "place", "id") == list(enumerate(expected, start=1))


@pytest.mark.parametrize("hot_from", ["1", "100", "10000"])
def test_running_totals_are_independent_of_hot_key_threshold(spark, hot_from):
    rng = Random(0)
    records = [
        (rng.choice(["hot", None, str(rng.randrange(40))]), n, rng.randrange(9))
        for n in range(3000)
    ]
    df = create_local_dataframe(spark, records, "name string, place int, amount int")
    with settings(spark, NO_COALESCE_CONF | {HOT_KEY_ROWS_CONF: hot_from}):
        totals_df = add_running_totals(
            df, ["name"], [F.desc("place")], {"total": F.col("amount")}
        )
        actual = dict(rows(totals_df, "place", "total"))

    expected = {}
    for _, group in groupby(
        sorted(records, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        _, positions, amounts = zip(*group)
        expected |= zip(positions, accumulate(amounts))
    assert actual == expected


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(3000).withColumn("half", F.col("id") % 2)
    top_df = top_n(df, ["half"], ["id"], 1200)
    assert rows(top_df, "id", "item_rank") == [
        (row_id, row_id // 2 + 1) for row_id in range(2400)
    ]


def create_examples_df(spark, timestamps_ms):
    records = [(10 * n, from_epoch_ms(ms)) for n, ms in enumerate(timestamps_ms)]
    return create_local_dataframe(
        spark, records, "example_id bigint, example_at timestamp"
    )
