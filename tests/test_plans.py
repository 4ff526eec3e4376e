"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import users
from shelfrank.operators.skew import join_dimension
from shelfrank.queries import features
from shelfrank.sources.files import exists
from shelfrank.sources.workspace import materialize, scratch_scope, get_checkpoint_dir
from tests.support import get_executed_plan, settings

# Make a few megabytes of test data behave like a table that is too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed events: one third share a user and timestamp, and another third share an item."""
    return materialize(
        spark.range(0, 300_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS user_id",
            "if(id % 3 = 1, 0, xxhash64(id)) AS item_id",
            "timestamp_seconds(if(id % 3 = 0, 0, id)) AS ts",
            "'view' AS event",
        )
    )


def get_final_plan(df):
    return get_executed_plan(df).split("\n+- == Initial Plan ==")[0]


def test_skew_join_applies_between_aggregations_on_join_key(spark, lopsided):
    user_counts_df = lopsided.groupBy("user_id").count()
    with settings(spark, LARGE_TABLE_CONF):
        plain_join_plan, skew_join_plan = (
            get_final_plan(
                joined_df.groupBy("user_id").agg(F.max("item_id"), F.max("count"))
            )
            for joined_df in (
                lopsided.join(user_counts_df, "user_id"),
                join_dimension(lopsided, user_counts_df, "user_id"),
            )
        )
    assert "skew=true" not in plain_join_plan
    assert "skew=true" in skew_join_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(features.user_price_profile(spark, data_dir))
    assert "EqualTo(property,price)" in plan
    assert (
        "ReadSchema: struct<timestamp_ms:bigint,visitorid:bigint,itemid:bigint>" in plan
    )


def test_trailing_windows_push_down_timestamp_filter(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(features.item_trailing_activity(spark, data_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp_ms,ScalarSubquery", plan
    )


@pytest.mark.parametrize("query", [features.user_top_interests])
def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, query):
    limit_nodes = [
        line
        for line in get_final_plan(query(spark, data_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limit_nodes)


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
        retained_df = materialize(spark.range(1), outlive_scope=True)
    assert [
        exists(spark, df.inputFiles()[0]) for df in (outer_df, scoped_df, retained_df)
    ] == [True, False, True]


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
