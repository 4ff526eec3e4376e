"""Tests for ranker training, evaluated on held-out examples and against brute-force calculations."""

from dataclasses import replace
from math import ceil, nan

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.models.ranker import Ranker, RankerSettings, Tree
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.support import from_epoch_ms, make_input_table, rows

FAST_RANKER_SETTINGS = RankerSettings(max_trees=12, learning_rate=0.3, depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic examples whose label depends only on price and category. One user has a third of the rows."""
    rng = np.random.default_rng(0)
    records = []
    for n in range(6000):
        price = rng.uniform(0, 100)
        category = "abcd"[rng.integers(4)]
        label = float(rng.random() < 0.8) * ((price < 20) + 2 * (category == "c"))
        observed_features = rng.choice([price] * 18 + [nan, None]), (
            category if n % 50 else (None if n < 5000 else "new")
        )
        user_id = 0 if n % 3 == 0 else 1 + n // 15
        records.append(
            (
                2 * n,
                user_id,
                n % 97,
                from_epoch_ms(n // 15),
                rng.random(),
                5,
                None,
                n % 11,
                n % 7,
                *observed_features,
                label,
                None,
            )
        )
    return make_input_table(spark, "ranking_examples", records)


def read_report(spark, report_dir, name):
    return spark.read.csv(
        f"{report_dir}/{name}.csv", header=True, inferSchema=True
    ).toPandas()


def test_missing_feature_never_exceeds_split_threshold(spark):
    trees = [
        Tree(
            [("x", 1.0), ("text", 0.0), ("y", -5.0), ("absent", -1.0)], list(range(16))
        ),
        Tree([], [0.5]),
    ]
    records = [
        (1, 1.0, 0, "9"),
        (2, 1.5, None, "9"),
        (3, nan, -5, None),
        (4, None, 1, None),
    ]
    scored_df = Ranker(trees).score(
        create_local_dataframe(
            spark, records, "id int, x double, y bigint, text string"
        )
    )
    assert rows(scored_df, "id", "score") == [(1, 4.5), (2, 1.5), (3, 0.5), (4, 4.5)]


def test_untrained_or_missing_ranker_raises(spark, planted, tmp_path):
    with pytest.raises(ValueError, match="not been trained"):
        Ranker().score(planted)
    with pytest.raises(ValueError, match="not been trained"):
        Ranker().save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Ranker.load(spark, str(tmp_path))
