"""The ranker: an additive ensemble of symmetric (oblivious) trees, stored as a table with one tree per row.

A symmetric tree uses the same split at every node of a level. Split i adds 2**i to the leaf index if its
feature is strictly greater than its threshold; a missing feature adds nothing.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfrank.models.encoding import CategoryCodes
from shelfrank.sources.files import read_json_document, write_json_document
from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table

# The feature columns of a ranking example.
FEATURES = (
    "als_score",
    "user_events",
    "user_purchases",
    "item_events",
    "item_purchases",
    "price",
    "category",
)

# The trees are serialized to every task, so cap how many a saved ranker may have.
MAX_TREES = 20_000

_SETTINGS_FILE = "ranker_settings.json"


@dataclass(frozen=True)
class RankerSettings:
    """Hyperparameters for training a ranker.

    ``l2_leaf_reg`` regularizes leaf values, ``random_strength`` scales the noise added to split gains, and
    ``bagging_temperature`` controls the spread of random user weights (0 disables them). Training stops early once
    ``patience`` consecutive trees fail to improve ``stop_on`` on the validation set by more than the fraction
    ``min_gain``.
    """

    loss: Literal["squared_error", "groupwise"] = "squared_error"
    max_trees: int = 500
    learning_rate: float = 0.1
    depth: int = 6
    l2_leaf_reg: float = 3.0
    random_strength: float = 1.0
    bagging_temperature: float = 0.0
    patience: int = 50
    min_gain: float = 0.0
    stop_on: Literal["ndcg", "squared_error"] = "ndcg"
    seed: int = 42


class Tree(NamedTuple):
    splits: list[tuple[str, float]]
    leaves: list[float]


@dataclass(frozen=True)
class Ranker:
    """A tree ensemble with its categorical encodings, split gain per feature and training row count."""

    trees: Sequence[Tree] = ()
    codes: CategoryCodes = CategoryCodes()
    settings: RankerSettings | None = None
    gains: dict[str, float] = field(default_factory=dict)
    fitted_rows: int | None = None

    def tested_features(self) -> set[str]:
        return {feature for tree in self.trees for feature, _ in tree.splits}

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the raw ensemble score as ``output_col``. Features are read from the columns of the same name."""
        self._require_trees()
        encoded_df = self.codes.attach(df)
        numeric_cols = {
            column.name
            for column in encoded_df.schema
            if isinstance(column.dataType, NumericType)
        }
        features = sorted(
            feature
            for feature in self.tested_features()
            if self.codes.column_of(feature) in numeric_cols
        )
        trees = [(tree.splits, np.array(tree.leaves)) for tree in self.trees]

        @F.arrow_udf("double")
        def score_batch(*columns: pa.Array) -> pa.Array:
            values = {
                feature: column.to_numpy(zero_copy_only=False)
                for feature, column in zip(features, columns)
            }
            scores = np.zeros(len(columns[0]))
            for splits, leaves in trees:
                leaf_index = np.zeros(len(scores), np.min_scalar_type(len(leaves) - 1))
                for level, (feature, threshold) in enumerate(splits):
                    if feature in values and threshold is not None:
                        leaf_index += (
                            values[feature] > threshold
                        ) * leaf_index.dtype.type(1 << level)
                scores += leaves.take(leaf_index)
            return pa.array(scores)

        inputs = [
            F.col(self.codes.column_of(feature)).cast("double") for feature in features
        ]
        return encoded_df.select(
            *df.columns, score_batch(*inputs or [F.lit(0.0)]).alias(output_col)
        )

    def rescaled(self, slope: float, intercept: float) -> "Ranker":
        """Return a copy of the ranker that outputs ``slope * score + intercept``."""
        trees = [
            Tree(
                splits,
                [
                    slope * leaf + (intercept if tree_id == 0 else 0.0)
                    for leaf in leaves
                ],
            )
            for tree_id, (splits, leaves) in enumerate(self.trees)
        ]
        return replace(self, trees=trees)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's percentage of the total split gain, in descending order with ties broken by name."""
        self._require_trees()
        total_gain = sum(self.gains.values()) or 1.0
        ranked = sorted(self.gains, key=lambda feature: (-self.gains[feature], feature))
        rows = [
            (name, 100 * self.gains[name] / total_gain, rank)
            for rank, name in enumerate(ranked, start=1)
        ]
        return create_local_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, folder: str) -> "Ranker":
        """Overwrite the ranker in ``folder`` and return the reloaded ranker."""
        self._require_trees()
        trees = [(tree_id, *tree) for tree_id, tree in enumerate(self.trees)]
        write_table(
            create_local_dataframe(spark, trees, SCHEMAS["ranker_trees"]).coalesce(1),
            folder,
            "ranker_trees",
        )
        if self.codes.features:
            write_table(self.codes.table, folder, "category_codes")
        settings = self.settings and asdict(self.settings)
        training_stats = {"gains": self.gains, "fitted_rows": self.fitted_rows}
        metadata = {
            "settings": settings,
            "text_features": self.codes.features,
            **training_stats,
        }
        write_json_document(spark, f"{folder}/{_SETTINGS_FILE}", metadata)
        return Ranker.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ranker":
        """Load a saved ranker; the settings file is optional. Raises ``FileNotFoundError`` if there are no trees."""
        tree_rows = read_table(spark, folder, "ranker_trees").head(MAX_TREES + 1)
        if not tree_rows:
            raise FileNotFoundError(f"The ranker in {folder} has no trees.")
        if len(tree_rows) > MAX_TREES:
            raise ValueError(f"The ranker in {folder} has more than {MAX_TREES} trees.")
        tree_rows.sort(key=lambda row: row.tree_id)
        trees = [
            Tree([tuple(split or (None, None)) for split in row.splits], row.leaves)
            for row in tree_rows
        ]
        metadata = read_json_document(spark, f"{folder}/{_SETTINGS_FILE}")
        if metadata is None:
            return cls(trees)
        string_cols = tuple(metadata["text_features"])
        codes = CategoryCodes(
            string_cols,
            read_table(spark, folder, "category_codes") if string_cols else None,
        )
        settings = metadata["settings"] and RankerSettings(**metadata["settings"])
        return cls(
            trees, codes, settings, metadata["gains"], metadata.get("fitted_rows")
        )

    def _require_trees(self) -> None:
        if not self.trees:
            raise ValueError("The ranker has not been trained.")
