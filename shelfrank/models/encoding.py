"""Target encoding of categorical features for tree models.

A value's code is the mean residual of its training rows, smoothed towards 0 for rare values. Unseen and null
values are encoded as 0. The codes are kept in a DataFrame, so there is no limit on cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize

# Smoothing strength: the number of rows a value needs before its own labels outweigh the prior.
_PRIOR_ROWS = 20


@dataclass(frozen=True)
class CategoryCodes:
    """A target encoder backed by a lookup table of ``feature``, ``value`` and ``code``."""

    features: tuple[str, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], residual: Column
    ) -> "CategoryCodes":
        """Fit codes for the string columns in ``features``. ``residual`` is the label minus its expected value."""
        string_cols = tuple(
            name for name in features if dict(train_df.dtypes)[name] == "string"
        )
        if not string_cols:
            return cls()
        unpivoted = train_df.select(*string_cols, residual.alias("surplus")).unpivot(
            "surplus", None, "feature", "value"
        )
        code = F.sum("surplus") / (F.count("*") + _PRIOR_ROWS)
        codes = unpivoted.dropna().groupBy("feature", "value").agg(code.alias("code"))
        return cls(string_cols, materialize(codes, outlive_scope=True))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add an encoded column for each categorical feature, named by ``column_of``."""
        for name in set(self.features) & set(df.columns):
            encoded_col = self.column_of(name)
            codes = (
                self.table.filter(F.col("feature") == name)
                .select("value", "code")
                .toDF(name, encoded_col)
            )
            df = join_dimension(df, codes, name).fillna({encoded_col: 0.0})
        return df

    def column_of(self, feature: str) -> str:
        """Return the name of the numeric column for ``feature`` after ``attach``."""
        return f"_{feature}_code" if feature in self.features else feature
