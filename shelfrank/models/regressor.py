"""A general-purpose regression model built on MLlib's gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import finite_or_null
from shelfrank.models.encoding import CategoryCodes
from shelfrank.sources.workspace import get_checkpoint_dir

# MLlib's trees don't support missing values. A sentinel below any real value lets a split isolate them.
_MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class Regressor:
    features: Sequence[str]
    codes: CategoryCodes
    model: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` to every row, including rows with missing feature values."""
        return self.model.transform(
            _prepare_features(df, self.features, self.codes)
        ).select(*df.columns, "prediction")


def _prepare_features(
    df: DataFrame, features: Sequence[str], codes: CategoryCodes
) -> DataFrame:
    imputed_cols = {
        f"_{name}": F.coalesce(
            finite_or_null(codes.column_of(name)), F.lit(_MISSING_SENTINEL)
        )
        for name in features
    }
    return codes.attach(df).withColumns(imputed_cols)


def fit_regressor(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_trees: int = 20,
    learning_rate: float = 0.15,
    max_depth: int = 4,
    seed: int = 42,
) -> Regressor:
    """Fit gradient-boosted trees to predict ``label_col`` from numeric and categorical ``features``."""
    get_checkpoint_dir(train_df.sparkSession)
    mean_label = train_df.agg(F.avg(label_col)).first()[0]
    if mean_label is None:
        raise ValueError("There are no labelled rows to train on.")
    codes = CategoryCodes.fit(train_df, features, F.col(label_col) - mean_label)
    assembler = VectorAssembler(
        inputCols=[f"_{name}" for name in features], outputCol="_vector"
    )
    booster = GBTRegressor(
        featuresCol="_vector",
        labelCol=label_col,
        maxIter=num_trees,
        stepSize=learning_rate,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        seed=seed,
    )
    return Regressor(
        features,
        codes,
        Pipeline(stages=[assembler, booster]).fit(
            _prepare_features(train_df, features, codes)
        ),
    )


def r_squared(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the coefficient of determination; null if all labels are equal."""
    mse = F.avg((F.col(label_col) - F.col(prediction_col)) ** 2)
    return F.when(
        F.min(label_col) < F.max(label_col), 1 - F.try_divide(mse, F.var_pop(label_col))
    )
