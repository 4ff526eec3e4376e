"""The matrix factorization model: a latent factor vector for every user and item."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.vectors import is_valid_vector
from shelfrank.session import run_concurrently
from shelfrank.sources.files import read_json_document, write_json_document
from shelfrank.sources.tables import read_table, write_table

# The vector dimension assumed for factor tables saved without a settings file.
DEFAULT_DIMENSIONS = 20

_SETTINGS_FILE = "factor_settings.json"


@dataclass(frozen=True)
class FactorSettings:
    factors: int = 100
    regularization: float = 0.01
    iterations: int = 15
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """User and item vectors keyed by their original ids. A user-item score is their dot product."""

    users: DataFrame
    items: DataFrame
    settings: FactorSettings

    def save(self, folder: str) -> "FactorModel":
        """Overwrite the factor model in ``folder`` and return the reloaded model."""
        spark = self.users.sparkSession
        run_concurrently(
            spark,
            lambda: write_table(self.users, folder, "user_factors"),
            lambda: write_table(self.items, folder, "item_factors"),
        )
        write_json_document(spark, f"{folder}/{_SETTINGS_FILE}", asdict(self.settings))
        return FactorModel.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Load the model, dropping invalid vectors. Raises ``FileNotFoundError`` if a table is missing."""
        settings = read_json_document(spark, f"{folder}/{_SETTINGS_FILE}") or {
            "factors": DEFAULT_DIMENSIONS
        }
        is_valid = is_valid_vector("factors", settings["factors"])
        users, items = (
            read_table(spark, folder, f"{entity}_factors").filter(is_valid)
            for entity in ("user", "item")
        )
        return cls(users, items, FactorSettings(**settings))
