"""The serving model: one published version of the factors, ranker and calibration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfrank.models.factors import FactorModel
from shelfrank.models.ranker import Ranker
from shelfrank.operators.uncertainty import add_confidence_bounds
from shelfrank.retrieval.exact import ItemBlocks
from shelfrank.sources.versions import get_latest_version, get_version_folder

# The version reported for models stored directly in a folder, without a manifest.
DEFAULT_MODEL_VERSION = "1.0.0"

# The interval half-width for factor scores when there is no ranker. It is not calibrated.
FALLBACK_HALF_WIDTH = 0.1
