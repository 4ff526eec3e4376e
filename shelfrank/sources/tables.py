"""Readers and writers for named tables. Table ``name`` is the file or folder ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.files import exists, is_file
from shelfrank.sources.schemas import SCHEMAS

# Exceptions raised when reading a missing, partially written or corrupt table.
LOAD_ERRORS = (OSError, ValueError, PySparkException, Py4JJavaError)

# Parquet compression codec for tables with one row per user-item pair, which dominate storage.
COMPACT_CODEC = "zstd"

_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or a published table with its stored schema."""
    if not has_table(spark, folder, name):
        raise FileNotFoundError(f"There is no table {name} in {folder}.")
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(folder, name))
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(table_path(folder, name)).to(schema)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up each new file as it arrives."""
    schema = StructType.fromDDL(SCHEMAS[name])
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts folders and globs, so match a single file with a glob.
    pattern = "{" + name + "}" if is_file(spark, table_path(folder, name)) else name
    return reader.parquet(table_path(folder, pattern)).select(schema.names)


def write_table(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(table_path(folder, name))


def write_json(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as JSON Lines and return a DataFrame that reads the written files."""
    path = f"{folder}/{name}.json"
    df.write.mode("overwrite").json(
        path, ignoreNullFields=False, timestampFormat=_JSON_TIME_FORMAT
    )
    return df.sparkSession.read.schema(df.schema).json(
        path, timestampFormat=_JSON_TIME_FORMAT
    )


def write_report(report: DataFrame, folder: str, name: str) -> None:
    """Write a small report as a single CSV file with a header, preserving row order."""
    report.coalesce(1).write.mode("overwrite").csv(
        f"{folder}/{name}.csv", header=True, escape='"'
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Python worker and has a known size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
