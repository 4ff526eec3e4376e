"""Shared helpers for preparing the input tables of the corpus operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.operators.skew import join_dimension


def arrow_schema_from_ddl(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def sanitize_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select only the id and text, so the caller's other columns cannot collide with internal column names."""
    return df.select(F.col(key).cast("long").alias(key), sanitize_utf8())


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON representation sorts last.

    The duplicate check reads only the id column; full rows are shuffled only if duplicates exist.
    """
    valid_df = df.where(F.col(key).isNotNull())
    if (
        valid_df.select(F.col(key).alias("id"))
        .groupBy("id")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return valid_df
    rows = valid_df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    return (
        rows.groupBy("id")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by doc_id and anti-join them with ``excluded``, preserving column order."""
    unique_docs = deduplicate_by_id(documents)
    excluded_ids = excluded.select(F.col("doc_id").alias("dropped_id"))
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, balance: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning doc_id, text and the label columns.

    If ``balance`` names a label column, its classes are sampled about equally so that rare ones are represented.
    Ids are sampled first and broadcast (bounded by ``max_rows``) to avoid shuffling the text.
    """
    unique_docs = deduplicate_by_id(texts(documents))
    labelled = deduplicate_by_id(labels).join(unique_docs, "doc_id", "left_semi")
    sort_key = F.abs(F.xxhash64("doc_id") / 2.0**63)
    if balance:
        # Scaling the normalised hash by the class size gives the row's expected rank within its class.
        class_sizes = labelled.groupBy(balance).agg(F.count("*").alias("_class_rows"))
        labelled = join_dimension(labelled, class_sizes, balance)
        sort_key = sort_key * F.col("_class_rows")
    sampled_labels = (
        labelled.orderBy(sort_key, "doc_id").limit(max_rows).select(labels.columns)
    )
    return unique_docs.join(F.broadcast(sampled_labels), "doc_id")
