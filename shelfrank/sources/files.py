"""Path, folder listing and JSON document helpers built on the Hadoop FileSystem API."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_completed_folders(
    spark: SparkSession, folder: str, prefix: str, marker: str = "_SUCCESS"
) -> list[str]:
    """List the subfolders that start with ``prefix`` and contain ``marker``, sorted and with the prefix removed."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/{prefix}*/{marker}")
    names = (
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )
    return sorted(name.removeprefix(prefix) for name in names)


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small JSON document, such as a model's settings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(document, indent=2).encode() + b"\n")
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a document written by ``write_json_document``, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
