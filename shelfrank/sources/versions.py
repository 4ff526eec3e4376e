"""Versioned sets of tables that are published atomically, such as a model or a day's features.

Each version is a ``version-N`` folder whose manifest is written last. Readers never see a partially written
version, a retried run writes to the same folder, and published versions are immutable.
"""

from typing import Any

from pyspark.sql import SparkSession

from shelfrank.sources.files import (
    list_completed_folders,
    resolve_hadoop_path,
    read_json_document,
    write_json_document,
)

_MANIFEST_FILE = "manifest.json"
_VERSION_PREFIX = "version-"


def list_published_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the published version numbers, newest first."""
    return sorted(
        map(
            int, list_completed_folders(spark, folder, _VERSION_PREFIX, _MANIFEST_FILE)
        ),
        reverse=True,
    )


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest published version number, or 0 if there is none."""
    return max(list_published_versions(spark, folder), default=0)


def get_version_folder(folder: str, version: int) -> str:
    """Return the path of a version. Version 0 refers to unversioned tables stored directly in ``folder``."""
    return f"{folder}/{_VERSION_PREFIX}{version}" if version else folder


def get_current_folder(spark: SparkSession, folder: str) -> str:
    return get_version_folder(folder, get_latest_version(spark, folder))


def publish_version(
    spark: SparkSession, folder: str, version: int, metadata: dict[str, Any]
) -> None:
    """Commit the manifest of a fully written version, making it visible to readers."""
    manifest_path = f"{get_version_folder(folder, version)}/{_MANIFEST_FILE}"
    write_json_document(
        spark, f"{manifest_path}.draft", {"version": version, **metadata}
    )
    fs, draft_path = resolve_hadoop_path(spark, f"{manifest_path}.draft")
    if not fs.rename(draft_path, resolve_hadoop_path(spark, manifest_path)[1]):
        raise OSError(f"Could not publish {manifest_path}.")


def read_manifest(spark: SparkSession, folder: str, version: int) -> dict[str, Any]:
    """Return a version's manifest, or an empty dict if the version was never published."""
    return (
        read_json_document(
            spark, f"{get_version_folder(folder, version)}/{_MANIFEST_FILE}"
        )
        or {}
    )
