"""Raw zone jobs: load CSV exports into typed tables, and create small samples of them for development."""

import uuid
from functools import partial, reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import run_concurrently
from shelfrank.sources.csv_exports import (
    EXPORTS,
    accepted_rows,
    csv_only,
    file_headers,
    first_lines,
    parse_records,
)
from shelfrank.sources.files import exists, resolve_hadoop_path
from shelfrank.sources.lines import read_lines
from shelfrank.sources.tables import has_table, table_path, overwrite_partitions
from shelfrank.sources.workspace import materialize, scratch_scope

QUARANTINE = "quarantine"
OTHER_RECORDS = "other_records"
SAMPLE_ROWS = 1000


def land_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load every ``.csv`` file under ``source`` into raw tables in ``target``, quarantining invalid lines."""
    return land_lines(read_lines(spark, source, "*.csv"), target)


def land_lines(lines: DataFrame, target: str) -> DataFrame:
    """Load CSV lines into raw tables in ``target`` and return accepted, rejected and skipped row counts per file.

    Valid records go to the raw table for their export type, or to ``other_records`` as untyped fields if the type
    is unknown. Invalid lines go to ``quarantine`` with the rejection reason. Every table is partitioned by source
    file, so reloading a file overwrites its previous rows without affecting those of other files.
    """
    lines = csv_only(lines)
    headers = file_headers(lines)
    is_valid = F.col("reason").isNull()
    is_known_export = reduce(
        or_, (export.holds(F.col("file_name")) for export in EXPORTS)
    )
    # Parse lines once for all tables, and retain the raw text only where an output table needs it.
    raw_columns = {
        name: F.when(is_valid & ~is_known_export, F.col(name))
        for name in ("header_columns", "fields")
    }
    raw_columns["line_text"] = F.when(~is_valid, F.col("line_text"))
    with scratch_scope():
        records = materialize(parse_records(lines, headers).withColumns(raw_columns))
        tables = {export.table: accepted_rows(records, export) for export in EXPORTS}
        tables[OTHER_RECORDS] = records.filter(is_valid & ~is_known_export).select(
            "file_name", "line_no", "header_columns", "fields"
        )
        tables[QUARANTINE] = records.filter(~is_valid).select(
            "file_name", "line_no", "reason", "line_text"
        )
        write_tasks = [
            partial(_overwrite_source_partitions, rows, headers, target, name)
            for name, rows in tables.items()
        ]
        written_tables = dict(
            zip(tables, run_concurrently(lines.sparkSession, *write_tasks))
        )
    return _build_landing_report(lines, headers, written_tables)


def _build_landing_report(
    lines: DataFrame, headers: DataFrame, written_tables: dict[str, DataFrame]
) -> DataFrame:
    outcomes = [
        rows.select(
            "file_name",
            F.lit("rejected" if name == QUARANTINE else "accepted").alias("outcome"),
        )
        for name, rows in written_tables.items()
    ]
    outcomes.append(
        lines.filter(F.col("line_text") == "").select("file_name", F.lit("empty"))
    )
    counts = (
        reduce(DataFrame.union, outcomes)
        .groupBy("file_name")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("accepted", "rejected", "empty")
            ]
        )
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "header_columns",
        F.zeroifnull("accepted").alias("accepted_rows"),
        F.zeroifnull("rejected").alias("rejected_rows"),
        (F.zeroifnull("empty") - (F.col("header_text") == "").cast("int")).alias(
            "skipped_rows"
        ),
    )


def _add_source_digest(table: DataFrame) -> DataFrame:
    """Add ``source``, a hash of the file name that is safe to use as a partition directory name."""
    return table.withColumn("source", F.concat(F.lit("f"), F.sha1("file_name")))


def _overwrite_source_partitions(
    rows: DataFrame, headers: DataFrame, target: str, name: str
) -> DataFrame:
    """Overwrite the partitions of the files in ``headers`` with ``rows``, and return those partitions as stored."""
    spark = rows.sparkSession
    rows = _add_source_digest(rows)
    loaded_sources = _add_source_digest(headers).select("source")
    path = table_path(target, name)
    if has_table(spark, target, name):
        # Dynamic overwrite only replaces partitions that receive rows, so clear those of files that now have none.
        existing_sources = spark.read.schema(rows.schema).parquet(path).select("source")
        stale_sources = loaded_sources.subtract(rows.select("source")).join(
            existing_sources.distinct(), "source", "left_semi"
        )
        for (source,) in stale_sources.collect():
            rows.drop("source").limit(0).write.mode("overwrite").parquet(
                f"{path}/source={source}"
            )
    overwrite_partitions(rows, target, name, ["source"])
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .join(loaded_sources, "source", "left_semi")
    )


def sample_folder(
    spark: SparkSession, source: str, target: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Copy the first rows of every ``.csv`` file under ``source`` to a file of the same name in ``target``."""
    return sample_lines(read_lines(spark, source, "*.csv"), target, rows)


def sample_lines(lines: DataFrame, target: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Write each CSV file's header and first ``rows`` lines to the new folder ``target``, and return the sampled lines."""
    spark = lines.sparkSession
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already; samples go to a new folder.")
    lines = csv_only(lines)
    headers = file_headers(lines)
    sample = materialize(first_lines(lines, headers, rows))
    output_lines = sample.select("file_name", "sample_row", "line_text").union(
        headers.select("file_name", F.lit(0), "header_text")
    )
    staging_dir = f"{target}/_staging-{uuid.uuid4().hex}"
    sorted_lines = (
        _add_source_digest(output_lines)
        .repartition("source")
        .sortWithinPartitions("source", "sample_row")
    )
    sorted_lines.select("source", "line_text").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("source").text(staging_dir)

    for file_name, source in (
        _add_source_digest(headers).select("file_name", "source").toLocalIterator()
    ):
        fs, part_file_glob = resolve_hadoop_path(
            spark, f"{staging_dir}/source={source}/part-*"
        )
        _, output_path = resolve_hadoop_path(
            spark, f"{target}/{_safe_relative_path(file_name)}"
        )
        fs.mkdirs(output_path.getParent())
        if not fs.rename(fs.globStatus(part_file_glob)[0].getPath(), output_path):
            raise OSError(f"Could not write the sample of {file_name}.")
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.delete(staging_path, True)
    return sample


def _safe_relative_path(file_name: str) -> str:
    """Escape special characters and dot-only or empty segments in ``file_name`` to prevent path traversal."""
    segments = [quote(segment, safe=" ") for segment in file_name.split("/")]
    return "/".join(
        segment if segment.strip(".") else f"%{segment}" for segment in segments
    )
