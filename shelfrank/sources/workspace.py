"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_scratch: ContextVar[tuple[list, ...]] = ContextVar("scoped_scratch", default=())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shelfrank/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, outlive_scope: bool = False, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet directory and return a DataFrame that reads it back.

    This truncates the lineage, freezes non-deterministic columns, enables column pruning for each reader and gives
    the planner accurate size statistics. The directory is deleted when the enclosing ``scratch_scope`` exits, or
    its parent scope if ``outlive_scope`` is set. If there is no such scope, it is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=compression)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if scopes := _scoped_scratch.get()[: -1 if outlive_scope else None]:
        scopes[-1].append((fs, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Tracks scratch tables and retains them until ``remove`` is called."""

    def __init__(self) -> None:
        self._written = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track the tables that ``materialize`` writes inside the block."""
        token = _scoped_scratch.set((*_scoped_scratch.get(), self._written))
        try:
            yield
        finally:
            _scoped_scratch.reset(token)

    def remove(self) -> None:
        while self._written:
            fs, path = self._written.pop()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit, so that jobs and batches do not leak files."""
    scratch_tables = ScratchTables()
    try:
        with scratch_tables.collecting():
            yield
    finally:
        scratch_tables.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection.

    For jobs that materialize every step, this limits shuffle disk usage to one step at a time. The
    setting does not affect query plans or results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint on shared storage. Unlike ``materialize``, this preserves partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
