"""Start streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.sources.workspace import scratch_scope


def start(
    writer: DataStreamWriter, target: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``target``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed after a restart.

    Without a trigger interval, this blocks until all available data is processed. With one, it returns
    immediately and the query is listed in ``spark.streams.active``.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    query = start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_with_cleanup),
        target,
        name,
        every,
    )
    if every is None:
        query.awaitTermination()
