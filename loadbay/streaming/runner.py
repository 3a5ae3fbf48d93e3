"""Shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame,
    root: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, checkpointing to ``<root>/checkpoint``.

    The query processes all available data and stops, unless ``every`` sets a processing-time trigger
    interval such as ``"1 minute"``. ``batch_handler`` must be idempotent, as a batch may be replayed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )
