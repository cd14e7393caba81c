"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parlane.sinks.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame,
    process_batch: BatchHandler,
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``df``, checkpointing in the warehouse under ``checkpoint_name``.

    With an ``interval`` such as '1 minute', the query runs until it is stopped. Otherwise it processes
    the available data and terminates. An interrupted batch is replayed on restart.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", warehouse.files.url(f"_progress/{checkpoint_name}")
        )
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
