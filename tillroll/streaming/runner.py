"""Helpers for starting a streaming query and awaiting its termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    Without an ``interval``, the job processes all available files and returns. With one, such as
    ``"5 minutes"``, it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    settings: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch of ``stream_df`` and its ID until the query terminates."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
