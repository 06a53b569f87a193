"""End-to-end streaming pipeline: ingest hourly files into the raw table, update the marts and run quality checks."""

from datetime import date
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from hourlake.plans.running import catch_up
from hourlake.sources.lake import Lake
from hourlake.sources.warehouse import Warehouse
from hourlake.streaming.ingest import start_ingest_stream


def stream_to_marts(
    lake: Lake,
    warehouse: Warehouse,
    files_per_batch: int = 24,
    every: str | None = None,
    first_day: date = date.min,
) -> StreamingQuery:
    """Ingest hourly files as they arrive, updating and validating all three marts after each micro-batch.

    The first run scans the full raw table once. Later micro-batches read only their own events and increment the
    stored counts. A failed check stops the stream. If another job reloads data, the next start or micro-batch
    applies the resulting delta to the counts. Any other change to the rows triggers a full recompute.
    """
    return start_ingest_stream(
        lake,
        warehouse,
        files_per_batch,
        every,
        first_day,
        follow=partial(catch_up, warehouse),
    )
