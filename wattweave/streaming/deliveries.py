"""Ingest raw meter files as they arrive. Malformed data is quarantined so that a bad file cannot fail the stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattweave.jobs.deliveries import take_delivery
from wattweave.sources.meter_lines import numbered_lines, with_origin
from wattweave.sources.warehouse import Warehouse
from wattweave.streaming.runner import start_stream


def start_delivery_stream(
    landing_path: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that validates each micro-batch of files, merges it into the readings and refreshes lag features."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        take_delivery(numbered_lines(batch_df), warehouse, batch_name)

    lines_df = warehouse.spark.readStream.option("recursiveFileLookup", "true").text(
        landing_path
    )
    return start_stream(
        with_origin(lines_df),
        process_batch,
        warehouse.stream_state("deliveries"),
        trigger_interval,
    )
