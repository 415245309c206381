"""Ingest CSV files into the six feed tables as they arrive."""

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from wattweave.sources.folders import Folder
from wattweave.sources.schemas import FEEDS
from wattweave.sources.warehouse import Warehouse
from wattweave.streaming.runner import landing_stream, start_stream


def ingest_feeds(
    landing_path: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one stream per feed, from `<landing_path>/<feed>` into its table, with exactly-once semantics.

    The streams are independent: a feed that is idle or fails on an invalid header does not block the others.
    """
    warehouse.create_feed_tables()
    queries = []
    for feed in FEEDS:
        folder = Folder(warehouse.spark, landing_path) / feed.name
        folder.create()
        feed_df = landing_stream(
            warehouse.spark, folder.path, feed, files_per_batch=files_per_batch
        )
        state = warehouse.stream_state(f"ingest_{feed.name}")
        queries.append(
            start_stream(
                feed_df, warehouse.append_table(feed).append, state, trigger_interval
            )
        )
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, then raise any failures as an `ExceptionGroup`."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise ExceptionGroup("some streams failed", failures)
