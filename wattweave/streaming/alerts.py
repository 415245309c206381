"""Alert on consumption that exceeds a per-unit limit derived from historical readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattweave.columns import TIME
from wattweave.operators.outliers import consumption_limits, over_limit
from wattweave.operators.readings import current_readings
from wattweave.period import Period
from wattweave.sources.base import Source
from wattweave.sources.schemas import METER_READINGS
from wattweave.sources.scratch import pin
from wattweave.sources.tables import collect_distinct_days
from wattweave.sources.warehouse import (
    CONSUMPTION_ALERTS,
    CONSUMPTION_LIMITS,
    Warehouse,
)
from wattweave.streaming.runner import start_stream


def fit_consumption_limits(
    source: Source, warehouse: Warehouse, until: datetime | str
) -> None:
    """Compute and store per-unit limits from readings before `until`. A running stream loads them on its next batch."""
    history_df = current_readings(
        source.read_period(METER_READINGS, Period.before(until))
    )
    warehouse.snapshot_table(CONSUMPTION_LIMITS).write(consumption_limits(history_df))


def start_consumption_alert_stream(
    readings_df: DataFrame,
    warehouse: Warehouse,
    since: datetime | str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends an alert for each reading at or after `since` that exceeds its unit's limit.

    Alerts are deduplicated regardless of how late a duplicate arrives. Corrections are evaluated independently.
    """
    table = warehouse.append_table(CONSUMPTION_ALERTS)
    table.create()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        alerts_df = pin(
            over_limit(
                batch_df, warehouse.snapshot_table(CONSUMPTION_LIMITS).read()
            ).distinct()
        )
        if days := collect_distinct_days(alerts_df, CONSUMPTION_ALERTS):
            table.append(
                alerts_df.join(
                    table.read(Period.spanning(days)), "row_id", "left_anti"
                ),
                batch_name,
            )

    filtered_df = readings_df.filter(~Period.before(since).holds_time(TIME))
    return start_stream(
        filtered_df,
        process_batch,
        warehouse.stream_state(CONSUMPTION_ALERTS.name),
        trigger_interval,
    )
