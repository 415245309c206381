"""Incrementally aggregate weather station measurements into hourly means per county."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattweave.columns import COUNTY_WEATHER
from wattweave.functions.numeric import denoise_columns
from wattweave.operators.weather import (
    compute_county_means,
    compute_hourly_totals,
    clean_weather,
)
from wattweave.sources.base import Source
from wattweave.sources.schemas import STATIONS
from wattweave.sources.scratch import pin
from wattweave.sources.tables import collect_distinct_days
from wattweave.sources.warehouse import COUNTY_WEATHER_MEANS, Warehouse
from wattweave.streaming.runner import start_stream


def start_county_weather_stream(
    measurements_df: DataFrame,
    station_source: Source,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch's means into the stored means, weighted by row count.

    Replaying a batch would double-count it, so the batch name is committed atomically with its result.
    """
    station_source.require([STATIONS])
    table = warehouse.day_table(COUNTY_WEATHER_MEANS)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.ends_with_batch(batch_name):
            return
        batch_means_df = pin(
            compute_county_means(
                compute_hourly_totals(
                    clean_weather(batch_df, station_source.read(STATIONS))
                )
            )
        )
        merged_df = (
            table.read(collect_distinct_days(batch_means_df, COUNTY_WEATHER_MEANS))
            .join(batch_means_df, list(COUNTY_WEATHER_MEANS.key), "left_semi")
            .unionByName(batch_means_df)
            .groupBy(*COUNTY_WEATHER_MEANS.key)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *(
                    F.expr(f"sum({column} * n_rows) / sum(n_rows) AS {column}")
                    for column in COUNTY_WEATHER
                ),
            )
        )
        table.upsert(
            merged_df.withColumns(denoise_columns(*COUNTY_WEATHER)), batch=batch_name
        )

    return start_stream(
        measurements_df,
        process_batch,
        warehouse.stream_state(COUNTY_WEATHER_MEANS.name),
        trigger_interval,
    )
