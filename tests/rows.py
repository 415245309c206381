"""Helpers for building and inspecting small test datasets."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattweave.period import DAY, HOUR, to_utc
from wattweave.sources.schemas import METER_READINGS, Table

START = to_utc("2022-01-01")


def at(hour: float = 0, day: int = 0) -> datetime:
    return START + day * DAY + hour * HOUR


def make_reading(
    target: float | None,
    hour: int = 0,
    day: int = 0,
    unit: int = 1,
    flow: int = 1,
    **overrides
) -> dict:
    row = {
        "county": 0,
        "is_business": 0,
        "product_type": 1,
        "data_block_id": day,
        "datetime": at(hour, day),
    }
    return (
        row
        | {"target": target, "is_consumption": flow, "prediction_unit_id": unit}
        | overrides
    )


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a meter readings DataFrame, defaulting row_id to each row's index."""
    return make_df(
        spark,
        METER_READINGS,
        ({"row_id": index} | row for index, row in enumerate(rows)),
    )


def make_series_df(spark: SparkSession, targets: Iterable[float]) -> DataFrame:
    return make_readings_df(
        spark, (make_reading(target, hour) for hour, target in enumerate(targets))
    )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[column] for column in order_by]
    )


def values(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in records(df, *order_by)]


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )
