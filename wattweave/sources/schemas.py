"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattweave.columns import (
    BLOCK,
    CALENDAR,
    FLOW,
    READING_COLUMNS,
    READING_KEY,
    SEGMENT_KEY,
    TIME,
    UNIT,
)
from wattweave.functions.clock import start_of_day, utc_date
from wattweave.period import Period

# A column name maps to the same type in every table. Unlisted columns default to DoubleType.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("county", UNIT, BLOCK, "row_id", "row_index", "line_no"), LongType()
    ),
    **dict.fromkeys(
        ("is_business", "product_type", FLOW, "eic_count", "hours_ahead", *CALENDAR),
        IntegerType(),
    ),
    **dict.fromkeys((TIME, "origin_datetime", "forecast_datetime"), TimestampType()),
    **dict.fromkeys(("file_name", "line_text"), StringType()),
    "date": DateType(),
}


def build_schema(columns: Iterable[str], **type_overrides: DataType) -> StructType:
    """Build a schema for the given columns, using `type_overrides` for table-specific types."""
    types = _COLUMN_TYPES | type_overrides
    return StructType(
        [StructField(name, types.get(name, DoubleType())) for name in columns]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and schema."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class TimeSeriesTable(Table):
    """A table with an event timestamp or date in `time_column`."""

    time_column: str

    @property
    def is_daily(self) -> bool:
        return self.schema[self.time_column].dataType == DateType()

    def time(self) -> Column:
        return (
            start_of_day(self.time_column) if self.is_daily else F.col(self.time_column)
        )

    def day(self) -> Column:
        return F.col(self.time_column) if self.is_daily else utc_date(self.time_column)

    def within(self, period: Period) -> Column:
        return (
            period.holds_date(self.time_column)
            if self.is_daily
            else period.holds_time(self.time_column)
        )


@dataclass(frozen=True)
class KeyedTable(TimeSeriesTable):
    """A table upserted by `key`. If `rising` names a sequence column, only a higher value replaces existing rows."""

    key: tuple[str, ...]
    rising: str | None = None


@dataclass(frozen=True)
class Feed(TimeSeriesTable):
    """An incrementally loaded input. Its natural `key` is not enforced; `measure` is its main value column."""

    key: tuple[str, ...]
    measure: str


METER_READINGS = Feed(
    name="meter_readings",
    schema=build_schema(READING_COLUMNS),
    time_column=TIME,
    key=READING_KEY,
    measure="target",
)

CLIENT_CAPACITY = Feed(
    name="client_capacity",
    schema=build_schema(
        [
            "product_type",
            "county",
            "eic_count",
            "installed_capacity",
            "is_business",
            "date",
            BLOCK,
        ]
    ),
    time_column="date",
    key=(*SEGMENT_KEY, "date"),
    measure="installed_capacity",
)

GAS_PRICE = Feed(
    name="gas_price",
    schema=build_schema(
        [
            "forecast_date",
            "lowest_price_per_mwh",
            "highest_price_per_mwh",
            "origin_date",
            BLOCK,
        ],
        forecast_date=DateType(),
        origin_date=DateType(),
    ),
    time_column="forecast_date",
    key=("forecast_date",),
    measure="lowest_price_per_mwh",
)

ELECTRICITY = Feed(
    name="electricity",
    schema=build_schema(
        ["forecast_date", "euros_per_mwh", "origin_date", BLOCK],
        forecast_date=TimestampType(),
        origin_date=TimestampType(),
    ),
    time_column="forecast_date",
    key=("forecast_date",),
    measure="euros_per_mwh",
)

HIST_WEATHER = Feed(
    name="hist_weather",
    schema=build_schema(
        [
            TIME,
            "temperature",
            "dewpoint",
            "rain",
            "snowfall",
            "surface_pressure",
            "cloudcover_total",
            "cloudcover_low",
            "cloudcover_mid",
            "cloudcover_high",
            "windspeed_10m",
            "winddirection_10m",
            "shortwave_radiation",
            "direct_solar_radiation",
            "diffuse_radiation",
            "latitude",
            "longitude",
            BLOCK,
        ]
    ),
    time_column=TIME,
    key=("latitude", "longitude", TIME),
    measure="temperature",
)

FORECAST_WEATHER = Feed(
    name="forecast_weather",
    schema=build_schema(
        [
            "latitude",
            "longitude",
            "origin_datetime",
            "hours_ahead",
            "temperature",
            "dewpoint",
            "cloudcover_high",
            "cloudcover_low",
            "cloudcover_mid",
            "cloudcover_total",
            "_10_metre_u_wind_component",
            "_10_metre_v_wind_component",
            BLOCK,
            "forecast_datetime",
            "direct_solar_radiation",
            "surface_solar_radiation_downwards",
            "snowfall",
            "total_precipitation",
        ]
    ),
    time_column="forecast_datetime",
    key=("latitude", "longitude", "origin_datetime", "forecast_datetime"),
    measure="temperature",
)

FEEDS = (
    METER_READINGS,
    CLIENT_CAPACITY,
    GAS_PRICE,
    ELECTRICITY,
    HIST_WEATHER,
    FORECAST_WEATHER,
)

STATIONS = Table(
    "stations", build_schema(["row_index", "county", "longitude", "latitude"])
)
METER_CSV_LINES = Table(
    "meter_csv_lines", build_schema(["file_name", "line_no", "line_text"])
)
