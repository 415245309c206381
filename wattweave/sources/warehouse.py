"""The tables, models and stream state that jobs store under a single warehouse root."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from wattweave.columns import (
    ANALYSIS_COLUMNS,
    COUNTY_WEATHER,
    LAGS,
    MODEL_COLUMNS,
    PREDICTION,
    READING_COLUMNS,
    READING_KEY,
    SEGMENT_KEY,
    TARGET,
    TIME,
    UNIT,
)
from wattweave.period import Period
from wattweave.sources.base import Source
from wattweave.sources.folders import Folder, VersionedFolder
from wattweave.sources.schemas import (
    FEEDS,
    STATIONS,
    Feed,
    KeyedTable,
    Table,
    TimeSeriesTable,
    build_schema,
)
from wattweave.sources.scratch import allocate_scratch_folder
from wattweave.sources.tables import AppendTable, DayPartitionedTable, SnapshotTable

_COUNT = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _time_series_table(
    name: str, time_column: str, columns: Iterable[str], **type_overrides: DataType
) -> TimeSeriesTable:
    return TimeSeriesTable(
        name,
        build_schema(columns, **type_overrides, **{time_column: _TIME}),
        time_column,
    )


def _keyed_table(
    name: str, key: tuple[str, ...], columns: Iterable[str], **type_overrides: DataType
) -> KeyedTable:
    """Define a keyed table, using the last column of `key` as its time column."""
    return KeyedTable(
        name,
        _time_series_table(name, key[-1], columns, **type_overrides).schema,
        key[-1],
        key,
    )


MODELS = "models"
DAY_AHEAD_MODELS = "day_ahead_models"
ANALYSIS = Table("analysis", build_schema(ANALYSIS_COLUMNS))
TRAINING = Table("training", build_schema(MODEL_COLUMNS))

CURRENT_READINGS = replace(
    _keyed_table("current_readings", READING_KEY, READING_COLUMNS), rising="row_id"
)
LAG_ROWS = _keyed_table("lag_rows", READING_KEY, [*READING_KEY, TARGET, *LAGS])
# The feature table: the 42 columns of scored model input, plus the unit and time that identify a row. Rows
# seeded from a file have no unit and are identified by their segment key.
SCORED_FEATURES = _keyed_table(
    "scored_features",
    (*SEGMENT_KEY, *READING_KEY),
    [UNIT, TIME, *MODEL_COLUMNS, PREDICTION],
)
DAY_AHEAD_FORECASTS = _keyed_table(
    "day_ahead_forecasts",
    READING_KEY,
    [*READING_KEY, *SEGMENT_KEY, "target_mean", "source", "forecast"],
    source=_TEXT,
)

HOURLY_MARGINS = _keyed_table(
    "hourly_margins",
    (UNIT, TIME),
    [UNIT, TIME, "consumption", "production", "margin", "is_deficit"],
    is_deficit=BooleanType(),
)
COUNTY_WEATHER_MEANS = _keyed_table(
    "county_weather",
    ("county", "hour_start"),
    ["county", "hour_start", "n_rows", *COUNTY_WEATHER],
    n_rows=_COUNT,
)
HALF_DAY_ALERTS = _keyed_table(
    "half_day_alerts",
    (UNIT, "half_start"),
    [UNIT, "half_start", "n_readings", "consumption", "production", "balance"],
    n_readings=_COUNT,
)
CONSUMPTION_LIMITS = Table(
    "consumption_limits",
    build_schema([UNIT, "mean_target", "std_target", "upper_limit"]),
)
CONSUMPTION_ALERTS = _time_series_table(
    "consumption_alerts", TIME, ["row_id", UNIT, TIME, TARGET, "upper_limit", "z_score"]
)

_CYCLE_METRIC_TYPES = {
    "load_status": _TEXT,
    "feed_rows_loaded": _COUNT,
    "readings_loaded": _COUNT,
    "features_status": _TEXT,
    "scoring_status": _TEXT,
    "consumption_scored": _COUNT,
    "production_scored": _COUNT,
    "write_status": _TEXT,
    "rows_written": _COUNT,
}
CYCLE_REPORT = _keyed_table(
    "cycle_report",
    ("working_hour",),
    ["working_hour", *_CYCLE_METRIC_TYPES],
    **_CYCLE_METRIC_TYPES,
)
_STAGE_METRIC_TYPES = {
    "run_no": IntegerType(),
    "stage": _TEXT,
    "status": _TEXT,
    "n_rows": _COUNT,
    "stored_rows": _COUNT,
}
STAGE_REPORT = _time_series_table(
    "stage_report",
    "working_hour",
    ["run_no", "stage", "working_hour", "status", "n_rows", "stored_rows"],
    **_STAGE_METRIC_TYPES,
)

MUTABLE_TABLES = (
    CURRENT_READINGS,
    LAG_ROWS,
    SCORED_FEATURES,
    DAY_AHEAD_FORECASTS,
    HOURLY_MARGINS,
    COUNTY_WEATHER_MEANS,
    HALF_DAY_ALERTS,
    CYCLE_REPORT,
)


class Warehouse(Source):
    """Storage for ingested feeds and the tables and models derived from them. Usable as a `Source` for any plan."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared checkpoint folder, removed when its scratch scope or the process exits."""
        return cls(spark, allocate_scratch_folder(spark, "warehouse").path)

    def append_table(self, table: TimeSeriesTable) -> AppendTable:
        return AppendTable(self.root / table.name, table)

    def day_table(self, table: KeyedTable) -> DayPartitionedTable:
        return DayPartitionedTable(self.root / table.name, table)

    def snapshot_table(self, table: Table) -> SnapshotTable:
        return SnapshotTable(self.root / table.name, table.schema)

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.root / name)

    def stream_state(self, stream_name: str) -> "Warehouse":
        """Return an isolated namespace for a stream's state, so streams sharing a warehouse avoid write conflicts."""
        return Warehouse(self.spark, f"{self.root.path}/streams/{stream_name}")

    def create_feed_tables(self) -> None:
        for feed in FEEDS:
            self.append_table(feed).create()

    def _input(self, table: Table) -> AppendTable | SnapshotTable:
        return (
            self.snapshot_table(table)
            if table == STATIONS
            else self.append_table(table)
        )

    def has(self, table: Table) -> bool:
        return self._input(table).exists()

    def read(self, table: Table) -> DataFrame:
        return self._input(table).read()

    def read_period(self, feed: Feed, period: Period | None) -> DataFrame:
        return self.append_table(feed).read(period)
