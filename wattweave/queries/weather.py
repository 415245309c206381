"""Queries on observed and forecast weather at station, county and national level."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.columns import BLOCK, COUNTY_WEATHER, NATIONAL_WEATHER, TIME, WEATHER
from wattweave.operators import weather
from wattweave.plans.analysis import compute_observed_totals, read_observed_weather
from wattweave.plans.features import compute_forecast_totals
from wattweave.queries import sql
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.schemas import FORECAST_WEATHER, HIST_WEATHER, STATIONS

_GRID = "round_even(longitude * 10, 0)::BIGINT AS lon_tenths, round_even(latitude * 10, 0)::BIGINT AS lat_tenths"
_IS_COMPLETE = sql.format_each("{0} IS NOT NULL", WEATHER, " AND ")
_STATION_POINTS = (
    f"SELECT {_GRID}, arg_min(county, row_index) AS county FROM stations GROUP BY ALL"
)
_USABLE_WEATHER_TEMPLATE = f"""
SELECT * FROM (SELECT *, {_GRID} FROM {{0}} WHERE {_IS_COMPLETE})
JOIN ({_STATION_POINTS}) USING (lon_tenths, lat_tenths)
"""
USABLE_OBSERVATIONS = _USABLE_WEATHER_TEMPLATE.format("hist_weather")
USABLE_FORECASTS = _USABLE_WEATHER_TEMPLATE.format("forecast_weather")
MEANS = sql.format_each(sql.denoised("avg({0})") + " AS {0}", WEATHER)
NATIONAL_MEANS = sql.format_each(
    sql.denoised("avg({0})") + " AS {0}_hist_mean", WEATHER
)
COUNTY_MEANS = sql.format_each(
    sql.denoised("avg({0})") + " AS {0}_hist_mean_by_county", WEATHER
)
_AVAILABLE_BLOCKS = "SELECT DISTINCT datetime AS hour_start, data_block_id FROM usable"


def mapped_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather observations that match a station and have all core measures, with their county."""
    return read_observed_weather(ParquetSource(spark, data_dir)).select(
        "county", TIME, BLOCK, *WEATHER
    )


MAPPED_WEATHER_SQL = f"SELECT county, datetime, data_block_id, {', '.join(WEATHER)} FROM ({USABLE_OBSERVATIONS})"


def national_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly observed means over all stations, repeated for each data block that contains the hour."""
    totals_df = compute_observed_totals(ParquetSource(spark, data_dir))
    means_df = weather.with_blocks(weather.compute_national_means(totals_df), totals_df)
    return means_df.select("hour_start", BLOCK, "hour", *NATIONAL_WEATHER)


NATIONAL_WEATHER_SQL = f"""
WITH usable AS ({USABLE_OBSERVATIONS})
SELECT hour_start, data_block_id, hour(hour_start)::INT AS hour, {", ".join(NATIONAL_WEATHER)}
FROM (SELECT date_trunc('hour', datetime) AS hour_start, {NATIONAL_MEANS} FROM usable GROUP BY 1)
LEFT JOIN ({_AVAILABLE_BLOCKS}) USING (hour_start)
"""


def county_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly observed means per county, repeated for each data block that contains the hour."""
    totals_df = compute_observed_totals(ParquetSource(spark, data_dir))
    means_df = weather.with_blocks(weather.compute_county_means(totals_df), totals_df)
    return means_df.select("county", "hour_start", BLOCK, "hour", *COUNTY_WEATHER)


COUNTY_WEATHER_SQL = f"""
WITH usable AS ({USABLE_OBSERVATIONS})
SELECT county, hour_start, data_block_id, hour(hour_start)::INT AS hour, {", ".join(COUNTY_WEATHER)}
FROM (SELECT county, date_trunc('hour', datetime) AS hour_start, {COUNTY_MEANS} FROM usable GROUP BY 1, 2)
LEFT JOIN ({_AVAILABLE_BLOCKS}) USING (hour_start)
"""


def forecast_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the county and national means over all forecast runs, as used for scoring."""
    return weather.compute_forecast_means(
        compute_forecast_totals(ParquetSource(spark, data_dir))
    )


FORECAST_WEATHER_MEANS_SQL = f"""
WITH usable AS ({USABLE_FORECASTS})
SELECT county, forecast_datetime, data_block_id, n_county_rows, {", ".join(NATIONAL_WEATHER + COUNTY_WEATHER)}
FROM (SELECT county, forecast_datetime, count(*) AS n_county_rows, {COUNTY_MEANS} FROM usable GROUP BY 1, 2)
JOIN (SELECT forecast_datetime, {NATIONAL_MEANS} FROM usable GROUP BY 1) USING (forecast_datetime)
JOIN (SELECT DISTINCT forecast_datetime, data_block_id FROM usable) USING (forecast_datetime)
"""


def county_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly weather means per county, for comparison across counties and years."""
    return weather.compute_county_climate(
        read_observed_weather(ParquetSource(spark, data_dir))
    )


COUNTY_CLIMATE_SQL = f"""
SELECT county, year(datetime)::INT AS year, month(datetime)::INT AS month, count(*) AS n_rows,
       count(DISTINCT (lon_tenths, lat_tenths)) AS n_stations, {MEANS}
FROM ({USABLE_OBSERVATIONS}) GROUP BY 1, 2, 3
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grid point's county mapping and observation counts, including stations with no data."""
    source = ParquetSource(spark, data_dir)
    return weather.compute_station_coverage(
        source.read(HIST_WEATHER), source.read(STATIONS)
    )


STATION_COVERAGE_SQL = f"""
WITH points AS (
    SELECT {_GRID}, count(*) AS n, count(*) FILTER ({_IS_COMPLETE}) AS complete,
           count(DISTINCT date_trunc('hour', datetime)) FILTER ({_IS_COMPLETE}) AS complete_hours
    FROM hist_weather GROUP BY 1, 2
)
SELECT lon_tenths, lat_tenths, county,
       CASE WHEN county IS NULL THEN 'unmapped' WHEN n IS NULL THEN 'silent' ELSE 'mapped' END AS status,
       coalesce(n, 0) AS n_rows, coalesce(complete, 0) AS n_complete, coalesce(complete_hours, 0) AS n_hours
FROM points FULL JOIN ({_STATION_POINTS}) USING (lon_tenths, lat_tenths)
"""


def forecast_weather_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and MAE of forecasts (used for scoring) against observations (used for training)."""
    source = ParquetSource(spark, data_dir)
    return weather.compute_forecast_error(
        source.read(FORECAST_WEATHER), read_observed_weather(source)
    )


_MEASURE_PAIRS = "SELECT hours_ahead, '{0}' AS measure, {0} AS forecast, {0}_hist_mean AS observed FROM pairs"
FORECAST_WEATHER_ERROR_SQL = f"""
WITH observed AS (
    SELECT lon_tenths, lat_tenths, date_trunc('hour', datetime) AS forecast_datetime, {NATIONAL_MEANS}
    FROM ({USABLE_OBSERVATIONS}) GROUP BY 1, 2, 3
),
pairs AS (SELECT * FROM ({USABLE_FORECASTS}) JOIN observed USING (lon_tenths, lat_tenths, forecast_datetime))
SELECT hours_ahead, measure, count(*) AS n_pairs,
       {sql.denoised("avg(forecast)")} AS mean_forecast, {sql.denoised("avg(observed)")} AS mean_observed,
       {sql.denoised("avg(forecast - observed)")} AS bias, {sql.denoised("avg(abs(forecast - observed))")} AS mae
FROM ({sql.format_each(_MEASURE_PAIRS, WEATHER, " UNION ALL ")}) GROUP BY 1, 2
"""
