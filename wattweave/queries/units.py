"""Summary queries by unit, contract type and county."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.operators import enrich, units
from wattweave.queries import sql
from wattweave.queries.inputs import read_current_readings, read_raw_readings
from wattweave.queries.tables import WITH_CAPACITY
from wattweave.queries.weather import COUNTY_CLIMATE_SQL, county_climate
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.schemas import CLIENT_CAPACITY


def unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's counties, business flag, contract type and time range of readings."""
    return units.unit_profiles(read_current_readings(spark, data_dir))


UNIT_PROFILE_SQL = f"""
SELECT prediction_unit_id, list_sort(list(DISTINCT county)) AS counties, count(DISTINCT county) AS number_counties,
       if(arg_min(is_business, row_id) = 1, 'yes', 'no') AS business,
       arg_min({sql.PRODUCT_LABEL}, row_id) AS product_label,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime, count(*) AS n_readings
FROM ({sql.READINGS}) GROUP BY 1
"""


def active_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, first-seen and last-seen units per day."""
    return units.active_units(read_raw_readings(spark, data_dir))


ACTIVE_UNIT_COUNTS_SQL = """
WITH active AS (SELECT DISTINCT prediction_unit_id, datetime::DATE AS reading_day FROM meter_readings),
lives AS (SELECT min(reading_day) AS first_day, max(reading_day) AS last_day FROM active GROUP BY prediction_unit_id)
SELECT reading_day, count(*) AS n_units,
       (SELECT count(*) FROM lives WHERE first_day = reading_day) AS n_first,
       (SELECT count(*) FROM lives WHERE last_day = reading_day) AS n_last,
       (SELECT count(*) FROM lives WHERE first_day <= reading_day) AS n_units_so_far
FROM active GROUP BY 1
"""


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of units and readings per day."""
    return units.estimated_active_units(read_raw_readings(spark, data_dir))


def product_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contract types by total energy, separately for consumption and production."""
    return units.product_ranking(read_current_readings(spark, data_dir))


PRODUCT_TYPE_RANKING_SQL = f"""
SELECT is_consumption, {sql.PRODUCT_LABEL} AS product_label, fsum(target) AS total_energy,
       count(DISTINCT prediction_unit_id) AS n_units, count(*) AS n_readings,
       rank() OVER (PARTITION BY is_consumption ORDER BY total_energy DESC)::INT AS energy_rank
FROM ({sql.READINGS}) GROUP BY 1, 2
"""


def product_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-of-day consumption and production profiles per contract type and flag the peak hours."""
    return units.load_profiles(read_current_readings(spark, data_dir))


PRODUCT_LOAD_PROFILE_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY product_label, is_business, is_consumption ORDER BY round(mean_target, 6) DESC, hour
) = 1 AS is_peak
FROM (
    SELECT {sql.PRODUCT_LABEL} AS product_label, is_business, is_consumption, hour(datetime)::INT AS hour,
           count(*) AS n_readings, {sql.denoised("avg(target)")} AS mean_target, max(target) AS max_target
    FROM ({sql.READINGS}) GROUP BY 1, 2, 3, 4
)
"""


def county_solar_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by production per installed kilowatt, to assess their suitability for solar."""
    enriched_df = enrich.with_capacity(
        read_current_readings(spark, data_dir),
        ParquetSource(spark, data_dir).read(CLIENT_CAPACITY),
    )
    return units.solar_yields(enriched_df, county_climate(spark, data_dir))


COUNTY_SOLAR_YIELD_SQL = f"""
WITH yields AS (
    SELECT county, year(datetime)::INT AS year, month(datetime)::INT AS month, count(*) AS n_readings,
           sum(target) AS production, sum(target) / sum(installed_capacity) AS yield_per_kw
    FROM ({WITH_CAPACITY.format(sql.READINGS)}) WHERE is_consumption = 0 AND installed_capacity > 0 GROUP BY 1, 2, 3
)
SELECT yields.*, rank() OVER (PARTITION BY year, month ORDER BY round(yield_per_kw, 9) DESC) AS yield_rank,
       direct_solar_radiation, cloudcover_total
FROM yields LEFT JOIN ({COUNTY_CLIMATE_SQL}) USING (county, year, month)
"""
