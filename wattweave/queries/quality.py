"""Data quality queries for feed completeness, uniqueness and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.columns import FEED_COLUMNS
from wattweave.operators import quality
from wattweave.operators.joins import union_all
from wattweave.queries import sql
from wattweave.queries.inputs import read_raw_readings
from wattweave.queries.tables import READINGS_WITH_FEEDS_SQL, readings_with_feeds
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.schemas import FEEDS, STATIONS


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, data type and null count of every column in every input table."""
    source = ParquetSource(spark, data_dir)
    return union_all(
        quality.null_profile(table, source.read(table)) for table in (*FEEDS, STATIONS)
    )


FEED_NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS n_rows, count(*) - count({field.name}) AS n_null, count({field.name}) AS n_filled
    FROM {table.name}
    """ for table in (*FEEDS, STATIONS) for field in table.schema)


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed's natural key for duplicates and conflicting versions."""
    source = ParquetSource(spark, data_dir)
    return union_all(quality.key_audit(feed, source.read(feed)) for feed in FEEDS)


FEED_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(versions), 0)::BIGINT AS n_distinct_rows, count(*) AS n_keys,
           count(*) FILTER (versions > 1) AS n_conflict_keys, coalesce(max(n), 0) AS max_rows_per_key
    FROM (SELECT count(*) AS n, count(DISTINCT whole) AS versions FROM {feed.name} whole GROUP BY {", ".join(feed.key)})
    """ for feed in FEEDS)


def feed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and control totals per feed and day for load reconciliation."""
    source = ParquetSource(spark, data_dir)
    return union_all(quality.daily_totals(feed, source.read(feed)) for feed in FEEDS)


FEED_DAILY_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, {feed.time_column}::DATE AS feed_day, count(*) AS n_rows,
           count({feed.measure}) AS n_values, coalesce(sum(abs({feed.measure})), 0) AS abs_sum
    FROM {feed.name} GROUP BY 2
    """ for feed in FEEDS)


def empty_feed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which the hourly load would find no rows for a feed."""
    source = ParquetSource(spark, data_dir)
    return quality.empty_slices({feed: source.read(feed) for feed in FEEDS})


_EMPTY_SLICES = " UNION ALL ".join(f"""
    SELECT working_hour, '{feed.name}' AS feed FROM hours
    WHERE (hour(working_hour) = 0 OR NOT {feed.is_daily})
      AND working_hour::TIMESTAMP NOT IN (SELECT {feed.time_column}::TIMESTAMP FROM {feed.name})
    """ for feed in FEEDS)
EMPTY_FEED_SLICES_SQL = f"""
WITH hours AS (
    SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS working_hour FROM meter_readings
)
{_EMPTY_SLICES}
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing hours in each series. These gaps break lags and consumption-production pairing."""
    return quality.reading_gaps(read_raw_readings(spark, data_dir))


READING_GAPS_SQL = f"""
WITH gaps AS (
    SELECT {sql.SERIES}, datetime + INTERVAL 1 HOUR AS gap_start,
           lead(datetime) OVER (PARTITION BY {sql.SERIES} ORDER BY datetime) - INTERVAL 1 HOUR AS gap_end
    FROM ({sql.READINGS}) QUALIFY gap_start <= gap_end
)
SELECT g.*, ((epoch(gap_end) - epoch(gap_start)) / 3600 + 1)::BIGINT AS missing_hours,
       count(DISTINCT m.datetime) AS null_hours
FROM gaps g
LEFT JOIN (SELECT * FROM meter_readings WHERE target IS NULL) m ON m.prediction_unit_id = g.prediction_unit_id
    AND m.is_consumption = g.is_consumption AND m.datetime BETWEEN gap_start AND gap_end
GROUP BY ALL
"""


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving meter readings that a forward-only incremental load would miss."""
    return quality.late_rows(read_raw_readings(spark, data_dir))


LATE_READING_REPORT_SQL = f"""
SELECT row_id, {sql.KEY},
       max(datetime) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_time,
       ((epoch(feed_time) - epoch(datetime)) / 3600)::BIGINT AS hours_late,
       row_id > min(row_id) OVER (PARTITION BY {sql.KEY}) AS is_correction
FROM (SELECT DISTINCT row_id, {sql.KEY} FROM meter_readings)
QUALIFY feed_time > datetime
"""


def feed_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per county and day that are missing feed values and will be imputed or dropped."""
    return quality.join_coverage(readings_with_feeds(spark, data_dir))


FEED_JOIN_COVERAGE_SQL = f"""
SELECT county, datetime::DATE AS reading_day, count(*) AS n_readings,
       count(*) FILTER (eic_count IS NULL OR installed_capacity IS NULL) AS no_capacity,
       count(*) FILTER (lowest_price_per_mwh IS NULL OR highest_price_per_mwh IS NULL) AS no_gas,
       count(*) FILTER (euros_per_mwh IS NULL) AS no_electricity,
       count(*) FILTER (snowfall_hist_mean IS NULL) AS no_national_weather,
       count(*) FILTER (snowfall_hist_mean_by_county IS NULL) AS no_county_weather,
       count(*) FILTER ({sql.format_each("{0} IS NOT NULL", FEED_COLUMNS, " AND ")}) AS n_complete
FROM ({READINGS_WITH_FEEDS_SQL}) GROUP BY 1, 2
"""
