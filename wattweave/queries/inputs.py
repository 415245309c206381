"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.operators.readings import current_readings
from wattweave.plans.analysis import (
    build_analysis_by_area,
    build_analysis_by_hour,
    build_analysis_by_unit,
    build_analysis_table,
)
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.schemas import METER_READINGS

# Exclusive end year for the built-in analyses. Jobs and plans have no cutoff of their own.
STUDY_END_YEAR = 2023


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter readings, including duplicates, corrections and null targets."""
    return ParquetSource(spark, data_dir).read(METER_READINGS)


def read_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null reading for each unit, flow and hour."""
    return current_readings(read_raw_readings(spark, data_dir))


def read_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table as a lazy plan, so Spark can prune the columns a query does not need."""
    return build_analysis_table(ParquetSource(spark, data_dir), STUDY_END_YEAR)


def read_analysis_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table partitioned for area-aware operators that process whole units."""
    return build_analysis_by_area(ParquetSource(spark, data_dir), STUDY_END_YEAR)


def read_analysis_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table partitioned for operations per unit and hour."""
    return build_analysis_by_hour(ParquetSource(spark, data_dir), STUDY_END_YEAR)


def read_analysis_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table partitioned for per-series operations."""
    return build_analysis_by_unit(ParquetSource(spark, data_dir), STUDY_END_YEAR)
