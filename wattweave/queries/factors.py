"""Queries on the factors that influence each unit's consumption and production."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.columns import CONSUMPTION, FACTORS
from wattweave.operators import factors
from wattweave.queries import sql
from wattweave.queries.inputs import read_analysis_by_area
from wattweave.queries.tables import ANALYSIS_TABLE_SQL

FACTOR_VALUES = f"""
SELECT {sql.KEY}, year, target, unnest({list(FACTORS)}) AS factor,
       unnest([{sql.format_each("{0}::DOUBLE", FACTORS)}]) AS factor_value
FROM ({ANALYSIS_TABLE_SQL})
"""


def factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each series with its capacity and weather factors."""
    return factors.correlations(read_analysis_by_area(spark, data_dir))


FACTOR_CORRELATION_SQL = f"""
SELECT {sql.SERIES}, factor, count(*) AS n_rows,
       CASE WHEN min(target) < max(target) AND min(factor_value) < max(factor_value)
            THEN {sql.denoised("corr(target, factor_value)")} END AS correlation
FROM ({FACTOR_VALUES}) GROUP BY 1, 2, 3
"""


def factor_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests comparing the mean of each series with the mean of each factor."""
    return factors.mean_tests(read_analysis_by_area(spark, data_dir))


def important_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven factors for each series by absolute correlation."""
    return factors.strongest_factors(factor_correlation(spark, data_dir))


IMPORTANT_FACTORS_SQL = f"""
SELECT {sql.SERIES},
       row_number() OVER (PARTITION BY {sql.SERIES} ORDER BY round(abs(correlation), 6) DESC, factor)::INT
           AS factor_rank,
       factor, correlation
FROM ({FACTOR_CORRELATION_SQL}) WHERE correlation IS NOT NULL QUALIFY factor_rank <= 7
"""


def factor_series(
    spark: SparkSession, data_dir: str, flow: int = CONSUMPTION
) -> DataFrame:
    """Return the given flow's target and factor time series per unit and year, for plotting."""
    return factors.factor_series(read_analysis_by_area(spark, data_dir), flow)


FACTOR_SERIES_SQL = f"""
SELECT prediction_unit_id, factor, datetime, year,
       row_number() OVER (PARTITION BY prediction_unit_id, year, factor ORDER BY datetime) AS point_no,
       target, factor_value
FROM ({FACTOR_VALUES}) WHERE is_consumption = 1
"""
