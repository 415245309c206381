"""Queries on the conditions associated with profitable, deficit and consumption-outlier hours."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.columns import CONDITIONS, CONSUMPTION
from wattweave.operators import conditions
from wattweave.queries import sql
from wattweave.queries.economics import MARGIN_COST, MARGIN_REVENUE
from wattweave.queries.inputs import read_analysis_by_area, read_analysis_by_hour
from wattweave.queries.tables import ANALYSIS_TABLE_SQL

_CONDITION_COLUMNS = ", ".join(CONDITIONS)
_UNIT_HOURS_CTES = f"""
WITH analysis AS MATERIALIZED ({ANALYSIS_TABLE_SQL}),
pairs AS (
    SELECT prediction_unit_id, datetime, p.target AS production, p.target <= c.target AS is_deficit,
           {sql.denoised(f"{MARGIN_REVENUE} - {MARGIN_COST}")} AS gain
    FROM analysis c JOIN analysis p USING (prediction_unit_id, datetime)
    WHERE c.is_consumption = 1 AND p.is_consumption = 0
),
kinds AS (
    SELECT prediction_unit_id, datetime, 'profitable' AS kind FROM pairs WHERE gain > 0
    UNION ALL SELECT prediction_unit_id, datetime, 'deficit' FROM pairs WHERE is_deficit
    UNION ALL SELECT prediction_unit_id, datetime, 'outlier' FROM analysis WHERE is_consumption = 1
    WINDOW unit AS (PARTITION BY prediction_unit_id)
    QUALIFY min(target) OVER unit < max(target) OVER unit
        AND abs(target - avg(target) OVER unit) > 2.5 * stddev_pop(target) OVER unit
)
"""


def profitable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a unit's revenue exceeds its cost, with their conditions."""
    return conditions.profitable_hours(read_analysis_by_hour(spark, data_dir))


PROFITABLE_HOURS_SQL = f"""{_UNIT_HOURS_CTES}
SELECT {sql.KEY}, gain AS margin, {_CONDITION_COLUMNS}
FROM analysis JOIN pairs USING (prediction_unit_id, datetime) WHERE gain > 0
"""


def deficit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a unit's production does not exceed its consumption, with their conditions."""
    return conditions.deficit_hours(read_analysis_by_hour(spark, data_dir))


DEFICIT_HOURS_SQL = f"""{_UNIT_HOURS_CTES}
SELECT prediction_unit_id, datetime, production, {_CONDITION_COLUMNS}
FROM analysis JOIN pairs USING (prediction_unit_id, datetime) WHERE is_deficit AND is_consumption = 1
"""


def condition_series(
    spark: SparkSession, data_dir: str, flow: int = CONSUMPTION
) -> DataFrame:
    """Return the conditions of each unit's profitable, outlier and deficit hours as time series for plotting."""
    return conditions.condition_series(read_analysis_by_area(spark, data_dir), flow)


CONDITION_SERIES_SQL = f"""{_UNIT_HOURS_CTES}
SELECT prediction_unit_id, kind,
       row_number() OVER (PARTITION BY prediction_unit_id, kind ORDER BY datetime, is_consumption DESC) AS point_no,
       is_consumption, datetime, {_CONDITION_COLUMNS}
FROM analysis JOIN kinds USING (prediction_unit_id, datetime) WHERE is_consumption = 1 OR kind = 'profitable'
"""


def condition_means(
    spark: SparkSession, data_dir: str, flow: int = CONSUMPTION
) -> DataFrame:
    """Compute the mean conditions of each unit's profitable, outlier and deficit hours."""
    return conditions.condition_means(read_analysis_by_area(spark, data_dir), flow)


CONDITION_MEANS_SQL = f"""{_UNIT_HOURS_CTES}
SELECT prediction_unit_id, kind, count(*) AS n_hours, {sql.format_each(sql.denoised("avg({0})") + " AS {0}", CONDITIONS)}
FROM analysis JOIN kinds USING (prediction_unit_id, datetime) WHERE is_consumption = 1 GROUP BY 1, 2
"""
