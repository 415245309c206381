"""Queries on the distribution of consumption and production."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.operators import distribution
from wattweave.queries import sql
from wattweave.queries.inputs import read_current_readings, read_raw_readings


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each series."""
    return distribution.summarize_series(read_current_readings(spark, data_dir))


TARGET_SUMMARY_SQL = f"""
SELECT {sql.SERIES}, count(*) AS n_readings, {sql.denoised("avg(target)")} AS mean_target,
       {sql.denoised("stddev_samp(target)")} AS std_target, min(target) AS min_target,
       {sql.format_each(sql.denoised("quantile_cont(target, 0.{0})") + " AS q{0}", (25, 50, 75))}, max(target) AS max_target
FROM ({sql.READINGS}) GROUP BY 1, 2
"""


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram for each series, deriving the bin count from its data."""
    return distribution.compute_histogram(read_current_readings(spark, data_dir))


TARGET_HISTOGRAM_SQL = f"""
WITH readings AS ({sql.READINGS}),
frames AS (
    SELECT {sql.SERIES}, count(*) AS n,
           2 * (quantile_cont(target, 0.75) - quantile_cont(target, 0.25)) / pow(n, 1 / 3) AS h,
           least(50, if(h = 0, floor(sqrt(n)), ceil((max(target) - min(target)) / h)))::INT AS n_bins,
           if(min(target) = max(target), 0.5, 0) AS pad, min(target) - pad AS lo, max(target) + pad AS hi
    FROM readings GROUP BY 1, 2
),
counts AS (
    SELECT {sql.SERIES}, least(floor((target - lo) * n_bins / (hi - lo)), n_bins - 1)::INT AS bin, count(*) AS filled
    FROM readings JOIN frames USING ({sql.SERIES}) GROUP BY ALL
)
SELECT {sql.SERIES}, bin, n_bins, {sql.denoised("lo + (hi - lo) * bin / n_bins")} AS bin_low,
       {sql.denoised("lo + (hi - lo) * (bin + 1) / n_bins")} AS bin_high,
       coalesce(filled, 0) AS n_readings, n_readings / (n * (hi - lo) / n_bins) AS density
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM frames) LEFT JOIN counts USING ({sql.SERIES}, bin)
"""


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each series."""
    return distribution.estimate_density_curves(read_current_readings(spark, data_dir))


TARGET_DENSITY_SQL = f"""
WITH readings AS ({sql.READINGS}),
frames AS (
    SELECT {sql.SERIES}, stddev_samp(target) * pow(count(*), -0.2) AS h,
           min(target) - 3 * h AS lo, max(target) + 3 * h AS hi
    FROM readings GROUP BY 1, 2 HAVING min(target) < max(target)
),
grid AS (SELECT *, lo + (hi - lo) * point_no / 99 AS at_x FROM frames, (SELECT range::INT AS point_no FROM range(100)))
SELECT {sql.SERIES}, point_no, {sql.denoised("at_x")} AS x,
       {sql.denoised("avg(exp(-pow((at_x - target) / h, 2) / 2)) / (h * sqrt(2 * pi()))")} AS density, h AS bandwidth
FROM grid JOIN readings USING ({sql.SERIES}) GROUP BY {sql.SERIES}, point_no, at_x, h
"""


def target_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal Q-Q plot points and fitted line for each series."""
    return distribution.compute_normal_qq(read_current_readings(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unit's peak consumption and production hours."""
    return distribution.find_peaks(read_current_readings(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT {sql.SERIES}, min(datetime) AS peak_datetime, target AS peak_target, count(*) AS n_peak_hours
FROM (SELECT * FROM ({sql.READINGS}) QUALIFY target = max(target) OVER (PARTITION BY {sql.SERIES})) GROUP BY ALL
"""


def approx_county_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw meter readings per county and flow."""
    return distribution.estimate_county_quartiles(read_raw_readings(spark, data_dir))


def approx_product_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the log target per contract type, to evaluate the log transform."""
    return distribution.estimate_product_log_density(
        read_current_readings(spark, data_dir)
    )
