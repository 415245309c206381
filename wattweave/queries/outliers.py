"""Queries for outlier detection and normal consumption limits."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.columns import CONDITIONS
from wattweave.operators import outliers
from wattweave.queries import sql
from wattweave.queries.inputs import read_analysis_by_area, read_current_readings
from wattweave.queries.tables import ANALYSIS_TABLE_SQL


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are z-score outliers within their series."""
    return (
        outliers.with_z_scores(read_current_readings(spark, data_dir))
        .filter("is_outlier")
        .drop("is_outlier")
    )


ZSCORE_OUTLIERS_SQL = f"""
SELECT {sql.KEY}, target, (target - avg(target) OVER series) / stddev_pop(target) OVER series AS z_score
FROM ({sql.READINGS}) WINDOW series AS (PARTITION BY {sql.SERIES})
QUALIFY min(target) OVER series < max(target) OVER series AND abs(z_score) > 2.5
"""


def lof_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor (LOF) of every hour from its condition columns."""
    return outliers.with_outlier_factors(read_analysis_by_area(spark, data_dir))


LOF_OUTLIERS_SQL = f"""
WITH points AS MATERIALIZED (SELECT {sql.KEY}, {", ".join(CONDITIONS)} FROM ({ANALYSIS_TABLE_SQL})),
pairs AS (
    SELECT {sql.SERIES}, p.datetime, o.datetime AS other,
           sqrt({sql.format_each("(p.{0} - o.{0}) * (p.{0} - o.{0})", CONDITIONS, " + ")}) AS distance
    FROM points p JOIN points o USING ({sql.SERIES}) WHERE p.datetime <> o.datetime
),
edges AS MATERIALIZED (
    SELECT {sql.KEY}, unnest(min({{'tie': round(distance, 9), 'other': other, 'distance': distance}}, 5),
                             recursive := true)
    FROM pairs GROUP BY {sql.KEY}
),
radii AS (SELECT {sql.SERIES}, datetime AS other, max(distance) AS radius FROM edges GROUP BY ALL),
densities AS (
    SELECT {sql.KEY}, 1 / (1e-10 + avg(greatest(radius, distance))) AS density
    FROM edges JOIN radii USING ({sql.SERIES}, other) GROUP BY ALL
),
surroundings AS (
    SELECT {sql.KEY}, avg(density) AS around
    FROM edges JOIN (SELECT * RENAME (datetime AS other) FROM densities) USING ({sql.SERIES}, other) GROUP BY ALL
)
SELECT {sql.KEY}, around / density AS lof, coalesce(lof > 1.5, false) AS is_outlier
FROM points LEFT JOIN densities USING ({sql.KEY}) LEFT JOIN surroundings USING ({sql.KEY})
"""


def outlier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of z-score and LOF outliers in each series, to identify faulty units."""
    return outliers.outlier_shares(
        outliers.with_z_scores(read_current_readings(spark, data_dir)),
        lof_outliers(spark, data_dir),
    )


OUTLIER_SHARES_SQL = f"""
SELECT {sql.SERIES}, n_readings, coalesce(far, 0) AS n_zscore, n_zscore / n_readings AS zscore_share,
       coalesce(scored, 0) AS n_lof_rows, coalesce(sparse, 0) AS n_lof, sparse / scored AS lof_share
FROM (SELECT {sql.SERIES}, count(*) AS n_readings FROM ({sql.READINGS}) GROUP BY ALL)
LEFT JOIN (SELECT {sql.SERIES}, count(*) AS far FROM ({ZSCORE_OUTLIERS_SQL}) GROUP BY ALL) USING ({sql.SERIES})
LEFT JOIN (
    SELECT {sql.SERIES}, count(*) AS scored, count(*) FILTER (is_outlier) AS sparse
    FROM ({LOF_OUTLIERS_SQL}) GROUP BY ALL
) USING ({sql.SERIES})
"""


def iterated_consumption_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's normal consumption limits by iteratively removing outliers (sigma clipping)."""
    return outliers.iterated_limits(read_current_readings(spark, data_dir))


ITERATED_CONSUMPTION_LIMITS_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT prediction_unit_id, count(*) AS n_readings, 0 AS n_rounds, list(target) AS kept
    FROM ({sql.READINGS}) WHERE is_consumption = 1 GROUP BY 1
    UNION ALL
    SELECT prediction_unit_id, n_readings, n_rounds + 1, [x FOR x IN kept IF abs(x - mean) <= 2.5 * spread] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(inside) < len(kept)
)
SELECT prediction_unit_id, n_readings, len(kept) AS n_kept, n_rounds,
       {sql.denoised("list_avg(kept)")} AS mean_target, {sql.denoised("list_stddev_pop(kept)")} AS std_target,
       mean_target - 2.5 * std_target AS lower_limit, mean_target + 2.5 * std_target AS upper_limit
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY prediction_unit_id)
"""
