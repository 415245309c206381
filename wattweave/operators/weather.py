"""Aggregate grid-point weather to county and national means.

Station and county tables grow with the data, so Spark picks their join strategy by size. Only tables
with a few rows per calendar hour are explicitly broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.columns import BLOCK, COUNTY_WEATHER, NATIONAL_WEATHER, TIME, WEATHER
from wattweave.functions.clock import calendar_parts, floor_hour, hour_of_day
from wattweave.functions.energy import grid_key
from wattweave.functions.numeric import (
    all_not_null,
    denoise_columns,
    stable_mean,
    split_fixed_point,
    stable_quotient,
)
from wattweave.operators.joins import join_lookup

GRID_POINT = ("lon_tenths", "lat_tenths")


def _grid_key_columns() -> dict[str, Column]:
    return {"lon_tenths": grid_key("longitude"), "lat_tenths": grid_key("latitude")}


def _deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Keep the first county listed for each grid point, so duplicate entries cannot fan out joins."""
    grouped = stations.withColumns(_grid_key_columns()).groupBy(*GRID_POINT)
    return grouped.agg(F.min_by("county", "row_index").alias("county"))


def clean_weather(
    weather: DataFrame, stations: DataFrame, time_col: str = TIME
) -> DataFrame:
    """Keep complete rows that match a station, adding the county, `time_col` as datetime, and its hour."""
    keyed_df = weather.withColumns(
        {
            TIME: F.col(time_col),
            "hour_start": floor_hour(time_col),
            **_grid_key_columns(),
        }
    )
    required_cols = [*GRID_POINT, TIME, "hour_start", "hour", BLOCK, *WEATHER]
    complete_df = keyed_df.withColumn("hour", hour_of_day("hour_start")).filter(
        all_not_null(required_cols)
    )
    return join_lookup(
        complete_df, _deduplicate_stations(stations), GRID_POINT, "inner"
    ).select("county", *required_cols)


def compute_weather_means(
    cleaned_weather: DataFrame,
    by: Sequence[Column | str],
    output_cols: Sequence[str] = WEATHER,
) -> DataFrame:
    """Compute `n_rows` and the unweighted mean of each core measure as `output_cols`. Duplicate rows are included."""
    mean_exprs = (
        stable_mean(measure).alias(name)
        for measure, name in zip(WEATHER, output_cols, strict=True)
    )
    return (
        cleaned_weather.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *mean_exprs)
        .withColumns(denoise_columns(*output_cols))
    )


def compute_hourly_totals(cleaned_weather: DataFrame) -> DataFrame:
    """Pre-aggregate exact sums per county, hour and block, so hourly means and blocks need no further scan.

    The block is null for rows whose timestamp is not exactly on the hour.
    """
    sum_exprs = (
        F.expr(f"sum({part}) AS {m}_{n}")
        for m in WEATHER
        for n, part in enumerate(split_fixed_point(m))
    )
    block = F.when(F.col(TIME) == F.col("hour_start"), F.col(BLOCK)).alias(BLOCK)
    return cleaned_weather.groupBy("county", "hour_start", block).agg(
        F.count("*").alias("n"), *sum_exprs
    )


def _compute_pooled_means(
    totals: DataFrame, by: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    mean_exprs = (
        stable_quotient(f"{m}_0", f"{m}_1", "sum(n)").alias(name)
        for m, name in zip(WEATHER, output_cols, strict=True)
    )
    return (
        totals.groupBy(*by)
        .agg(F.sum("n").alias("n_rows"), *mean_exprs)
        .withColumns(denoise_columns(*output_cols))
    )


def compute_national_means(totals: DataFrame) -> DataFrame:
    """Compute hourly means over all stations from `compute_hourly_totals`, weighting counties by row count."""
    return _compute_pooled_means(totals, ["hour_start"], NATIONAL_WEATHER).drop(
        "n_rows"
    )


def compute_county_means(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute hourly means and `n_rows` for each county from `compute_hourly_totals`.

    `within` lists additional grouping columns, for totals that are replicated across their values.
    """
    return _compute_pooled_means(
        totals, ["county", "hour_start", *within], COUNTY_WEATHER
    )


def get_available_blocks(totals: DataFrame) -> DataFrame:
    """Return the distinct (hour, block) pairs for which any county has a row timestamped exactly on the hour."""
    return (
        totals.filter(F.col(BLOCK).isNotNull()).select("hour_start", BLOCK).distinct()
    )


def with_blocks(means: DataFrame, totals: DataFrame) -> DataFrame:
    """Explode hourly means to one row per available block (null if there is none) and add the hour of day."""
    # Joining one row per hour keeps Spark's size estimate close to that of the means.
    blocks_by_hour = (
        get_available_blocks(totals)
        .groupBy("hour_start")
        .agg(F.collect_list(BLOCK).alias("blocks"))
    )
    joined_df = means.join(
        F.broadcast(blocks_by_hour), "hour_start", "left"
    ).withColumn("hour", hour_of_day("hour_start"))
    return joined_df.select(
        *means.columns, F.explode_outer("blocks").alias(BLOCK), "hour"
    )


def compute_forecast_means(totals: DataFrame) -> DataFrame:
    """Compute county and national means over all forecast runs, repeated for each block that covers the hour."""
    joined_means = compute_county_means(totals).join(
        F.broadcast(compute_national_means(totals)), "hour_start"
    )
    return with_blocks(joined_means, totals).select(
        "county",
        F.col("hour_start").alias("forecast_datetime"),
        BLOCK,
        F.col("n_rows").alias("n_county_rows"),
        *NATIONAL_WEATHER,
        *COUNTY_WEATHER,
    )


def compute_county_climate(cleaned_weather: DataFrame) -> DataFrame:
    """Compute monthly weather means per county, with row and station counts."""
    group_cols = ["county", "year", "month"]
    station_totals = (
        cleaned_weather.withColumns(calendar_parts(TIME))
        .groupBy(*group_cols, *GRID_POINT)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(measure).alias(measure) for measure in WEATHER),
        )
    )
    mean_exprs = (
        F.expr(f"sum({measure}) / sum(n) AS {measure}") for measure in WEATHER
    )
    county_means = station_totals.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_stations"), *mean_exprs
    )
    return county_means.withColumns(denoise_columns(*WEATHER))


def compute_station_coverage(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each grid point as 'mapped', 'unmapped' (no station) or 'silent' (no rows), with coverage counts."""
    hourly_counts = (
        weather.withColumns(_grid_key_columns())
        .groupBy(*GRID_POINT, floor_hour(TIME))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(all_not_null(WEATHER)).alias("complete"),
        )
    )
    point_counts = hourly_counts.groupBy(*GRID_POINT).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("complete").alias("n_complete"),
        F.count_if(F.col("complete") > 0).alias("n_hours"),
    )
    status = (
        F.when(F.col("county").isNull(), "unmapped")
        .when(F.col("n_rows").isNull(), "silent")
        .otherwise("mapped")
    )
    count_cols = ["n_rows", "n_complete", "n_hours"]
    return (
        point_counts.join(_deduplicate_stations(stations), list(GRID_POINT), "full")
        .select(*GRID_POINT, "county", status.alias("status"), *count_cols)
        .fillna(0, count_cols)
    )


def compute_forecast_error(
    forecasts: DataFrame, cleaned_observations: DataFrame
) -> DataFrame:
    """Compute bias and mean absolute error per measure and lead time, against observations at the same station.

    As in scoring, no unit conversion is applied, so mismatched units of measurement show up as bias.
    """
    join_keys = [*GRID_POINT, "forecast_datetime"]
    observed_means = cleaned_observations.groupBy(
        *GRID_POINT, F.col("hour_start").alias("forecast_datetime")
    ).agg(*(F.avg(measure).alias(f"observed_{measure}") for measure in WEATHER))
    matched_df = join_lookup(
        forecasts.filter(all_not_null(WEATHER)).withColumns(_grid_key_columns()),
        observed_means,
        join_keys,
        "inner",
    )
    error_exprs = (
        F.expr(
            f"struct('{m}' AS measure, avg({m}) AS mean_forecast, avg(observed_{m}) AS mean_observed,"
            f" avg({m} - observed_{m}) AS bias, avg(abs({m} - observed_{m})) AS mae)"
        )
        for m in WEATHER
    )
    metric_cols = ["mean_forecast", "mean_observed", "bias", "mae"]
    return (
        matched_df.groupBy("hours_ahead")
        .agg(F.count("*").alias("n_pairs"), F.array(*error_exprs).alias("errors"))
        .select("hours_ahead", "n_pairs", F.inline("errors"))
        .select("hours_ahead", "measure", "n_pairs", *metric_cols)
        .withColumns(denoise_columns(*metric_cols))
    )
