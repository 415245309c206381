"""Build model input. Training and scoring share the same 41 columns and feature engineering code.

Training uses gap-filled weather observations. Scoring uses only forecasts and does no gap filling.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweave.columns import (
    BLOCK,
    FEATURES,
    LAG_DAYS,
    LAGS,
    MODEL_COLUMNS,
    TARGET,
    TIME,
    UNIT,
)
from wattweave.functions.clock import utc_date
from wattweave.functions.numeric import all_not_null
from wattweave.functions.scales import LOG, TargetScale
from wattweave.operators import enrich, lags, weather
from wattweave.operators.joins import day_part, make_copartitioned_join
from wattweave.operators.readings import (
    current_readings,
    prepare_for_partitioning,
    with_calendar,
)
from wattweave.period import DAY, Period
from wattweave.sources.base import Source
from wattweave.sources.schemas import (
    CLIENT_CAPACITY,
    ELECTRICITY,
    FORECAST_WEATHER,
    GAS_PRICE,
    METER_READINGS,
    STATIONS,
)
from wattweave.sources.scratch import pin

SERVING_INPUTS = (
    METER_READINGS,
    CLIENT_CAPACITY,
    GAS_PRICE,
    ELECTRICITY,
    FORECAST_WEATHER,
    STATIONS,
)


def build_model_input(lagged_df: DataFrame, scale: TargetScale = LOG) -> DataFrame:
    """Derive the remaining features. `scale` is applied only to the target; its lags stay unscaled."""
    derived_exprs = {**lags.hour_encoding(), TARGET: scale.forward(TARGET)}
    return lagged_df.withColumns(derived_exprs).select(UNIT, TIME, *MODEL_COLUMNS)


def build_training_features(
    analysis_df: DataFrame, scale: TargetScale = LOG
) -> DataFrame:
    """Build one row of model input per row of the analysis table. Missing lags stay null."""
    return build_model_input(lags.with_lags(analysis_df), scale)


def compute_forecast_totals(
    source: Source, period: Period | None = None, issue_cutoff: datetime | None = None
) -> DataFrame:
    """Compute hourly forecast totals, optionally limited to `period` and to forecasts issued up to `issue_cutoff`."""
    forecasts = source.read_period(FORECAST_WEATHER, period)
    available_forecasts = (
        forecasts.filter(F.col("origin_datetime") <= issue_cutoff)
        if issue_cutoff
        else forecasts
    )
    cleaned_forecasts = weather.clean_weather(
        available_forecasts, source.read(STATIONS), FORECAST_WEATHER.time_column
    )
    return pin(weather.compute_hourly_totals(cleaned_forecasts))


def build_serving_features(
    source: Source, period: Period | None = None, require_target: bool = True
) -> DataFrame:
    """Build model input for `period`, or for all hours, dropping incomplete rows.

    If `require_target` is False, rows whose target is not yet known are also kept so they can be forecast.
    """
    raw_readings = (
        _read_readings_with_lookback(source, period)
        if period
        else source.read(METER_READINGS)
    )
    return build_features_from_readings(raw_readings, source, period, require_target)


def build_serving_slice(source: Source, period: Period) -> DataFrame:
    """Return the same rows as running `build_serving_features` over all hours and filtering to `period`."""
    return build_features_from_readings(
        _read_readings_with_lookback(source, period),
        source,
        period,
        whole_daily_feeds=True,
    )


def build_features_from_readings(
    raw_readings: DataFrame,
    source: Source,
    period: Period | None,
    require_target: bool = True,
    row_filter: Callable[[DataFrame], DataFrame] = lambda lagged_df: lagged_df,
    whole_daily_feeds: bool = False,
) -> DataFrame:
    """Build serving features for the given meter rows that pass `row_filter`, reading feeds only for `period`.

    A feed row matches only if it covers the reading's day or hour and arrives in the expected block.
    With `whole_daily_feeds`, capacity and gas are read in full, so a row for a later day outside the period
    can supersede the matching row in that block.
    """
    daily_feed_period = (
        period.whole_days() if period and not whole_daily_feeds else None
    )
    forecast_totals = compute_forecast_totals(source, period)
    county_means = weather.compute_county_means(forecast_totals).withColumnRenamed(
        "hour_start", TIME
    )
    national_means = weather.with_blocks(
        weather.compute_national_means(forecast_totals), forecast_totals
    ).withColumnRenamed("hour_start", TIME)

    # The capacity join, deduplication and lags share one shuffle while the rows are still narrow.
    raw_readings, num_partitions = prepare_for_partitioning(raw_readings)
    join_by_unit = make_copartitioned_join(raw_readings, [UNIT], num_partitions)
    df = enrich.with_capacity(
        raw_readings,
        source.read_period(CLIENT_CAPACITY, daily_feed_period),
        join=join_by_unit,
    )
    df = lags.with_lags(current_readings(df, keep_pending=not require_target))
    df = df.filter(all_not_null(LAGS) & (F.col("capacity_date") == utc_date(TIME)))
    df = row_filter(df.filter(period.holds_time(TIME)) if period else df)

    # A second shuffle joins county weather and partitions the rows for writing. National means have only
    # a few rows per hour, so they are broadcast.
    partition_exprs = {"day_part": day_part(TIME, ["county", TIME], num_partitions)}
    join_by_day = make_copartitioned_join(
        forecast_totals.withColumnRenamed("hour_start", TIME).withColumns(
            partition_exprs
        ),
        list(partition_exprs),
        num_partitions,
    )
    df = join_by_day(
        df.withColumns(partition_exprs), county_means, [TIME, "county"]
    ).join(F.broadcast(national_means), [TIME, BLOCK])
    df = enrich.with_gas_prices(df, source.read_period(GAS_PRICE, daily_feed_period))
    df = enrich.with_exact_hour_electricity_price(
        df, source.read_period(ELECTRICITY, period)
    )
    df = df.filter(F.col("gas_date") == utc_date(TIME))
    return build_model_input(with_calendar(df)).filter(
        all_not_null(MODEL_COLUMNS if require_target else FEATURES)
    )


def _read_readings_with_lookback(source: Source, period: Period) -> DataFrame:
    """Read meter rows for the period and for the same hours on the earlier days needed for lag features."""
    time_filter = period.holds_time(TIME)
    for days in LAG_DAYS:
        time_filter |= period.shifted(-days * DAY).holds_time(TIME)
    return source.read_period(
        METER_READINGS, period.with_trailing_days(max(LAG_DAYS))
    ).filter(time_filter)
