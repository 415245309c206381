"""Lag features computed from each series' history."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattweave.columns import (
    LAG_DAYS,
    LAG_NAME,
    LAG_STATISTICS,
    LAGS,
    READING_KEY,
    SERIES_KEY,
    TARGET,
    TIME,
)
from wattweave.functions.clock import epoch_day, hour_of_day
from wattweave.functions.numeric import denoise_columns
from wattweave.period import DAY

# Lag windows are partitioned by series and hour of day. A partition has at most one row per day, and lags stay within it.
_LAG_PARTITION_KEY = (*SERIES_KEY, "lane_hour")


def _with_lag_window_keys(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"lane_hour": hour_of_day(TIME), "lane_day": epoch_day(TIME)}
    )


def _lookback_window(max_lag_days: int, min_lag_days: int) -> WindowSpec:
    # Use a range frame over days instead of a row frame, so a missing reading never shifts a lag.
    return (
        Window.partitionBy(*_LAG_PARTITION_KEY)
        .orderBy("lane_day")
        .rangeBetween(-max_lag_days, -min_lag_days)
    )


def with_lags(readings: DataFrame, lag_days: range = LAG_DAYS) -> DataFrame:
    """Add a lagged target column for each offset in `lag_days`, using a single sort. Missing lags are null.

    Also add the mean, sample standard deviation and sample variance of the non-null lags.
    """
    lags = {
        LAG_NAME.format(k): F.max(TARGET).over(_lookback_window(k, k)) for k in lag_days
    }
    stats_window = _lookback_window(max(lag_days), min(lag_days))
    moments = {
        "target_mean": F.avg(TARGET).over(stats_window),
        "target_var": F.var_samp(TARGET).over(stats_window),
    }
    return (
        _with_lag_window_keys(readings)
        .withColumns(lags | moments)
        .select(
            *readings.columns,
            *lags,
            "target_mean",
            F.sqrt("target_var").alias("target_std"),
            "target_var",
        )
        .withColumns(denoise_columns(*LAG_STATISTICS))
    )


def _map_lag_statistics(
    lagged_df: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each statistic with `combine(stored, recomputed)`, recomputing from the lags with Welford's algorithm."""
    df = lagged_df
    mean = F.col(LAGS[-1])
    sum_squared_deviations = F.lit(0.0)
    for count, lag_col in enumerate(reversed(LAGS[:-1]), start=2):
        df = df.withColumns(
            {"mean_so_far": mean, "squares_so_far": sum_squared_deviations}
        )
        delta = F.col(lag_col) - F.col("mean_so_far")
        mean = F.col("mean_so_far") + delta / count
        sum_squared_deviations = F.col("squares_so_far") + delta * (
            delta - delta / count
        )
    variance = sum_squared_deviations / (len(LAGS) - 1)
    recomputed_stats = (
        sum(map(F.col, reversed(LAGS))) / len(LAGS),
        F.sqrt(variance),
        variance,
    )
    updated_stats = {
        name: combine(F.col(name), value)
        for name, value in zip(LAG_STATISTICS, recomputed_stats, strict=True)
    }
    return df.withColumns(updated_stats).select(*lagged_df.columns)


def pack_statistics(lagged_df: DataFrame) -> DataFrame:
    """Null out statistics that can be recomputed exactly from the lags. They compress poorly and are costly to store."""
    return _map_lag_statistics(
        lagged_df,
        lambda stored, recomputed: F.when(~stored.eqNullSafe(recomputed), stored),
    )


def unpack_statistics(packed_df: DataFrame) -> DataFrame:
    """Restore the statistics nulled out by `pack_statistics`."""
    return _map_lag_statistics(packed_df, F.coalesce)


def with_baseline_forecast(readings: DataFrame) -> DataFrame:
    """Add `forecast` as the mean of the non-null lags, dropping readings that have none."""
    forecasts = with_lags(readings).select(
        *readings.columns, F.col("target_mean").alias("forecast")
    )
    return forecasts.filter(F.col("forecast").isNotNull())


def hour_encoding(cyclic: bool = False) -> dict[str, Column]:
    """Return the `sin_hour` and `cos_hour` expressions.

    The stored features treat the hour as radians and scale the result, which distinguishes hours but has no
    daily period. `cyclic` uses a 24-hour period instead. Scoring must use the same encoding as training.
    """
    hour = hour_of_day(TIME)
    trig_funcs = {"sin_hour": F.sin, "cos_hour": F.cos}
    return {
        name: func(F.pi() * hour / 12) if cyclic else F.pi() * func(hour) / 12
        for name, func in trig_funcs.items()
    }


class LagChanges:
    """Tracks which lag rows are affected by new or corrected readings, using one row per lag window partition."""

    def __init__(self, changed_readings: DataFrame) -> None:
        day_offsets_sql = ", ".join(f"day + {k}" for k in (0, *LAG_DAYS))
        affected_days = F.expr(
            f"array_distinct(flatten(transform(collect_set(lane_day), day -> array({day_offsets_sql})))) AS days"
        )
        self._lanes = (
            _with_lag_window_keys(changed_readings)
            .groupBy(*_LAG_PARTITION_KEY)
            .agg(affected_days)
            .toDF(*(f"changed_{c}" for c in (*_LAG_PARTITION_KEY, "days")))
        )

    def _matching(self, df: DataFrame, how: str, *conditions: Column) -> DataFrame:
        key_conditions = (
            F.col(name) == F.col(f"changed_{name}") for name in _LAG_PARTITION_KEY
        )
        return (
            _with_lag_window_keys(df)
            .join(self._lanes, [*key_conditions, *conditions], how)
            .select(*df.columns)
        )

    def history(self, readings: DataFrame) -> DataFrame:
        """Return the readings in the changed window partitions, which suffice to recompute the affected lags."""
        return self._matching(readings, "left_semi")

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows for the changed readings and the rows whose lags depend on them."""
        return self._matching(
            df, "left_semi", F.array_contains("changed_days", F.col("lane_day"))
        )

    def unaffected(self, df: DataFrame) -> DataFrame:
        return self._matching(
            df, "left_anti", F.array_contains("changed_days", F.col("lane_day"))
        )


def get_affected_days(changed_days: Collection[date]) -> set[date]:
    """Return the days whose lag rows may depend on readings from `changed_days`."""
    return {
        day + k * DAY
        for day in changed_days
        for k in (0, *LAG_DAYS)
        if day <= date.max - k * DAY
    }


def get_lookback_days(days: Collection[date]) -> set[date]:
    """Return the days whose readings are needed to build the lag rows for `days`."""
    return {
        day - k * DAY
        for day in days
        for k in (0, *LAG_DAYS)
        if day >= date.min + k * DAY
    }


def diff_lag_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming lag rows that are absent from or differ from `stored_df`, with `change_kind` 'new' or 'changed'."""
    value_cols = [TARGET, *LAGS]
    previous_df = stored_df.select(*READING_KEY, F.struct(*value_cols).alias("before"))
    change_kind = F.when(F.col("before").isNull(), "new").when(
        ~F.col("before").eqNullSafe(F.struct(*value_cols)), "changed"
    )
    diff_df = incoming_df.join(previous_df, list(READING_KEY), "left").select(
        *READING_KEY, change_kind.alias("change_kind"), *value_cols
    )
    return diff_df.filter(F.col("change_kind").isNotNull())
