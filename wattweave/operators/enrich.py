"""Enrich readings with capacity, prices and weather. These joins never drop or duplicate a reading.

Each feed is first deduplicated to one row per join key. Prices and national weather then have at most 24 rows
per block and are broadcast. Capacity and county weather grow with data volume and can be skewed toward one
county, so they use `join_lookup`, or a custom `join` that shares its shuffle with the next step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweave.columns import (
    BLOCK,
    CAPACITY,
    COUNTY_WEATHER,
    GAS_PRICES,
    POWER_PRICE,
    SEGMENT_KEY,
    SERIES_KEY,
    TIME,
)
from wattweave.functions.clock import hour_of_day
from wattweave.operators import weather
from wattweave.operators.joins import LookupJoin, join_lookup
from wattweave.operators.ordered import fill_small_groups


@dataclass(frozen=True)
class BlockOffsets:
    """Delivery delay of each feed, in blocks, relative to the readings for the same day."""

    capacity: int = 2
    gas: int = 1
    power: int = 1


SAME_DAY_OFFSETS = BlockOffsets()


def _get_latest_per_block(
    feed: DataFrame,
    block_offset: int,
    key_cols: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest feed row per key and block, with the block shifted to match the readings."""
    latest_exprs = (
        F.expr(f"max_by({name}, {time_col}) AS {name}")
        for name in (*value_cols, time_col)
    )
    return feed.groupBy(*key_cols, (F.col(BLOCK) - block_offset).alias(BLOCK)).agg(
        *latest_exprs
    )


def capacity_by_block(
    capacity: DataFrame, block_offset: int = SAME_DAY_OFFSETS.capacity
) -> DataFrame:
    """Return the latest capacity per segment and reading block. `capacity_date` is the date it applies to."""
    return _get_latest_per_block(
        capacity.withColumnRenamed("date", "capacity_date"),
        block_offset,
        SEGMENT_KEY,
        "capacity_date",
        CAPACITY,
    )


def gas_by_block(gas: DataFrame, block_offset: int = SAME_DAY_OFFSETS.gas) -> DataFrame:
    """Return the latest gas prices per reading block. `gas_date` is the date they apply to."""
    return _get_latest_per_block(
        gas.withColumnRenamed("forecast_date", "gas_date"),
        block_offset,
        [],
        "gas_date",
        GAS_PRICES,
    )


def electricity_by_block(
    electricity: DataFrame, block_offset: int = SAME_DAY_OFFSETS.power
) -> DataFrame:
    """Return the latest electricity price per reading block and hour of day. `power_time` is the hour it applies to."""
    hourly_prices = electricity.withColumns(
        {"hour": hour_of_day("forecast_date"), "power_time": F.col("forecast_date")}
    )
    return _get_latest_per_block(
        hourly_prices, block_offset, ["hour"], "power_time", [POWER_PRICE]
    )


def with_capacity(
    readings: DataFrame,
    capacity: DataFrame,
    block_offset: int = SAME_DAY_OFFSETS.capacity,
    join: LookupJoin = join_lookup,
) -> DataFrame:
    """Add the consumption points and installed kilowatts for each reading's segment and block."""
    return join(
        readings, capacity_by_block(capacity, block_offset), [*SEGMENT_KEY, BLOCK]
    )


def with_gas_prices(
    readings: DataFrame,
    gas: DataFrame,
    block_offset: int = SAME_DAY_OFFSETS.gas,
    block_col: str = BLOCK,
) -> DataFrame:
    """Add gas prices, joined on `block_col`."""
    return readings.join(
        F.broadcast(
            gas_by_block(gas, block_offset).withColumnRenamed(BLOCK, block_col)
        ),
        block_col,
        "left",
    )


def with_electricity_price(
    readings: DataFrame,
    electricity: DataFrame,
    block_offset: int = SAME_DAY_OFFSETS.power,
    block_col: str = BLOCK,
) -> DataFrame:
    """Add the electricity price, joined on `block_col` and hour of day."""
    prices = electricity_by_block(electricity, block_offset).withColumnRenamed(
        BLOCK, block_col
    )
    return readings.withColumn("hour", hour_of_day(TIME)).join(
        F.broadcast(prices), [block_col, "hour"], "left"
    )


def with_exact_hour_electricity_price(
    readings: DataFrame,
    electricity: DataFrame,
    block_offset: int = SAME_DAY_OFFSETS.power,
) -> DataFrame:
    """Like `with_electricity_price`, but join on the exact timestamp instead of the hour of day."""
    prices = _get_latest_per_block(
        electricity.withColumn(TIME, F.col("forecast_date")),
        block_offset,
        [TIME],
        "forecast_date",
        [POWER_PRICE],
    )
    return readings.join(
        F.broadcast(prices.drop("forecast_date")), [BLOCK, TIME], "left"
    )


def with_packed_weather(
    readings: DataFrame, hourly_totals: DataFrame, join: LookupJoin = join_lookup
) -> DataFrame:
    """Add the latest weather available for each reading's block and `hour` of day, from `compute_hourly_totals`.

    Each set of eight means is either fully present or fully missing, so it is packed into one column until
    `unpack_weather`: the `county_weather` struct for county means and the `weather_hour` join key for national means.
    """
    grouped_hours = weather.get_available_blocks(hourly_totals).groupBy(
        BLOCK, hour_of_day("hour_start").alias("hour")
    )
    national_hours = grouped_hours.agg(F.max("hour_start").alias("weather_hour"))
    latest_weather = F.struct(
        *(F.expr(f"max_by({name}, hour_start) AS {name}") for name in COUNTY_WEATHER)
    )
    # Repartition by the join key so the means, the latest-hour aggregation and the join share one shuffle.
    join_keys = ["county", BLOCK, "hour"]
    block_totals = weather.with_blocks(
        hourly_totals.drop(BLOCK), hourly_totals
    ).repartition(*join_keys)
    county_weather = (
        weather.compute_county_means(block_totals, [BLOCK, "hour"])
        .groupBy(*join_keys)
        .agg(latest_weather.alias("county_weather"))
    )
    enriched_df = join(readings, county_weather, join_keys)
    return enriched_df.join(F.broadcast(national_hours), [BLOCK, "hour"], "left")


def unpack_weather(packed_df: DataFrame, national_means: DataFrame) -> DataFrame:
    """Expand the two `with_packed_weather` columns into the sixteen means, using `compute_national_means` output."""
    joined_df = packed_df.join(
        F.broadcast(national_means.withColumnRenamed("hour_start", "weather_hour")),
        "weather_hour",
        "left",
    )
    return joined_df.select("*", "county_weather.*").drop(
        "weather_hour", "county_weather"
    )


def join_as_of(
    readings: DataFrame,
    keys_df: DataFrame,
    feed: DataFrame,
    key_cols: Sequence[str],
    matched_block_col: str,
) -> DataFrame:
    """As-of join: add the latest feed row at or before each reading's block, along with the matched block.

    `feed` must be unique on `key_cols` and block, and `keys_df` must cover all keys and blocks in `readings`. The
    window runs over distinct keys only, so its size is bounded by the date range and the readings are not sorted.
    """
    value_cols = [name for name in feed.columns if name not in (*key_cols, BLOCK)]
    feed_records = feed.select(
        *key_cols,
        BLOCK,
        F.struct(F.col(BLOCK).alias(matched_block_col), *value_cols).alias("known"),
    )
    timeline = (
        keys_df.select(*key_cols, BLOCK)
        .distinct()
        .join(feed_records, [*key_cols, BLOCK], "full")
    )
    forward_filled_df = timeline.withColumn(
        "known",
        F.last("known", True).over(Window.partitionBy(*key_cols).orderBy(BLOCK)),
    )
    lookup = forward_filled_df.select(*key_cols, BLOCK, "known.*")
    can_broadcast = set(key_cols) <= {"hour"}
    return join_lookup(
        readings, F.broadcast(lookup) if can_broadcast else lookup, [*key_cols, BLOCK]
    )


def fill_capacity(readings: DataFrame) -> DataFrame:
    """Fill missing capacity values within each series and flag the affected rows with `was_filled`."""
    non_null_count = F.size(F.array_compact(F.array(*CAPACITY)))
    filled_df = fill_small_groups(
        readings.withColumn("n_before", non_null_count), CAPACITY, SERIES_KEY, TIME
    )
    return filled_df.withColumn("was_filled", non_null_count > F.col("n_before")).drop(
        "n_before"
    )
