"""Join readings to capacity, prices and observed weather to build the base table for analyses and models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweave.columns import (
    ANALYSIS_COLUMNS,
    BLOCK,
    CALENDAR,
    CAPACITY,
    FEED_COLUMNS,
    FLOW,
    GAS_PRICES,
    POWER_PRICE,
    READING_COLUMNS,
    READING_KEY,
    SEGMENT_KEY,
    TARGET,
    TIME,
    UNIT,
)
from wattweave.functions.numeric import all_not_null
from wattweave.operators import enrich, layout, ordered
from wattweave.operators.enrich import SAME_DAY_OFFSETS, BlockOffsets
from wattweave.operators.joins import make_copartitioned_join, estimate_partition_count
from wattweave.operators.layout import AREA, HOME_COUNTY, FILL_PARTITION
from wattweave.operators.readings import (
    current_readings,
    prepare_for_partitioning,
    with_calendar,
)
from wattweave.operators.weather import (
    compute_hourly_totals,
    compute_national_means,
    clean_weather,
)
from wattweave.period import Period
from wattweave.sources.base import Source
from wattweave.sources.schemas import (
    CLIENT_CAPACITY,
    ELECTRICITY,
    GAS_PRICE,
    HIST_WEATHER,
    METER_READINGS,
    STATIONS,
)
from wattweave.sources.scratch import pin

ANALYSIS_INPUTS = (
    METER_READINGS,
    CLIENT_CAPACITY,
    GAS_PRICE,
    ELECTRICITY,
    HIST_WEATHER,
    STATIONS,
)

# Default grouping columns for gap filling. Groups deliberately span months and units, so weather for a
# county without a station can be imputed from other counties.
FILL_GROUP = ("year", "day", "hour")

_FILL_COLUMNS = (*CAPACITY, *GAS_PRICES, POWER_PRICE, "weather_hour", "county_weather")


def read_observed_weather(source: Source) -> DataFrame:
    """Read and clean the weather observations, adding each row's county."""
    return clean_weather(source.read(HIST_WEATHER), source.read(STATIONS))


def compute_observed_totals(source: Source) -> DataFrame:
    """Materialize the hourly totals of the observed weather so it is scanned only once."""
    return pin(compute_hourly_totals(read_observed_weather(source)))


def _with_packed_feeds(
    raw_readings: DataFrame,
    num_partitions: int,
    source: Source,
    weather_totals: DataFrame,
    offsets: BlockOffsets,
    assign_partition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join the current readings to their feeds, partitioned by the `FILL_PARTITION` that `assign_partition` adds.

    Readings are shuffled twice: by unit for deduplication and the capacity join, then into their final partition
    for the weather join. Correlated columns are adjacent for better compression, and columns determined by the
    hour are added last.
    """
    join_by_unit = make_copartitioned_join(raw_readings, [UNIT], num_partitions)
    df = raw_readings.select(TARGET, "row_id", FLOW, UNIT, *SEGMENT_KEY, TIME, BLOCK)
    df = enrich.with_capacity(
        df, source.read(CLIENT_CAPACITY), offsets.capacity, join_by_unit
    )
    df = current_readings(df).withColumn(
        HOME_COUNTY, F.min("county").over(Window.partitionBy(UNIT))
    )

    join_by_partition = make_copartitioned_join(
        assign_partition(with_calendar(raw_readings)),
        [FILL_PARTITION],
        num_partitions,
        numbered=True,
    )
    shuffle_cols = [
        TARGET,
        "row_id",
        FLOW,
        TIME,
        "hour",
        BLOCK,
        FILL_PARTITION,
        *CAPACITY,
        UNIT,
        HOME_COUNTY,
        *SEGMENT_KEY,
    ]
    df = enrich.with_packed_weather(
        assign_partition(with_calendar(df)).select(*shuffle_cols),
        weather_totals,
        join_by_partition,
    )
    return _with_prices(df, source, offsets)


def _with_packed_feeds_single_shuffle(
    raw_readings: DataFrame,
    num_partitions: int,
    source: Source,
    weather_totals: DataFrame,
    offsets: BlockOffsets,
) -> DataFrame:
    """Join the feeds like `_with_packed_feeds`, but in a single shuffle and without `HOME_COUNTY`.

    `raw_readings` must have a `FILL_PARTITION` determined by the hour. All versions of a reading are then
    co-located in that partition, so capacity and weather are both joined there.
    """

    def join_capacity_and_weather(
        df: DataFrame, capacity: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        join_by_partition = make_copartitioned_join(
            raw_readings,
            [FILL_PARTITION],
            num_partitions,
            numbered=True,
            also=[(capacity, on)],
        )
        return enrich.with_packed_weather(df, weather_totals, join_by_partition)

    df = raw_readings.select(
        TARGET, "row_id", FLOW, UNIT, *SEGMENT_KEY, TIME, "hour", BLOCK, FILL_PARTITION
    )
    df = enrich.with_capacity(
        df, source.read(CLIENT_CAPACITY), offsets.capacity, join_capacity_and_weather
    )
    return _with_prices(current_readings(df, within=[FILL_PARTITION]), source, offsets)


def _with_prices(df: DataFrame, source: Source, offsets: BlockOffsets) -> DataFrame:
    df = enrich.with_gas_prices(with_calendar(df), source.read(GAS_PRICE), offsets.gas)
    return enrich.with_electricity_price(
        df, source.read(ELECTRICITY), offsets.power
    ).drop("gas_date", "power_time")


def enrich_readings(
    source: Source, offsets: BlockOffsets = SAME_DAY_OFFSETS
) -> DataFrame:
    """Join every current reading to the feeds for its block, leaving nulls where a feed has no match."""
    weather_totals, (raw_readings, num_partitions) = compute_observed_totals(
        source
    ), prepare_for_partitioning(source.read(METER_READINGS))

    def assign_partition(df: DataFrame) -> DataFrame:
        # There is no gap filling, so each series can stay in one partition for the county weather join.
        return layout.with_area(df, raw_readings, "county").withColumn(
            FILL_PARTITION, F.pmod(AREA, num_partitions)
        )

    packed_df = _with_packed_feeds(
        raw_readings, num_partitions, source, weather_totals, offsets, assign_partition
    )
    return enrich.unpack_weather(
        packed_df, compute_national_means(weather_totals)
    ).select(*READING_COLUMNS, *FEED_COLUMNS)


def _fill_groups_within_limit(
    group_cols: Sequence[str], raw_readings: DataFrame
) -> bool:
    """Check group sizes with a cheap row count, falling back to an approximate distinct count to exclude duplicates."""
    df = with_calendar(raw_readings)
    size_exprs = (F.count("*"), F.approx_count_distinct(F.xxhash64(*READING_KEY)))
    return any(
        ordered.groups_within_row_limit(df, group_cols, size_expr)
        for size_expr in size_exprs
    )


def build_packed_analysis(
    source: Source,
    end_year: int | None = None,
    fill_group: Sequence[str] = FILL_GROUP,
    offsets: BlockOffsets = SAME_DAY_OFFSETS,
    direct: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `build_analysis_table` with weather still packed, and the national means to unpack it.

    The output includes each unit's `HOME_COUNTY`, plus `FILL_PARTITION` if each hour lies in a single partition.
    `direct` omits `HOME_COUNTY` and, under that same condition, saves a shuffle by not partitioning by unit first.
    """
    raw_readings = source.read_period(
        METER_READINGS, Period.before(f"{end_year}-01-01") if end_year else None
    )
    weather_totals = compute_observed_totals(source)
    within_limit = _fill_groups_within_limit(fill_group, raw_readings)
    raw_readings, num_partitions = prepare_for_partitioning(raw_readings)
    assign_partition = layout.make_fill_partitioner(
        with_calendar(raw_readings),
        fill_group,
        "row_id",
        num_partitions,
        in_chunks=not within_limit,
    )
    hours_colocated = within_limit and set(fill_group) <= set(CALENDAR)
    if direct and hours_colocated:
        packed_df = _with_packed_feeds_single_shuffle(
            assign_partition(with_calendar(raw_readings)),
            num_partitions,
            source,
            weather_totals,
            offsets,
        )
    else:
        packed_df = _with_packed_feeds(
            raw_readings,
            num_partitions,
            source,
            weather_totals,
            offsets,
            assign_partition,
        )
    if within_limit:
        filled_df = ordered.fill_small_groups(
            packed_df, _FILL_COLUMNS, [*reversed(fill_group), FILL_PARTITION], "row_id"
        )
    else:
        filled_df = ordered.fill_large_groups(
            packed_df, _FILL_COLUMNS, fill_group, "row_id", within=[FILL_PARTITION]
        )
    home_county_cols = [] if direct else [HOME_COUNTY]
    partition_cols = [FILL_PARTITION] if hours_colocated else []
    columns = [
        TARGET,
        FLOW,
        UNIT,
        *home_county_cols,
        *SEGMENT_KEY,
        *_FILL_COLUMNS,
        TIME,
        *CALENDAR,
        *partition_cols,
    ]
    return filled_df.filter(all_not_null(_FILL_COLUMNS)).select(
        *columns
    ), compute_national_means(weather_totals)


def build_analysis_table(
    source: Source,
    end_year: int | None = None,
    fill_group: Sequence[str] = FILL_GROUP,
    offsets: BlockOffsets = SAME_DAY_OFFSETS,
    direct: bool = False,
) -> DataFrame:
    """Build the gap-filled, null-free 32-column table for all readings, or for those before `end_year`.

    Nulls are forward-filled, then backward-filled, within `fill_group` in arrival order. Rows that remain
    incomplete are dropped. `direct` is passed to `build_packed_analysis` and does not affect the result.
    """
    packed_df, national_means = build_packed_analysis(
        source, end_year, fill_group, offsets, direct
    )
    return enrich.unpack_weather(packed_df, national_means).select(*ANALYSIS_COLUMNS)


def build_analysis_by_area(source: Source, end_year: int | None = None) -> DataFrame:
    """Build the analysis table partitioned by an added `AREA` column, so per-series operations need no shuffle.

    County weather is shuffled roughly once per county instead of once per unit. National weather is not shuffled.
    """
    (packed_df, national_means), raw_readings = build_packed_analysis(
        source, end_year
    ), source.read(METER_READINGS)
    df = layout.repartition_by_area(
        layout.with_area(packed_df, raw_readings),
        estimate_partition_count(source.spark, raw_readings.count()),
    )
    return with_calendar(enrich.unpack_weather(df, national_means)).select(
        *ANALYSIS_COLUMNS, AREA
    )


def build_analysis_by_hour(source: Source, end_year: int | None = None) -> DataFrame:
    """Build the analysis table, keeping `FILL_PARTITION` if present so pivoting a unit's flows needs no shuffle."""
    df = enrich.unpack_weather(*build_packed_analysis(source, end_year))
    return df.select(*ANALYSIS_COLUMNS, *layout.keys(df, FILL_PARTITION))


def build_analysis_by_unit(source: Source, end_year: int | None = None) -> DataFrame:
    """Build the analysis table, partitioned by unit for per-series operations.

    A unit's two flows share most values, so co-locating them improves compression.
    """
    num_partitions = estimate_partition_count(
        source.spark, source.read(METER_READINGS).count()
    )
    return build_analysis_table(source, end_year).repartition(num_partitions, UNIT)


def enrich_readings_point_in_time(source: Source) -> DataFrame:
    """Join every current reading to capacity and prices as of its forecast time, avoiding look-ahead bias."""
    raw_readings = source.read(METER_READINGS)
    segment_blocks = pin(raw_readings.select(*SEGMENT_KEY, BLOCK).distinct())
    block_hours = (
        segment_blocks.select(BLOCK)
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    lookups = [
        (
            "client_block",
            segment_blocks,
            SEGMENT_KEY,
            CAPACITY,
            enrich.capacity_by_block(source.read(CLIENT_CAPACITY), 0),
        ),
        (
            "gas_block",
            segment_blocks,
            (),
            GAS_PRICES,
            enrich.gas_by_block(source.read(GAS_PRICE), 0),
        ),
        (
            "electricity_block",
            block_hours,
            ("hour",),
            (POWER_PRICE,),
            enrich.electricity_by_block(source.read(ELECTRICITY), 0),
        ),
    ]
    df = with_calendar(current_readings(raw_readings))
    output_cols = [*READING_KEY, BLOCK, TARGET]
    for matched_block_col, keys_df, join_keys, value_cols, feed in lookups:
        df = enrich.join_as_of(
            df,
            keys_df,
            feed.select(*join_keys, BLOCK, *value_cols),
            join_keys,
            matched_block_col,
        )
        output_cols += [matched_block_col, *value_cols]
    return df.select(*output_cols)
