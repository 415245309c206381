"""Partitioning strategies that reduce shuffle size on disk without affecting results.

Shuffle data is compressed in small blocks per output partition. Hash partitioning by hour or unit separates rows
that share most of their values, increasingly so with more partitions. These strategies colocate such rows.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweave.columns import CALENDAR, UNIT
from wattweave.operators import ordered
from wattweave.session import create_small_dataframe

FILL_PARTITION = "fill_place"
# A unit's home county is its lowest county ID. An area holds a home county's units, or a bucket of them if it is large.
HOME_COUNTY = "home_county"
AREA = "unit_area"

_GROUPS_PER_RUN = 6
_UNITS_PER_AREA = 32
_UNIT_COUNT_ERROR = 0.2


def keys(df: DataFrame, *layout_cols: str) -> list[str]:
    """Return the layout columns present in `df`. Adding them to a grouping key avoids a shuffle and splits no group."""
    return [name for name in layout_cols if name in df.columns]


def make_fill_partitioner(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    num_partitions: int,
    in_chunks: bool,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds `FILL_PARTITION` to any subset of `df`, keeping each group or chunk in one partition.

    Calendar groups have low cardinality and are assigned in contiguous runs to colocate a unit's consecutive hours.
    Whole groups are balanced across partitions by row count. Chunks at the same offset in a run's groups are colocated.
    """
    chunked_df, chunk_col = ordered.with_chunk_id(df, order_col)
    if not group_cols or not set(group_cols) <= set(CALENDAR):
        hash_partition_id = F.pmod(
            F.hash(*group_cols, chunk_col if in_chunks else F.lit(0)), num_partitions
        )
        return lambda subset_df: ordered.with_chunk_id(subset_df, order_col)[
            0
        ].withColumn(FILL_PARTITION, hash_partition_id)

    group_stats = (
        chunked_df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(F.min(chunk_col), F.count("*"))
        .collect()
    )
    group_stats.sort()
    row_offsets = [0, *accumulate(group[-1] for group in group_stats)]
    run_assignments = (
        (
            *group[:-1],
            (
                index // _GROUPS_PER_RUN
                if in_chunks
                else row_offsets[index] * num_partitions // row_offsets[-1]
            ),
        )
        for index, group in enumerate(group_stats)
    )
    schema = ", ".join(
        [*(f"{name} int" for name in group_cols), "first_chunk long", "run int"]
    )
    runs_df = F.broadcast(
        create_small_dataframe(df.sparkSession, run_assignments, schema)
    )
    run_id = F.coalesce("run", F.lit(0))
    partition_id = (
        F.pmod(F.hash(run_id, F.col(chunk_col) - F.col("first_chunk")), num_partitions)
        if in_chunks
        else run_id
    )
    return (
        lambda subset_df: ordered.with_chunk_id(subset_df, order_col)[0]
        .join(runs_df, list(group_cols), "left")
        .withColumn(FILL_PARTITION, partition_id)
    )


def with_area(
    df: DataFrame, raw_readings: DataFrame, county_col: str = HOME_COUNTY
) -> DataFrame:
    """Add `AREA`, a county key salted by unit. Only the few counties that need splitting are broadcast."""
    num_buckets = F.ceil(
        F.approx_count_distinct(UNIT, _UNIT_COUNT_ERROR) / _UNITS_PER_AREA
    ).alias("pieces")
    large_counties = (
        raw_readings.groupBy(F.hash("county").alias("county_hash"))
        .agg(num_buckets)
        .filter("pieces > 1")
    )
    joined_df = df.withColumn("county_hash", F.hash(county_col)).join(
        F.broadcast(large_counties), "county_hash", "left"
    )
    salt = F.pmod(F.hash(UNIT), F.coalesce("pieces", F.lit(1)))
    return joined_df.select(*df.columns, F.hash("county_hash", salt).alias(AREA))


def repartition_by_area(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by `AREA`.

    Sorting first makes rows with the same capacity and weather adjacent. This only helps while the data is still
    partitioned by `FILL_PARTITION`: a task that reads files may get too many rows to sort without spilling.
    """
    return (
        df.sortWithinPartitions(AREA) if keys(df, FILL_PARTITION) else df
    ).repartition(num_partitions, AREA)


def repartition_by_unit(df: DataFrame) -> DataFrame:
    """Colocate each unit's rows in one partition, skipping the shuffle if `repartition_by_area` was already applied."""
    return df if keys(df, AREA) else df.repartition(UNIT)
