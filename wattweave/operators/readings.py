"""Deduplicate raw meter rows to one valid reading per unit, flow and hour.

Deduplication uses an aggregation rather than a window, so duplicates of a reading are combined map-side,
before the shuffle. Each series then has at most one row per hour. Its size is bounded by the time range
regardless of table size, which lets the other operators process a series in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.columns import (
    FLOW,
    FLOW_NAMES,
    READING_COLUMNS,
    READING_KEY,
    TARGET,
    TIME,
    UNIT,
)
from wattweave.functions.clock import calendar_parts
from wattweave.functions.numeric import all_not_null
from wattweave.operators.joins import day_part, estimate_partition_count
from wattweave.operators.ordered import get_max_group_rows

_KEY_BUCKETS = 256


def _latest_version_aggregates(columns: Sequence[str]) -> list[Column]:
    # Rows with the same row_id are exact duplicates, so every column comes from the same version.
    return [
        F.expr(f"max_by(`{name}`, row_id) AS `{name}`")
        for name in columns
        if name not in READING_KEY
    ]


def drop_null_targets(df: DataFrame) -> DataFrame:
    """Drop rows with a null target."""
    return df.filter(F.col(TARGET).isNotNull())


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, month, day and hour columns in UTC."""
    return df.withColumns(calendar_parts(TIME))


def current_readings(
    raw_readings: DataFrame, keep_pending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each reading by row_id. A null target never overrides an earlier value.

    With `keep_pending`, readings whose target is null in every version are retained. `within` lists columns
    determined by the reading key; input already partitioned by them is not shuffled again.
    """
    key_cols = [*READING_KEY, *within]
    value_cols = [name for name in raw_readings.columns if name not in key_cols]
    if not keep_pending:
        return (
            drop_null_targets(raw_readings)
            .groupBy(*key_cols)
            .agg(*_latest_version_aggregates(value_cols))
            .select(*raw_readings.columns)
        )
    measured_row_id = f"IF({TARGET} IS NULL, NULL, row_id)"
    latest_exprs = (
        F.expr(
            f"IF(count({TARGET}) > 0, max_by(`{name}`, {measured_row_id}), max_by(`{name}`, row_id)) AS `{name}`"
        )
        for name in value_cols
    )
    # A pending row with a null in its key cannot be matched to a later measurement, so group it separately.
    is_pending_with_null_key = F.col(TARGET).isNull() & ~all_not_null(READING_KEY)
    return (
        raw_readings.groupBy(*key_cols, is_pending_with_null_key)
        .agg(*latest_exprs)
        .select(*raw_readings.columns)
    )


def prepare_for_partitioning(raw_readings: DataFrame) -> tuple[DataFrame, int]:
    """Return meter rows that are safe to repartition before deduplication, and the partition count to use.

    Rows are deduplicated up front only if a reading has enough duplicates to skew a partition.
    """
    bucket_sizes = [
        size
        for _, size in raw_readings.groupBy(F.pmod(F.hash(*READING_KEY), _KEY_BUCKETS))
        .count()
        .collect()
    ]
    is_skewed = max(bucket_sizes, default=0) > 2 * sum(
        bucket_sizes
    ) / _KEY_BUCKETS + get_max_group_rows(raw_readings.sparkSession)
    df = (
        current_readings(raw_readings, keep_pending=True) if is_skewed else raw_readings
    )
    return df, estimate_partition_count(raw_readings.sparkSession, sum(bucket_sizes))


def deduplicate_by_day(raw_readings: DataFrame) -> DataFrame:
    """Return `current_readings` with a few days per partition. Deduplication and partitioning share one shuffle."""
    df, num_partitions = prepare_for_partitioning(raw_readings)
    partitioned_df = df.withColumn(
        "day_part", day_part(TIME, [UNIT], num_partitions)
    ).repartition(num_partitions, "day_part")
    return current_readings(partitioned_df, within=["day_part"]).drop("day_part")


def deduplicate_with_version_counts(raw_readings: DataFrame) -> DataFrame:
    """Return `current_readings` with `n_versions`, the number of distinct versions with a non-null target."""
    versions = drop_null_targets(raw_readings).distinct()
    latest_df = versions.groupBy(*READING_KEY).agg(
        *_latest_version_aggregates(READING_COLUMNS), F.count("*").alias("n_versions")
    )
    return latest_df.select(*READING_COLUMNS, "n_versions")


def pivot_flows(
    raw_readings: DataFrame, extra_cols: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per unit and hour with the latest `consumption` and `production`, null where missing.

    Each column in `extra_cols` is pivoted to `consumption_<name>` and `production_<name>`. Deduplication and
    pivoting share one shuffle, or need none if the input is partitioned by `within`, as in `current_readings`.
    """
    pivot_exprs = [
        F.expr(
            f"max_by(`{name}`, IF({FLOW} = {flow}, row_id, NULL)) AS {flow_name if name == TARGET else f'{flow_name}_{name}'}"
        )
        for flow, flow_name in FLOW_NAMES.items()
        for name in (TARGET, *extra_cols)
    ]
    return (
        drop_null_targets(raw_readings).groupBy(UNIT, TIME, *within).agg(*pivot_exprs)
    )


def filter_readings(
    df: DataFrame,
    unit: int | None = None,
    flow: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Filter readings by unit, flow and year, skipping any filter that is None."""
    for name, value in {UNIT: unit, FLOW: flow, "year": year}.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def deduplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate the valid lines of a delivery to one per reading.

    Files can hold conflicting rows for the same row_id, so ties resolve to the last line of the last file.
    """
    value_cols = [
        name for name in READING_COLUMNS if name not in (*READING_KEY, "row_id")
    ]
    latest_expr = F.max(F.struct("row_id", "file_name", "line_no", *value_cols)).alias(
        "newest"
    )
    deduplicated_df = (
        drop_null_targets(valid_lines).groupBy(*READING_KEY).agg(latest_expr)
    )
    return deduplicated_df.select(*READING_KEY, "newest.*").select(*READING_COLUMNS)


def compute_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming readings to upsert, with `merge_action` set to 'inserted' or 'updated'."""
    matched_df = existing_df.join(
        incoming_df, list(READING_KEY), "left_semi"
    ).selectExpr(*READING_KEY, "row_id AS stored_id")
    action = F.when(F.col("stored_id").isNull(), "inserted").when(
        F.col("row_id") > F.col("stored_id"), "updated"
    )
    classified_df = incoming_df.join(matched_df, list(READING_KEY), "left").select(
        *READING_COLUMNS, action.alias("merge_action")
    )
    return classified_df.filter(F.col("merge_action").isNotNull())
