"""Prepare training examples for MLlib.

MLlib draws bootstrap samples by row position. Examples are therefore partitioned and sorted by key only, then
materialized in that layout, so the same data yields the same samples on any cluster and after executor loss.
Only floating-point rounding in MLlib's sums, which can break ties between splits, depends on the cluster.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.columns import (
    CALENDAR,
    FEATURES,
    READING_KEY,
    SERIES_KEY,
    TARGET,
    TIME,
    UNIT,
)
from wattweave.functions.numeric import all_not_null
from wattweave.functions.scales import LOG, TargetScale
from wattweave.operators.enrich import unpack_weather
from wattweave.operators.lags import pack_statistics, unpack_statistics, with_lags
from wattweave.operators.layout import FILL_PARTITION
from wattweave.operators.ordered import get_max_group_rows
from wattweave.operators.readings import with_calendar
from wattweave.period import Period
from wattweave.plans.analysis import build_packed_analysis
from wattweave.plans.features import build_model_input
from wattweave.sources.base import Source
from wattweave.sources.schemas import METER_READINGS
from wattweave.sources.scratch import (
    pin,
    allocate_scratch_folder,
    scratch_scope,
    stage,
    stage_preserving_partitions,
)

FEATURES_COLUMN = "features"

_SMALL_PARTITION_ROWS = 20_000
_LARGE_PARTITION_ROWS = 2_000_000
_TASKS_PER_CORE = 4
_MAX_WAVES = 4


def feature_vector(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Build the feature vector. Equivalent to `VectorAssembler` for rows without nulls, but much cheaper."""
    # `transform` excludes this step from the joins' generated code, which would otherwise be too large to compile.
    return array_to_vector(
        F.transform(F.array(*feature_cols), lambda value: value.cast("double"))
    ).alias(FEATURES_COLUMN)


def _choose_partition_count(max_rows: int) -> int:
    return math.ceil(
        max(
            2,
            math.sqrt(max_rows / _SMALL_PARTITION_ROWS),
            max_rows / _LARGE_PARTITION_ROWS,
        )
    )


def repartition_by_series(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition by series key. Partition count and size both grow with `max_rows`, up to a target size."""
    return df.repartition(_choose_partition_count(max_rows), *SERIES_KEY)


def _split_into_waves(df: DataFrame, num_partitions: int) -> list[DataFrame]:
    """Split rows into a few batches of whole `repartition_by_series` partitions, each sized to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    wave_size = num_cores * math.ceil(num_partitions / num_cores / _MAX_WAVES)
    partition_id = F.pmod(F.hash(*SERIES_KEY), num_partitions)
    return [
        df.filter(partition_id.between(start, start + wave_size - 1))
        for start in range(0, num_partitions, wave_size)
    ]


def build_examples(
    partitioned_df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the key, target and feature vector of each complete row in the output of `repartition_by_series`."""
    complete_df = partitioned_df.filter(
        all_not_null([TARGET, *feature_cols])
    ).sortWithinPartitions(*READING_KEY)
    return pin(complete_df.select(*READING_KEY, TARGET, feature_vector(feature_cols)))


def max_concurrent_fits(examples: DataFrame) -> int:
    """Return how many concurrent fits saturate the cores. Each caches its own input, so more would only waste disk."""
    target_tasks = (
        _TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(target_tasks / max(1, examples.rdd.getNumPartitions()))


def build_training_examples(
    source: Source,
    end_year: int | None = None,
    scale: TargetScale = LOG,
    cutoff_date: date | None = None,
) -> DataFrame:
    """Build training examples from the raw feeds, with the 40 features and the target transformed by `scale`.

    `end_year` excludes that year and later ones from all processing. `cutoff_date` excludes that day and later
    ones from training only. Files staged for large datasets last until the caller's `scratch_scope` exits.
    """
    max_rows = source.read(METER_READINGS).count()

    def build_lag_features(df: DataFrame) -> DataFrame:
        # The lag window reuses the shuffle from this repartition.
        df = with_lags(repartition_by_series(df, max_rows))
        is_complete = (
            all_not_null(name for name in df.columns if name != UNIT)
            & scale.forward(TARGET).isNotNull()
        )
        return pack_statistics(df.filter(is_complete)).sortWithinPartitions(
            *READING_KEY
        )

    def stage_analysis() -> tuple[DataFrame, DataFrame]:
        packed_df, national_means = build_packed_analysis(source, end_year, direct=True)
        training_df = (
            packed_df.filter(Period.before(cutoff_date).holds_time(TIME))
            if cutoff_date
            else packed_df
        )
        # Staging the rows allows the upstream shuffle files to be cleaned up.
        return (
            stage(training_df.drop(*CALENDAR, FILL_PARTITION), "analysis"),
            national_means,
        )

    folder = allocate_scratch_folder(source.spark, "examples")
    num_partitions = _choose_partition_count(max_rows)
    with scratch_scope(source.spark):
        training_df, national_means = stage_analysis()
        # Checkpointing is faster for small datasets, but uses several times as much disk space.
        if max_rows <= get_max_group_rows(source.spark):
            materialized_df = pin(build_lag_features(training_df))
        else:
            materialized_df = stage_preserving_partitions(
                map(build_lag_features, _split_into_waves(training_df, num_partitions)),
                num_partitions,
                folder,
            )
    # Columns derived from a row's hour and lags would multiply the stored size and are cheap to recompute on each pass.
    features = build_model_input(
        with_calendar(
            unpack_weather(unpack_statistics(materialized_df), pin(national_means))
        ),
        scale,
    )
    return features.select(*READING_KEY, TARGET, feature_vector())
