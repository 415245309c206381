"""Join and union helpers shared by the other operators."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattweave.functions.clock import epoch_day

Lookup = tuple[DataFrame, Sequence[str]]
LookupJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000
_PARTITIONS_PER_DAY_PART = 8


def estimate_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate how many partitions are needed to use the available cores and sort without spilling."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows / _MIN_ROWS_PER_TASK
    )
    return math.ceil(max(2, parallelism, num_rows / _MAX_ROWS_PER_TASK))


def day_part(time_col: str, salt_cols: Sequence[str], num_partitions: int) -> Column:
    """Return a salted day partition key, so each task writes files for few days and large days span several tasks."""
    buckets_per_day = math.ceil(num_partitions / _PARTITIONS_PER_DAY_PART)
    return epoch_day(time_col) * buckets_per_day + F.pmod(
        F.hash(*salt_cols), buckets_per_day
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that is unique per key and grows with data volume.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits a skewed key
    across tasks, but only if both sides come directly from a shuffle. A lookup that was just aggregated
    by the join key does not, so a redundant hash is added to the join key to force that shuffle.
    """
    rows, lookup = (df.withColumn("key_hash", F.hash(*on)) for df in (rows, lookup))
    return rows.join(lookup, [*on, "key_hash"], how).drop("key_hash")


def make_copartitioned_join(
    keys_df: DataFrame,
    partition_cols: Sequence[str],
    num_partitions: int,
    numbered: bool = False,
    also: Sequence[Lookup] = (),
) -> LookupJoin:
    """Build an equivalent of a left `join_lookup` that partitions by `partition_cols` instead of the join key.

    A regular join would need an extra shuffle before the next step. Here, lookup rows are replicated to each
    partition that needs them in the same shuffle as the input. `keys_df` must cover the input's partition and
    join keys and be cheap to read. If `numbered` is true, `partition_cols` is a single partition ID column.
    `also` lists additional (lookup, join keys) pairs to join in the same shuffle.
    """

    def get_window_keys(on: Sequence[str]) -> list[str]:
        # Sorting is fastest when the leading column varies within the partition.
        return list(
            dict.fromkeys(
                [*on, *partition_cols] if numbered else [*partition_cols, *on]
            )
        )

    def join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        lookups = {
            f"is_offer_{index}": lookup_spec
            for index, lookup_spec in enumerate([*also, (lookup, on)])
        }
        for marker_col, (lookup_df, join_keys) in lookups.items():
            replicated_df = (
                keys_df.select(*get_window_keys(join_keys))
                .distinct()
                .join(lookup_df, list(join_keys))
                .withColumn(marker_col, F.lit(True))
            )
            rows = rows.unionByName(replicated_df, allowMissingColumns=True)
        rows = (
            rows.repartitionById(num_partitions, F.col(*partition_cols))
            if numbered
            else rows.repartition(num_partitions, *partition_cols)
        )
        for marker_col, (lookup_df, join_keys) in lookups.items():
            lookup_first_window = Window.partitionBy(
                *get_window_keys(join_keys)
            ).orderBy(F.desc(marker_col))
            running_window = lookup_first_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            lookup_values = {
                name: F.first(name).over(running_window)
                for name in lookup_df.columns
                if name not in join_keys
            }
            rows = (
                rows.withColumns(lookup_values)
                .filter(F.isnull(marker_col))
                .drop(marker_col)
            )
        return rows

    return join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
