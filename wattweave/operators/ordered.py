"""Running aggregates over ordered groups that are too large for a single task.

A window function sends each group to a single task. Groups that grow with the data are instead split into
chunks of consecutive order keys. Each chunk is scanned independently and then combined with the aggregate
of all preceding chunks. The result is identical to that of the window function.

Order keys are integers that are unique within a group, so a chunk of width n has at most n rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattweave.functions.numeric import all_not_null
from wattweave.sources.scratch import stage

MAX_GROUP_ROWS_KEY = "spark.wattweave.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Keep chunks well below the row limit so tasks stay balanced when each is randomly assigned several.
_CHUNKS_PER_LIMIT = 16
_MIN_CHUNK_WIDTH = 8


@dataclass(frozen=True)
class RunningAggregate:
    """Functions to aggregate a window frame, aggregate an unsorted chunk, and merge two partial results."""

    over_frame: Callable[[str], Column]
    over_chunk: Callable[[str, str], Column]
    combine: Callable[[Column, Column], Column]


def _order_if_not_null(value_col: str, order: str) -> Column:
    return F.when(F.col(value_col).isNotNull(), F.col(order))


LAST = RunningAggregate(
    over_frame=lambda value_col: F.last(value_col, ignorenulls=True),
    over_chunk=lambda value_col, order: F.max_by(
        value_col, _order_if_not_null(value_col, order)
    ),
    combine=lambda earlier, later: F.coalesce(later, earlier),
)
MAX = RunningAggregate(
    over_frame=F.max,
    over_chunk=lambda value_col, _: F.max(value_col),
    combine=F.greatest,
)
SUM = RunningAggregate(
    over_frame=F.sum,
    over_chunk=lambda value_col, _: F.sum(value_col),
    combine=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return max(
        _MIN_CHUNK_WIDTH,
        int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))),
    )


def groups_within_row_limit(
    rows: DataFrame, by: Sequence[str], size_expr: Column | None = None
) -> bool:
    """Check that no group exceeds `get_max_group_rows`, measured by row count or the aggregate `size_expr`."""
    group_sizes = rows.groupBy(*by).agg(
        (F.count("*") if size_expr is None else size_expr).alias("size")
    )
    return group_sizes.filter(
        F.col("size") > get_max_group_rows(rows.sparkSession)
    ).isEmpty()


def with_chunk_id(rows: DataFrame, order: str) -> tuple[DataFrame, str]:
    """Add a chunk ID column unless it already exists, and return the DataFrame and the column name."""
    chunk_width = max(
        _MIN_CHUNK_WIDTH, get_max_group_rows(rows.sparkSession) // _CHUNKS_PER_LIMIT
    )
    chunk_col = f"{order}_chunk"
    return (
        rows
        if chunk_col in rows.columns
        else rows.withColumn(chunk_col, F.floor(F.col(order) / chunk_width))
    ), chunk_col


def _with_running_aggregate(
    rows: DataFrame,
    fold: RunningAggregate,
    values: Sequence[str],
    by: Sequence[str],
    order: str,
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {f"{v}_before": fold.over_frame(v).over(preceding_window) for v in values}
    )


def _carried(
    chunk_totals: DataFrame,
    fold: RunningAggregate,
    values: Sequence[str],
    by: Sequence[str],
    chunk_col: str,
) -> DataFrame:
    """Aggregate all preceding chunks into `<value>_carried`, given one materialized row per chunk.

    If a group has too many chunks, the chunk totals are themselves chunked recursively.
    """
    aggregate_fn = (
        _with_running_aggregate
        if groups_within_row_limit(chunk_totals, by)
        else fold_preceding
    )
    running_totals = aggregate_fn(chunk_totals, fold, values, by, chunk_col)
    return running_totals.select(
        *by, chunk_col, *(F.col(f"{v}_before").alias(f"{v}_carried") for v in values)
    )


def fold_preceding(
    rows: DataFrame,
    fold: RunningAggregate,
    values: Sequence[str],
    by: Sequence[str],
    order: str,
) -> DataFrame:
    """Add `<value>_before`, the aggregate of the group's preceding non-null values, or null if there are none.

    `rows` is scanned twice, so it should be cheap to read.
    """
    chunked_df, chunk_col = with_chunk_id(rows, order)
    chunk_totals = stage(
        chunked_df.groupBy(*by, chunk_col).agg(
            *(fold.over_chunk(v, order).alias(v) for v in values)
        ),
        "chunks",
    )
    combined_exprs = (
        fold.combine(F.col(f"{v}_carried"), F.col(f"{v}_before")).alias(f"{v}_before")
        for v in values
    )
    return (
        _with_running_aggregate(chunked_df, fold, values, [*by, chunk_col], order)
        .join(_carried(chunk_totals, fold, values, by, chunk_col), [*by, chunk_col])
        .select(*rows.columns, *combined_exprs)
    )


def fill_small_groups(
    rows: DataFrame, values: Sequence[str], by: Sequence[str], order: str
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any leading nulls.

    Leading nulls take the group's first non-null value, so both directions share one sort.
    """
    group_window = Window.partitionBy(*by).orderBy(order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            v: F.coalesce(
                F.last(v, True).over(running_window), F.first(v, True).over(full_window)
            )
            for v in values
        }
    )


def fill_large_groups(
    rows: DataFrame,
    values: Sequence[str],
    by: Sequence[str],
    order: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls like `fill_small_groups`, for groups of any size.

    Forward-filling within chunks resolves most rows in a single shuffle. Only rows that still have nulls are
    joined to fill values from other chunks, which are summarized in each chunk's last row. `within` lists columns
    determined by the group and chunk; input already partitioned by them is not shuffled again.
    """
    chunked_df, chunk_col = with_chunk_id(rows, order)
    chunk_window = Window.partitionBy(*within, *by, chunk_col).orderBy(order)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunk_first_values = F.struct(
        *(F.first(v, True).over(running_window).alias(v) for v in values)
    )
    forward_fill_exprs = {v: F.last(v, True).over(running_window) for v in values}
    last_row_exprs = {
        "earliest": F.when(
            F.lead(order).over(chunk_window).isNull(), chunk_first_values
        )
    }
    forward_filled_df = stage(
        chunked_df.withColumns(forward_fill_exprs | last_row_exprs), "partly-filled"
    )

    chunk_summaries = stage(
        forward_filled_df.filter("earliest IS NOT NULL").select(
            *by, chunk_col, *values, "earliest"
        ),
        "chunks",
    )
    group_first_values = chunk_summaries.groupBy(*by).agg(
        *(
            F.min_by(f"earliest.{v}", _order_if_not_null(v, chunk_col)).alias(
                f"{v}_first"
            )
            for v in values
        )
    )
    fill_values = _carried(chunk_summaries, LAST, values, by, chunk_col).join(
        group_first_values, list(by)
    )
    cross_chunk_filled_df = (
        forward_filled_df.filter(~all_not_null(values))
        .join(fill_values, [*by, chunk_col], "left")
        .withColumns({v: F.coalesce(v, f"{v}_carried", f"{v}_first") for v in values})
    )
    return (
        forward_filled_df.filter(all_not_null(values))
        .select(*rows.columns)
        .union(cross_chunk_filled_df.select(*rows.columns))
    )


def rank_large_groups(
    rows: DataFrame, by: Sequence[str], order: Column, rank_col: str
) -> DataFrame:
    """Rank rows by the integer expression `order`, ascending, within groups of any size. Ties share a rank."""
    staged_df = stage(rows.withColumn("rank_key", order), "unranked")
    tie_counts = staged_df.groupBy(*by, "rank_key").agg(F.count("*").alias("peers"))
    ranks = fold_preceding(tie_counts, SUM, ["peers"], by, "rank_key").select(
        *by, "rank_key", (F.coalesce("peers_before", F.lit(0)) + 1).alias(rank_col)
    )
    return staged_df.join(ranks, [*by, "rank_key"]).select(*rows.columns, rank_col)
