"""DataFrame helpers shared by the corpus operators. All of them tolerate heavily skewed keys."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweave.llm.batches import Batches
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

TILE_KEY = ("left_slice", "right_slice")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_SALTS_PER_PARTITION = 4
_SLICE_VALUES = 4096
_BITMAP_WORDS = 1 << 18


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's 64 MB default suits narrow rows. Text batches reach it, and both the JVM and Python hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string (empty if null) and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the struct `row` into columns and add `extra_cols`, replacing any with the same name."""
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by `spread_by`, and a group's aggregates are replicated only for the salts present in it.
    Groups that fail `having` and rows with a null key are dropped. `df` is scanned twice.
    """
    n_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
    groups = (
        salted.groupBy(*keys)
        .agg(*aggregates, F.collect_set("salt").alias("salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def _probe_id_bitmaps(
    df: DataFrame, lookup: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Return `df`, unshuffled, and a flag per condition for whether a matching `lookup` row may share its `doc_id`.

    Each condition's IDs are broadcast as a bitmap of bounded size. The false positive rate grows as it fills.
    """
    id_hash = "xxhash64(TRY_CAST(doc_id AS LONG))"
    word = F.expr(f"pmod(shiftright({id_hash}, 6), {_BITMAP_WORDS})")
    bit = F.expr(f"shiftleft(1L, int({id_hash} & 63))")
    aggregates = {
        f"bitmap_{i}": F.bit_or(F.when(condition, bit))
        for i, condition in enumerate(conditions)
    }
    bitmaps = lookup.groupBy(word.alias("bitmap_word")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = df.join(F.broadcast(bitmaps), word == F.col("bitmap_word"), "left")
    return joined, [
        F.coalesce(name, F.lit(0)).bitwiseAND(bit) != 0 for name in aggregates
    ]


def _split_by_id_bitmap(
    df: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `doc_id` may be in `lookup` and rows whose ID definitely is not."""
    joined, (is_candidate,) = _probe_id_bitmaps(df, lookup, [F.lit(True)])
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)


def with_bitmap_lookup(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add `column` from `lookup` by `doc_id` without shuffling `df`, using null where the match is ambiguous.

    Every ID in `df` must be present in `lookup`, and the column must have low cardinality.
    """
    categories = [
        None,
        *(
            category
            for (category,) in lookup.select(column).dropna().distinct().collect()
        ),
    ]
    joined, hits = _probe_id_bitmaps(
        df, lookup, [F.col(column).eqNullSafe(category) for category in categories]
    )
    value = F.coalesce(*map(F.when, hits, categories))
    return joined.select(
        *df.columns,
        F.when(sum(hit.cast("int") for hit in hits) == 1, value).alias(column),
    )


def bitmap_semi_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi join on `doc_id`, using a bitmap prefilter to shuffle only likely matches. `lookup` is scanned twice."""
    return _split_by_id_bitmap(df, lookup)[0].join(
        lookup.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def bitmap_anti_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Anti join, using a bitmap prefilter to shuffle only likely matches. Both sides are scanned twice.

    The join key is all columns of `lookup`, which must include `doc_id`.
    """
    candidates, unmatched = _split_by_id_bitmap(df, lookup)
    return unmatched.unionByName(candidates.join(lookup, lookup.columns, "left_anti"))


def filter_most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count_col`. Tied rows are kept or dropped together.

    A sort and limit would send `limit` rows from every partition to one task. Instead, a threshold is chosen from
    the distinct counts, of which there are fewer than sqrt(2 * N) when the counts sum to N.
    """
    histogram = (
        counts.groupBy(F.col(count_col).alias("level"))
        .count()
        .orderBy(F.desc("level"))
        .limit(limit)
        .collect()
    )
    n_top_bins = sum(
        n_rows <= limit for n_rows in accumulate(size for _, size in histogram)
    )
    return counts.filter(
        F.col(count_col) >= histogram[n_top_bins - 1].level
        if n_top_bins
        else F.lit(False)
    )


def assign_join_tiles(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: str, share: Column
) -> tuple[DataFrame, DataFrame]:
    """Add the `TILE_KEY` columns so that each left/right row pair with the same key falls in exactly one tile.

    For each key, both sides are split into slices and replicated once per slice of the other side. `share` is the
    fraction of a slice that one row occupies.
    """
    weights = left.select(key, share.alias(TILE_KEY[0])).unionByName(
        right.select(key, share.alias(TILE_KEY[1])), True
    )
    counts = (F.ceil(F.sum(side)).alias(f"{side}s") for side in TILE_KEY)
    hot_keys = stage(
        weights.groupBy(key)
        .agg(*counts)
        .filter("greatest(left_slices, right_slices) > 1"),
        "large-keys",
    )

    def add_tile_columns(
        df: DataFrame, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        n_slices, n_other_slices = (
            F.greatest(f"{side}s", F.lit(1)) for side in (slice_col, other_slice_col)
        )
        return (
            join_lookup(df, hot_keys, [key])
            .withColumn(slice_col, F.pmod(F.xxhash64(spread_by), n_slices))
            .withColumn(
                other_slice_col, F.explode(F.sequence(F.lit(0), n_other_slices - 1))
            )
            .select(*df.columns, *TILE_KEY)
            # Assign new expression IDs to avoid ambiguous column references in a self-join.
            .toDF(*df.columns, *TILE_KEY)
        )

    return add_tile_columns(left, *TILE_KEY), add_tile_columns(
        right, *reversed(TILE_KEY)
    )


class _PickleByValue:
    """Wrapper that unpickles as its wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class definition. Its size must be bounded by its configuration."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the fixed-size arrays that `partition_fn` returns for each partition.

    Executors reduce the arrays slice by slice, so the driver collects one array regardless of the partition count.
    """
    schema = "start long, numbers binary"

    def serialize_slices(slices: dict[int, np.ndarray]) -> Batches:
        if nonzero_slices := {
            start: values.tobytes() for start, values in slices.items() if values.any()
        }:
            yield pa.record_batch(
                {
                    "start": list(nonzero_slices),
                    "numbers": list(nonzero_slices.values()),
                }
            )

    def compute_slices(batches: Batches) -> Batches:
        flat = partition_fn(batches).astype(dtype, copy=False).ravel()
        return serialize_slices(
            {i: flat[i : i + _SLICE_VALUES] for i in range(0, flat.size, _SLICE_VALUES)}
        )

    def sum_slices(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for batch in batches:
            for start, payload in zip(
                batch["start"].to_pylist(), batch["numbers"], strict=True
            ):
                sums[start] += np.frombuffer(payload.as_buffer(), dtype)
        return serialize_slices(sums)

    total = np.zeros(shape, dtype)
    for start, payload in (
        df.mapInArrow(compute_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        total.ravel()[start : start + _SLICE_VALUES] = np.frombuffer(payload, dtype)
    return total
