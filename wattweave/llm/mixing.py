"""Mixing sources to target weights by balanced sampling with the cube method (Deville and Tillé 2004).

A source with a sampling rate of 1.4 contributes every document once, and a second time with probability 0.4.
The flight phase runs a random walk on these inclusion probabilities until nearly all are 0 or 1, preserving the
source's expected word and document counts. Large sources are processed in blocks, whose undecided documents are
pooled for another flight phase (Chauvet 2009). The landing phase then rounds the remaining probabilities.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweave.llm.batches import split_words, split_text_batches
from wattweave.llm.frames import use_small_batches, pack_row, with_bitmap_lookup
from wattweave.operators.joins import join_lookup, union_all
from wattweave.operators.ordered import rank_large_groups
from wattweave.sources.scratch import stage

LANDING_DOCS = 8
# A document with more than this fraction of its source's words is too large to balance against just a few others.
OVERSIZED_SHARE = 0.05

_ROUNDING_TOLERANCE = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        blocks = split_text_batches(iter([pa.record_batch({"text": texts})]))
        return pa.array(
            np.concatenate(
                [np.empty(0, np.int64), *(split_words(b["text"])[1] for b in blocks)]
            )
        )

    return count_words(text)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    target_ratio: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_docs: int = 4096,
) -> DataFrame:
    """Build a sampling plan that assigns a number of copies to each input row.

    The output columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies`. Sizes are
    word counts. A budget of `target_ratio` times the corpus size is allocated in proportion to the `weight` of
    each `source` in `weights`. Each source is capped at `max_epochs` times its size, and the excess is
    redistributed. Documents are never split: `copies` is the source's sampling rate rounded down or up, and
    `taken` is `copies * size`.

    A source's sampled word count is within about half a document of its target, and usually within a few words.
    To achieve this, up to `LANDING_DOCS` documents per source are decided by minimising the error rather than at
    random. For a given seed, the result is independent of partitioning. A task holds about `block_docs` documents
    of a source at a time.

    Null is treated as a regular source. A source with no weight or no words contributes nothing. Null text has
    size 0. Every row is a separate document, even with a null or duplicate id. Other columns are ignored.
    """
    if block_docs < 2 * LANDING_DOCS:
        raise ValueError(f"block_docs must be at least {2 * LANDING_DOCS}")
    use_small_batches(docs.sparkSession)
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sources = _compute_source_targets(doc_sizes, weights, target_ratio, max_epochs)
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_epochs)),
    )
    units = _join_by_source(doc_sizes, sources).withColumns(
        {
            "whole_copies": F.floor(rate),
            "chance": rate - F.floor(rate),
            "lot": F.xxhash64(F.lit(seed), "doc_id", "source", "size"),
            "n_blocks": F.ceil(F.col("n_docs") / block_docs),
        }
    )
    max_blocks = math.ceil((sources.agg(F.max("n_docs")).first()[0] or 0) / block_docs)
    copies = F.col("whole_copies") + F.col("chance").cast("long")
    return _sample_in_tiers(units, max_blocks, block_docs).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, whole_plan: bool = False) -> DataFrame:
    """Replicate each row of `docs` according to a plan from `plan_mix`, preserving all columns.

    Rows with the same id, source and size share a join key, and their copies are split evenly without collecting
    a skewed key in a single task. `docs` is scanned a second time only if such a split leaves a remainder.

    Set `whole_plan` only if the plan has a row for every row of `docs`. At the cost of an extra scan, most rows
    then look up their copy count by id alone, and only the rest are shuffled.
    """
    allocations = plan.groupBy(F.struct("doc_id", "source", "size").alias("unit")).agg(
        F.expr("INT(sum(copies) DIV count(*))").alias("copies"),
        (F.sum("copies") % F.count("*")).alias("spare"),
    )
    allocations = stage(allocations, "shares")
    if not whole_plan:
        return _allocate_copies(docs, allocations).select("row.*")
    copies_by_id = allocations.select(
        "unit.doc_id", F.when(F.col("spare") == 0, F.col("copies")).alias("copies")
    )
    rows = with_bitmap_lookup(docs.select("doc_id", pack_row()), copies_by_id, "copies")
    return (
        _replicate_rows(rows)
        .union(
            _allocate_copies(rows.filter("copies IS NULL").select("row.*"), allocations)
        )
        .select("row.*")
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each `row` `copies` times, dropping rows where `copies` is null."""
    return df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row")


def _allocate_copies(docs: DataFrame, allocations: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("doc_id", "source", word_count("text").alias("size")).alias("unit"),
        pack_row(),
    )
    sampled = _replicate_rows(
        join_lookup(keyed_docs, allocations.filter("copies > 0"), ["unit"], "inner")
    )
    if not (remainders := allocations.filter("spare > 0")).isEmpty():
        sampled = sampled.union(
            _select_remainder_rows(
                join_lookup(keyed_docs, remainders, ["unit"], "inner")
            )
        )
    return sampled


def _select_remainder_rows(df: DataFrame) -> DataFrame:
    """Select the first `spare` rows of each `unit`, ordered by text hash.

    A unique row id breaks ties so that duplicate texts are spread across partitions.
    """
    with_row_ids = stage(
        df.withColumn("place", F.monotonically_increasing_id()), "alike"
    )
    ordered = with_row_ids.orderBy(F.xxhash64("row.text"), "place")
    ranked = rank_large_groups(
        ordered, ["unit"], F.monotonically_increasing_id(), "turn"
    )
    return ranked.filter("turn <= spare").select("row")


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on `source`, wrapping the join key in a struct to make it null-safe."""
    df, lookup = (
        side.withColumn("stratum", F.struct("source")) for side in (df, lookup)
    )
    return join_lookup(df, lookup.drop("source"), ["stratum"]).drop("stratum")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, target_ratio: float, max_epochs: float
) -> DataFrame:
    """Return `n_docs`, `source_size` and `target` for each source.

    Targets are allocated by water-filling: the words per unit of weight increase until the budget is fully
    allocated or every weighted source has reached its cap.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = stage(
        _join_by_source(
            sources, weights.groupBy("source").agg(F.max("weight").alias("weight"))
        ),
        "sources",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * float(target_ratio) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.select(
                "source",
                "n_docs",
                "source_size",
                F.least(cap, weight * scale).alias("target"),
            )
        scale = next_scale


def _sample_in_tiers(units: DataFrame, max_blocks: int, block_docs: int) -> DataFrame:
    """Round every `chance` to 0 or 1. Each tier merges the undecided units of several blocks from the previous tier."""
    decided, fan_in = [], block_docs // LANDING_DOCS
    units = units.withColumn("block", F.pmod("lot", "n_blocks"))
    while True:
        sampled = units.groupBy("source", "block").applyInArrow(
            _sample_block, units.schema
        )
        if max_blocks <= 1:
            return union_all([*decided, sampled])
        sampled = stage(sampled, "flight")
        is_decided = F.col("chance").isin(0.0, 1.0)
        decided.append(sampled.filter(is_decided))
        next_tier_cols = {
            "block": F.floor(F.col("block") / fan_in),
            "n_blocks": F.ceil(F.col("n_blocks") / fan_in),
        }
        units = sampled.filter(~is_decided).withColumns(next_tier_cols)
        max_blocks = math.ceil(max_blocks / fan_in)


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the cube method on one block, largest documents first so that small ones remain for the landing phase."""
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("chance", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(float)
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng(
        [n_blocks, block["lot"].to_numpy().view(np.uint64).sum()]
    )
    probs = round_oversized_probabilities(
        block["chance"].to_numpy(), sizes, block["source_size"][0].as_py(), rng
    )
    probs = run_flight_phase(probs, sizes, rng)
    if n_blocks == 1:
        probs = run_landing_phase(probs, sizes)
    col_index = block.schema.get_field_index("chance")
    return block.set_column(col_index, block.schema.field(col_index), pa.array(probs))


def round_oversized_probabilities(
    probs: np.ndarray, sizes: np.ndarray, source_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Take a random step for each oversized document, balancing it against all other undecided documents.

    This preserves the word count and the expectation of each probability, but not the document count.
    """
    probs = probs.copy()
    for oversized_index in np.flatnonzero(sizes > OVERSIZED_SHARE * source_size):
        undecided = np.flatnonzero(probs % 1)
        others_size = sizes[undecided].sum() - sizes[oversized_index]
        if (
            len(undecided) > LANDING_DOCS
            and oversized_index in undecided
            and others_size
        ):
            direction = np.where(
                undecided == oversized_index, others_size, -sizes[oversized_index]
            )
            probs[undecided] = _step_to_cube_face(
                probs[None, undecided], direction[None], rng
            )
    return probs


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1 until at most `LANDING_DOCS` remain fractional.

    Their sum, size-weighted sum and expectations are preserved. Any three documents have a direction that
    satisfies both balancing constraints, so disjoint triples are updated in one vectorised step.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_DOCS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - LANDING_DOCS)
        ].reshape(-1, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_cube_face(probs[triples], direction, rng)
    return probs


def _step_to_cube_face(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row along or against its direction to a face of the unit cube, preserving its expectation."""
    forward_slack = np.where(direction > 0, 1 - probs, probs)
    forward, backward = (
        1 / (np.abs(direction) / slack).max(axis=1)
        for slack in (forward_slack, 1 - forward_slack)
    )
    step_size = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step_size[:, None] * direction
    return np.where(
        np.abs(updated - np.rint(updated)) < _ROUNDING_TOLERANCE,
        np.abs(np.rint(updated)),
        updated,
    )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search to minimise the word count error.

    The document count error is also penalised, with a relative weight of 1%.
    """
    probs, undecided = probs.copy(), np.flatnonzero(probs % 1)
    if len(undecided):
        candidates = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        errors = candidates - probs[undecided]
        costs = (
            np.abs(errors @ sizes[undecided])
            + np.abs(errors.sum(axis=1)) * (sizes[undecided].mean() + 1) / 100
        )
        probs[undecided] = candidates[costs.round(6).argmin()]
    return probs
