"""Near-duplicate detection using LSH over SetSketch registers, a likelihood test and exact Jaccard verification.

Documents whose registers match in a band share a bucket. Three optimizations keep the work proportional to
the corpus size when buckets are heavily skewed, without any loss of recall:

- Identical shingle sets are deduplicated up front and represented by their minimum id.
- Members of an oversized bucket are re-bucketed by their rarest shingles (prefix filtering, Xiao et al. 2008).
  This separates documents that only share boilerplate.
- Members are first compared only with their bucket's representative. Only those still outside its cluster
  are then compared with the other members. Large buckets use a tiled join, which emits just enough edges to
  connect the clusters instead of every matching pair.

Shingles are represented as 64-bit hashes throughout.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    split_text_batches,
)
from wattweave.llm.components import connected_components, compute_star_edges
from wattweave.llm.frames import (
    TILE_KEY,
    select_id_and_text,
    assign_join_tiles,
    bitmap_semi_join,
    sum_over_partitions,
    use_small_batches,
    pack_row,
    with_group_aggregates,
    bitmap_anti_join,
)
from wattweave.llm.setsketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    SetSketch,
    compute_shingle_sets,
)
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

_SKETCH_SCHEMA = "doc_id long, size long, digest binary, registers binary"
_MEMBER_SCHEMA = "bucket long, doc_id long, size long, reach long"
_FREQUENCY_CELLS = 1 << 22
# When sizing tiles, this many shingles count as one additional row.
_TILE_ROW_SHINGLES = 1000
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`.
    The number of bands, each of `band_registers` registers, is chosen so that the false negative rate at that
    threshold is at most `miss_chance`. `crowd` and `tile_rows` only control how large buckets are processed.
    """

    shingle_words: int = 5
    percent: int = 80
    band_registers: int = 5
    miss_chance: float = 1e-7
    crowd: int = 64
    tile_rows: int = 1000

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_registers
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
        )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def is_enough[Count: (Column, np.ndarray)](
        self, overlap: Count, size: Count, other_size: Count
    ) -> Count:
        """Return whether sets of these sizes with `overlap` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the connected component, and `kept` is true if that is the row's own id.
    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle;
    blank or null text matches nothing. Rows with the same id are treated as one document, which can match on any
    of their texts. A row with a null id is kept and has no component. Other columns are ignored, and empty input
    returns an empty result.
    """
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = stage(
        texts.mapInArrow(partial(_compute_sketches, rule=rule), _SKETCH_SCHEMA),
        "sketches",
    )
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    duplicates = _find_identical_sets(valid_sketches)
    collisions = _find_band_collisions(
        bitmap_anti_join(valid_sketches, duplicates.select("doc_id", "digest")), rule
    )

    candidates = bitmap_semi_join(texts, collisions).distinct()
    sets = candidates.mapInArrow(
        partial(_compute_sketches, rule=rule, with_sets=True),
        f"{_SKETCH_SCHEMA}, shingles binary",
    )
    sets = stage(sets, "sets")
    members = _with_bucket_representatives(
        _build_candidate_buckets(collisions, sets, rule), rule
    )

    edges = duplicates.select("doc_id", "first").union(
        _verify_pairs(_pair_with_representatives(members, rule), sets, rule)
    )
    clusters = connected_components(edges)
    cross_edges = stage(
        _find_cross_cluster_links(
            _get_non_representatives(members, clusters), sets, rule
        ),
        "links",
    )
    if not cross_edges.isEmpty():
        clusters = connected_components(clusters.union(cross_edges))

    return sketches.join(clusters.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all input columns unchanged."""
    duplicate_ids = stage(
        cluster_near_duplicates(docs, rule).filter("NOT kept").select("doc_id"),
        "dropped",
    )
    return bitmap_anti_join(docs.select("doc_id", pack_row()), duplicate_ids).select(
        "row.*"
    )


def _compute_sketches(
    batches: Batches, rule: SimilarityConfig, with_sets: bool = False
) -> Batches:
    for batch in split_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        columns = {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "registers": to_binary_array(
                rule.sketch.registers(sets), np.full(len(sets), rule.sketch.size)
            ),
        }
        yield pa.record_batch(
            columns
            | (
                {"shingles": to_binary_array(np.concatenate(sets), sizes)}
                if with_sets
                else {}
            )
        )


def _decode_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(shingles)
    return np.split(data.view(np.uint64), offsets[1:] // 8)[:-1]


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower id, with the minimum such id as `first`."""
    grouped = with_group_aggregates(
        sketches.select("doc_id", "digest"),
        ["digest"],
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        spread_by="doc_id",
        having="first < last",
    )
    return stage(
        grouped.filter("doc_id > first").select("doc_id", "digest", "first"), "twins"
    )


def _find_band_collisions(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one row per document and LSH band with a collision, with the bucket size as `members`."""
    band_bytes = rule.band_registers * np.dtype(REGISTER_DTYPE).itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(rule.bands - 1)))
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = sketches.withColumn("band", band).select(
        bucket.alias("bucket"), "doc_id", "size"
    )
    bucket_size = F.count("*").alias("members")
    return stage(
        with_group_aggregates(
            bands, ["bucket"], bucket_size, spread_by="doc_id", having="members > 1"
        ),
        "bands",
    )


def _build_candidate_buckets(
    collisions: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build buckets so that each matching pair shares one in which `reach` is an upper bound on its overlap."""
    is_oversized = F.col("members") > rule.crowd
    members = collisions.filter(~is_oversized).select(
        "bucket", "doc_id", "size", F.col("size").alias("reach")
    )
    if collisions.filter(is_oversized).isEmpty():
        return members
    skewed = stage(
        bitmap_semi_join(
            sets.select("doc_id", "shingles"), collisions.filter(is_oversized)
        ),
        "crowd",
    )
    counts = sum_over_partitions(
        skewed, _count_shingles, (_FREQUENCY_CELLS,), np.float32
    )
    frequencies = skewed.sparkSession.sparkContext.broadcast(counts)
    return members.union(
        skewed.mapInArrow(
            partial(_emit_prefix_buckets, frequencies=frequencies, rule=rule),
            _MEMBER_SCHEMA,
        )
    )


def _count_shingles(batches: Batches) -> np.ndarray:
    """Count shingle document frequencies in a fixed-size hash table. Collisions make the counts upper bounds."""
    counts = np.zeros(_FREQUENCY_CELLS, np.float32)
    for batch in batches:
        np.add.at(
            counts,
            flatten_bytes(batch["shingles"])[0].view(np.int64) % _FREQUENCY_CELLS,
            np.float32(1),
        )
    return counts


def _emit_prefix_buckets(
    batches: Batches, frequencies: Broadcast, rule: SimilarityConfig
) -> Batches:
    """Emit a bucket for each prefix shingle, i.e. each that could be the first a set shares with a match.

    Prefix filtering is correct for any global ordering. Sorting by ascending frequency keeps buckets small, so
    an overestimated frequency affects performance but not recall.
    """
    for batch in filter(len, batches):
        buckets, max_overlaps, sizes = [], [], []
        for shingles in _decode_shingle_sets(batch["shingles"]):
            frequency = frequencies.value[shingles % _FREQUENCY_CELLS]
            order = np.argsort(frequency, kind="stable")
            max_overlap = np.arange(len(shingles), 0, -1)
            prefix_mask = (100 * max_overlap >= rule.percent * len(shingles)) & (
                frequency[order] > 1
            )
            buckets.append(shingles[order[prefix_mask]].view(np.int64))
            max_overlaps.append(max_overlap[prefix_mask])
            sizes.append(len(shingles))
        counts = [len(max_overlap) for max_overlap in max_overlaps]
        yield pa.record_batch(
            {
                "bucket": np.concatenate(buckets),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "size": np.repeat(sizes, counts),
                "reach": np.concatenate(max_overlaps),
            }
        )


def _with_bucket_representatives(
    members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add each bucket's representative as `leader`.

    The representative is the member with the fewest shingles rarer than the bucket's, as it is the most similar
    to the others. Members that cannot meet the threshold even against the bucket's smallest set are dropped.
    """
    aggregated = with_group_aggregates(
        members,
        ["bucket"],
        F.min(
            F.struct(
                (F.col("size") - F.col("reach")).alias("rarer"),
                "doc_id",
                "size",
                "reach",
            )
        ).alias("leader"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
        spread_by="doc_id",
        having="members > 1",
    )
    return stage(
        aggregated.filter(
            rule.is_enough(F.col("reach"), F.col("size"), F.col("smallest"))
        ),
        "members",
    )


def _filter_by_overlap_bound(
    pairs: DataFrame, other_col: str, rule: SimilarityConfig
) -> DataFrame:
    """Return distinct id pairs of a row and its `other_col` struct whose overlap bound meets the threshold."""
    max_overlap = F.least("reach", f"{other_col}.reach")
    candidates = pairs.filter(
        rule.is_enough(max_overlap, F.col("size"), F.col(f"{other_col}.size"))
    )
    return candidates.select(
        "doc_id", F.col(f"{other_col}.doc_id").alias("other_id")
    ).distinct()


def _pair_with_representatives(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    return _filter_by_overlap_bound(
        members.filter("doc_id != leader.doc_id"), "leader", rule
    )


def _get_non_representatives(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return non-representatives with their current cluster `root` and whether their representative shares it."""
    non_reps = members.filter("members > 2 AND doc_id != leader.doc_id").withColumn(
        "leader", F.col("leader.doc_id")
    )
    for id_col, root_col in (("doc_id", "root"), ("leader", "leader_root")):
        non_reps = join_lookup(
            non_reps, clusters.toDF(id_col, root_col), [id_col]
        ).withColumn(root_col, F.coalesce(root_col, id_col))
    in_rep_cluster = (F.col("root") == F.col("leader_root")).alias("inside")
    return stage(
        non_reps.select(
            "bucket", "members", "doc_id", "size", "reach", "root", in_rep_cluster
        ),
        "followers",
    )


def _find_cross_cluster_links(
    non_reps: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters within a bucket. Each has an endpoint outside the representative's cluster."""
    is_oversized = F.col("members") > rule.crowd
    small_buckets = non_reps.filter(~is_oversized)
    large_buckets = non_reps.filter(is_oversized)
    other_members = small_buckets.select(
        "bucket", F.struct("doc_id", "size", "reach", "root", "inside").alias("other")
    )
    pairs = (
        small_buckets.filter("NOT inside")
        .join(other_members, "bucket")
        .filter("other.inside OR other.root < root")
    )
    edges = _verify_pairs(_filter_by_overlap_bound(pairs, "other", rule), sets, rule)

    unresolved_buckets = large_buckets.filter("NOT inside").select("bucket")
    if unresolved_buckets.isEmpty():
        return edges
    large_buckets = join_lookup(
        large_buckets, unresolved_buckets.distinct(), ["bucket"], "left_semi"
    )
    member_sets = bitmap_semi_join(
        sets.select("doc_id", "size", "shingles"), large_buckets
    )
    large_buckets = large_buckets.select("bucket", "doc_id", "root", "inside").join(
        member_sets, "doc_id"
    )
    tile_fraction = (1 + F.col("size") / _TILE_ROW_SHINGLES) / rule.tile_rows
    sides = assign_join_tiles(
        large_buckets.filter("NOT inside"),
        large_buckets,
        "bucket",
        spread_by="doc_id",
        share=tile_fraction,
    )
    left_tiles, right_tiles = (side.groupBy("bucket", *TILE_KEY) for side in sides)

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        overlaps = _count_intersections(
            *(
                _decode_shingle_sets(side["shingles"].combine_chunks())
                for side in (left, right)
            )
        )
        left_idx, right_idx = np.nonzero(
            rule.is_enough(
                overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
            )
        )
        return compute_star_edges(
            left["root"].to_numpy()[left_idx], right["root"].to_numpy()[right_idx]
        )

    return edges.union(
        left_tiles.cogroup(right_tiles).applyInArrow(
            find_tile_edges, "high long, low long"
        )
    )


def _count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    common_shingles = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def build_incidence_matrix(
        sets: list[np.ndarray], columns: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [
                shingles.take(shingles.searchsorted(columns), mode="clip") == columns
                for shingles in sets
            ],
            np.float32,
        )

    for start in range(0, len(common_shingles), _MATRIX_COLUMNS):
        chunk = common_shingles[start : start + _MATRIX_COLUMNS]
        overlaps += (
            build_incidence_matrix(left, chunk) @ build_incidence_matrix(right, chunk).T
        ).astype(np.int64)
    return overlaps


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. Full sets are joined only to pairs that pass the sketch test."""

    def passes_sketch_test(
        left: pa.Array, right: pa.Array, sizes: np.ndarray
    ) -> np.ndarray:
        registers = (
            flatten_bytes(side)[0].view(REGISTER_DTYPE).reshape(-1, rule.sketch.size)
            for side in (left, right)
        )
        return JointLikelihood(rule.sketch, *registers, sizes).may_reach(
            rule.percent / 100, rule.miss_chance
        )

    def passes_exact_test(
        left: pa.Array, right: pa.Array, sizes: np.ndarray
    ) -> np.ndarray:
        intersections = map(
            partial(np.intersect1d, assume_unique=True),
            _decode_shingle_sets(left),
            _decode_shingle_sets(right),
        )
        return rule.is_enough(np.fromiter(map(len, intersections), np.int64), *sizes)

    for column, test in (
        ("registers", passes_sketch_test),
        ("shingles", passes_exact_test),
    ):
        pairs, lookup = stage(pairs, "pairs"), sets.select(
            "doc_id", "size", F.col(column).alias("one")
        )
        left_df, right_df = (
            bitmap_semi_join(lookup, pairs.select(F.col(key).alias("doc_id")))
            for key in ("doc_id", "other_id")
        )
        # Join the representatives last, as they can be hot keys: by then partition byte sizes expose the skew to Spark.
        pairs = join_lookup(pairs, left_df, ["doc_id"], "inner")
        pairs = join_lookup(
            pairs,
            right_df.toDF("other_id", "other_size", "other"),
            ["other_id"],
            "inner",
        )
        pairs = pairs.mapInArrow(
            partial(_filter_pair_batches, test=test), "doc_id long, other_id long"
        )
    return pairs


def _filter_pair_batches(
    batches: Batches, test: Callable[[pa.Array, pa.Array, np.ndarray], np.ndarray]
) -> Batches:
    for batch in batches:
        sizes = np.stack([batch["size"].to_numpy(), batch["other_size"].to_numpy()])
        yield batch.select(["doc_id", "other_id"]).filter(
            test(batch["one"], batch["other"], sizes)
        )
