"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

The number of buckets per hash table grows with the data. Consecutive buckets are grouped into cells, and a query
is shuffled only to the cells it probes. The probe count is tuned empirically by measuring the recall of a bounded
sample of queries against their exact neighbours among all rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweave.functions.numeric import deterministic_uniform
from wattweave.llm.batches import Batches, concat_ranges
from wattweave.llm.cross_polytope import CrossPolytopeLSH
from wattweave.llm.frames import TILE_KEY, assign_join_tiles
from wattweave.operators.joins import join_lookup, union_all
from wattweave.sources.scratch import stage

_HIT_SCHEMA = "digest string, vec_id long, score double"
_BUCKETS_PER_CELL = 256
# Maximum number of values in a tile's vectors and in one chunk of intermediate results, respectively.
_TILE_VALUES = 1 << 22
_VALUES_PER_CHUNK = 1 << 20
# Rounding error in a matrix product depends on the row's position, so near-ties are rescored individually.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Buckets hold about `bucket_rows` rows. The probe count is tuned to reach `recall` on up to `tuning_queries` queries."""

    n_tables: int = 6
    bucket_rows: int = 64
    recall: float = 0.97
    tuning_queries: int = 256
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Rows with the query's own id are
    excluded. The score is the exact cosine similarity in double precision, and ties go to the smaller id. Rows
    with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score. The result
    is empty if there are no queries or no candidates.
    """
    # Identical vectors tie, so only their smallest ids can appear in a result. Retrieve k + 1 neighbours
    # per distinct query vector, since one of them may be the query itself.
    candidates = _top_k_per_group(
        _select_valid_vectors(vectors).withColumn("score", F.lit(1.0)), "digest", k + 1
    ).select("vec_id", "embedding")
    candidates = stage(candidates, "vectors")
    queries = stage(_select_valid_vectors(queries), "queries")
    n_rows, n_ids, max_dim = candidates.agg(
        F.count("*"), F.count_distinct("vec_id"), F.max(F.size("embedding"))
    ).first()
    (max_query_dim,) = queries.agg(F.max(F.size("embedding"))).first()
    bits = round(math.log2(max(2, n_rows / config.bucket_rows)))
    hashing = CrossPolytopeLSH(
        max(max_dim or 1, max_query_dim or 1), bits, config.n_tables, config.seed
    )

    index_schema = candidates.withColumn(
        "buckets", F.lit([0]).cast("array<long>")
    ).schema
    index = stage(
        candidates.mapInArrow(partial(_with_buckets, hashing=hashing), index_schema),
        "index",
    )
    pending = stage(queries.select("digest", "embedding").distinct(), "searches")
    n_probes = _tune_probe_count(index, pending, hashing, k + 1, config)
    hit_dfs = []
    while not hit_dfs or not pending.isEmpty():
        hit_dfs.append(
            stage(
                _top_k_per_group(
                    _probe_index(index, pending, hashing, n_probes, k + 1),
                    "digest",
                    k + 1,
                ),
                "hits",
            )
        )
        hit_counts = (
            hit_dfs[-1].groupBy("digest").agg(F.count_distinct("vec_id").alias("n"))
        )
        pending = pending.join(
            hit_counts.filter(F.col("n") >= min(k + 1, n_ids)), "digest", "left_anti"
        )
        pending = pending.filter(F.lit(n_probes < hashing.n_buckets))
        n_probes = 4 * n_probes

    query_ids = queries.select("digest", F.col("vec_id").alias("query_id"))
    hits = join_lookup(query_ids, union_all(hit_dfs), ["digest"], "inner").filter(
        "vec_id != query_id"
    )
    best_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _top_k_per_group(best_scores, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id`, `embedding` and its 128-bit `digest` for rows with an id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in range(2))
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), "embedding", digest.alias("digest")
    )


def _top_k_per_group(hits: DataFrame, group_col: str, count: int) -> DataFrame:
    """Return each group's top `count` distinct rows with their `rank`. Spark applies the limit before and after the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(group_col).orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= count).distinct()


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a float64 matrix with each row scaled to about 1 by a power of two, which preserves cosines exactly."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix.ravel()[concat_ranges(np.arange(len(lengths)) * width, lengths)] = (
        pc.list_flatten(embeddings).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _chunk_slices(count: int, values_per_row: int) -> Iterator[slice]:
    step = max(1, _VALUES_PER_CHUNK // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, count, step))


class _TopKTracker:
    """Track the top `count` candidates seen so far for each query vector."""

    def __init__(
        self,
        queries: pa.Table,
        candidates: pa.Table | pa.RecordBatch,
        width: int,
        count: int,
    ) -> None:
        self._digests = queries["digest"]
        self._ids = candidates["vec_id"].to_numpy()
        self._count = count
        self._queries = _to_scaled_matrix(queries["embedding"], width)
        self._rows = _to_scaled_matrix(candidates["embedding"], width)
        self._query_norms, self._row_norms = (
            np.sqrt((m * m).sum(axis=1)) for m in (self._queries, self._rows)
        )
        self._scores = np.full((len(queries), count), -np.inf)
        self._places = np.zeros((len(queries), count), np.int64)

    def compare(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score queries against additional rows and update the top hits. `query_idx` must be distinct and ascending."""
        for chunk in _chunk_slices(len(query_idx) if len(row_idx) else 0, len(row_idx)):
            query_chunk = query_idx[chunk]
            approx_scores = (
                self._queries[query_chunk]
                @ self._rows[row_idx].T
                / self._row_norms[row_idx]
                / self._query_norms[query_chunk, None]
            )
            threshold = np.partition(
                np.hstack([approx_scores, self._scores[query_chunk]]),
                -self._count,
                axis=1,
            )[:, -self._count, None]
            query_pos, row_pos = np.nonzero(approx_scores >= threshold - _TIE_TOLERANCE)
            for pair_chunk in _chunk_slices(len(query_pos), self._rows.shape[1]):
                self._admit(
                    query_chunk[query_pos[pair_chunk]], row_idx[row_pos[pair_chunk]]
                )

    def _admit(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        dots = (self._queries[query_idx] * self._rows[row_idx]).sum(axis=1)
        updated_idx = np.unique(query_idx)
        scores = np.append(
            dots / (self._query_norms[query_idx] * self._row_norms[row_idx]),
            self._scores[updated_idx],
        )
        query_idx = np.append(query_idx, updated_idx.repeat(self._count))
        row_idx = np.append(row_idx, self._places[updated_idx])
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_idx = order[
            query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(self._count)
        ]
        self._scores[updated_idx], self._places[updated_idx] = (
            scores[top_idx],
            row_idx[top_idx],
        )

    def hits(self) -> tuple[pa.Table, np.ndarray]:
        """Return the hits and the candidate row index of each."""
        filled = np.nonzero(self._scores > -np.inf)
        row_idx = self._places[filled]
        columns = {
            "digest": self._digests.take(filled[0]),
            "vec_id": self._ids[row_idx],
            "score": self._scores[filled],
        }
        return pa.table(columns), row_idx


def _with_buckets(batches: Batches, hashing: CrossPolytopeLSH) -> Batches:
    for batch in batches:
        for chunk in _chunk_slices(len(batch), hashing.width):
            vectors = _to_scaled_matrix(batch[chunk]["embedding"], hashing.width)
            buckets = np.column_stack(
                [hashing.buckets(vectors, table) for table in range(hashing.n_tables)]
            )
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), hashing.n_tables
            )
            yield batch[chunk].append_column(
                "buckets", bucket_lists.cast(pa.list_(pa.int64()))
            )


def _tune_probe_count(
    index: DataFrame,
    queries: DataFrame,
    hashing: CrossPolytopeLSH,
    count: int,
    config: SearchConfig,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    oversampled = queries.filter(
        deterministic_uniform("digest") * queries.count() < 2 * config.tuning_queries
    )
    sample = oversampled.orderBy("digest").limit(config.tuning_queries).toArrow()

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            tracker = _TopKTracker(sample, batch, hashing.width, count)
            tracker.compare(np.arange(len(sample)), np.arange(len(batch)))
            hits, row_idx = tracker.hits()
            yield from hits.append_column(
                "buckets", batch["buckets"].take(row_idx)
            ).to_batches()

    # Exclude the top hit: it is usually the query itself, which is found with any number of probes.
    ground_truth = _top_k_per_group(
        index.mapInArrow(brute_force_search, f"{_HIT_SCHEMA}, buckets array<long>"),
        "digest",
        count,
    )
    ground_truth = ground_truth.filter("rank > 1").toArrow()
    if not len(ground_truth):
        return 1
    query_idx = pc.index_in(ground_truth["digest"], sample["digest"]).to_numpy()
    true_buckets = (
        pc.list_flatten(ground_truth["buckets"])
        .to_numpy()
        .reshape(-1, hashing.n_tables)
    )
    vectors = _to_scaled_matrix(sample["embedding"], hashing.width)
    min_probes = np.full(len(ground_truth), np.inf)
    n_probes = 8
    while np.isfinite(min_probes).mean() < config.recall:
        n_probes *= 4
        for chunk in _chunk_slices(len(vectors), 8 * n_probes):
            hit_idx = np.flatnonzero(
                (query_idx >= chunk.start) & (query_idx < chunk.stop)
            )
            for table in range(hashing.n_tables):
                is_match = (
                    hashing.probes(vectors[chunk], table, n_probes)[
                        query_idx[hit_idx] - chunk.start
                    ]
                    == true_buckets[hit_idx, table, None]
                )
                min_probes[hit_idx] = np.minimum(
                    min_probes[hit_idx],
                    np.where(is_match.any(axis=1), is_match.argmax(axis=1) + 1, np.inf),
                )
    return int(
        np.sort(min_probes)[
            max(0, math.ceil(config.recall * len(min_probes) - _TIE_TOLERANCE) - 1)
        ]
    )


def _probe_index(
    index: DataFrame,
    queries: DataFrame,
    hashing: CrossPolytopeLSH,
    n_probes: int,
    count: int,
) -> DataFrame:
    """Return each query vector's top hits in every tile it probes. Bucket ids are unique across hash tables."""
    entries = index.select(
        "vec_id", "embedding", F.posexplode("buckets").alias("table", "own")
    )
    bucket = F.col("table").cast("long") * hashing.n_buckets + F.col("own")
    entries = entries.select("vec_id", "embedding", bucket.alias("bucket"))
    entries = entries.withColumn("cell", F.expr(f"bucket DIV {_BUCKETS_PER_CELL}"))
    probe_template = queries.withColumns(
        {"cell": F.lit(0).cast("long"), "buckets": F.lit([0]).cast("array<long>")}
    )
    probes = queries.mapInArrow(
        partial(_emit_cell_probes, hashing=hashing, n_probes=n_probes),
        probe_template.schema,
    )
    tile_fraction = F.lit(hashing.width / _TILE_VALUES)
    probes, entries = assign_join_tiles(
        probes, entries, "cell", spread_by="embedding", share=tile_fraction
    )

    def rerank(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("bucket")
        tracker = _TopKTracker(tile_queries, candidates, hashing.width, count)
        candidate_buckets = candidates["bucket"].to_numpy()
        probed_buckets = pc.list_flatten(tile_queries["buckets"]).to_numpy()
        query_idx = np.arange(len(tile_queries)).repeat(
            pc.list_value_length(tile_queries["buckets"]).to_numpy()
        )
        for bucket_id in np.unique(probed_buckets):
            tracker.compare(
                query_idx[probed_buckets == bucket_id],
                np.arange(*candidate_buckets.searchsorted([bucket_id, bucket_id + 1])),
            )
        return tracker.hits()[0]

    return (
        probes.groupBy("cell", *TILE_KEY)
        .cogroup(entries.groupBy("cell", *TILE_KEY))
        .applyInArrow(rerank, _HIT_SCHEMA)
    )


def _emit_cell_probes(
    batches: Batches, hashing: CrossPolytopeLSH, n_probes: int
) -> Batches:
    """Emit one row per query vector and cell, listing the buckets to probe in that cell."""
    for batch in batches:
        for chunk in _chunk_slices(len(batch), 8 * n_probes + hashing.width):
            vectors = _to_scaled_matrix(batch[chunk]["embedding"], hashing.width)
            for table in range(hashing.n_tables):
                buckets = (
                    np.sort(hashing.probes(vectors, table, n_probes), axis=1)
                    + table * hashing.n_buckets
                )
                cells = buckets // _BUCKETS_PER_CELL
                starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(starts, buckets.size).astype(np.int32), buckets.ravel()
                )
                probes = batch[chunk].take(starts // buckets.shape[1])
                yield probes.append_column(
                    "cell", pa.array(cells.take(starts))
                ).append_column("buckets", bucket_lists)
