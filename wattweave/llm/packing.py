"""Pack document pieces into training sequences using best-fit vector bin packing (Panigrahy et al. 2011).

A piece consumes three resources in a sequence: tokens, one document slot, and attention, whose cost is the
square of the piece's length. Pieces are hash-partitioned into shards, so every shard has the corpus's length
distribution regardless of source or input order. Each shard is packed in descending order of length.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattweave.llm.batches import coalesce_batches
from wattweave.llm.frames import unpack_row, pack_row
from wattweave.sources.scratch import stage

# Takes the weights, a piece's demand and the remaining capacity (`room`) of each feasible sequence, and returns
# a cost per sequence. Demand and remaining capacity are fractions of the total capacity.
FitHeuristic = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SEQUENCES_PER_SHARD = 1 << 36


def residual_norm(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Prefer the sequence with the least remaining capacity after placement, by weighted squared norm."""
    return (room - demand) ** 2 @ weights


def dot_product_score(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Prefer the sequence where the projected demand covers the largest fraction of the remaining capacity vector."""
    return -(room @ (weights * demand)) / (room**2 @ weights)


@dataclass(frozen=True)
class VectorBestFit:
    """Per-sequence capacities and the placement heuristic. `weights` apply to tokens, documents and attention.

    `attention` defaults to the cost of one full-length piece, which adds no constraint.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: FitHeuristic = residual_norm

    @property
    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each piece a sequence and offset in input order, opening a new sequence when none fits."""
        capacity = self.capacity
        weights = np.array(self.weights)
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        remaining = np.asfortranarray(np.tile(capacity, (len(lengths), 1)))
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        n_open = 0
        for piece_idx, demand in enumerate(demands):
            feasible = (remaining[:n_open, 0] >= demand[0]).nonzero()[0]
            if len(feasible):
                feasible = feasible[
                    (remaining[feasible, 1] >= demand[1])
                    & (remaining[feasible, 2] >= demand[2])
                ]
            if len(feasible):
                sequence_id = feasible[
                    self.rule(
                        weights, demand / capacity, remaining[feasible] / capacity
                    ).argmin()
                ]
            else:
                sequence_id, n_open = n_open, n_open + 1
            sequence_ids[piece_idx], offsets[piece_idx] = (
                sequence_id,
                self.tokens - remaining[sequence_id, 0],
            )
            remaining[sequence_id] -= demand
        return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with a `length`, replacing any columns of those names.

    Every row is placed, including duplicates, and a null length is treated as 0. A piece that exceeds the sequence
    capacity raises ValueError. Ties are broken by row hash, so the result is independent of input partitioning.
    Each shard holds about `pieces_per_shard` pieces and adds at most one partially filled sequence of overhead.
    Empty input produces no sequences.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    hashable_cols = (
        F.col(f"`{name.replace('`', '``')}`")
        for name, dtype in pieces.dtypes
        if "map<" not in dtype
    )
    staged = stage(
        pieces.select(pack_row(), length, F.xxhash64(*hashable_cols).alias("lot")),
        "pieces",
    )
    n_pieces, min_length, max_length = staged.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if n_pieces and not 0 <= min_length <= max_length <= packer.longest_piece:
        raise ValueError(
            f"pieces must have 0 to {packer.longest_piece} tokens, not {min_length} to {max_length}"
        )

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_id = key[0].as_py() * _SEQUENCES_PER_SHARD
        # A shard only spans multiple chunks when duplicate rows skew it.
        for chunk in coalesce_batches(batches, 4 * pieces_per_shard):
            shard = chunk.sort_by([("length", "descending"), ("lot", "ascending")])
            sequence_ids, offsets = packer.place(shard["length"].to_numpy())
            yield from pa.table(
                {
                    "row": shard["row"],
                    "sequence_id": base_id + sequence_ids,
                    "offset": offsets,
                }
            ).to_batches()
            base_id += sequence_ids.max() + 1

    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))
    # Packing is CPU-heavy relative to row size, so Spark must not coalesce the partitions based on their size.
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = staged.withColumn("shard", F.pmod("lot", F.lit(n_shards))).repartition(
        n_partitions, "shard"
    )
    schema = StructType(
        [staged.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return unpack_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output by `sequence_id` into `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
