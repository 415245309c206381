"""Exact deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller 2013).

1. Each partition (sender) hashes its texts to short fingerprints, sorts them, splits them by hash range and
   sends each Golomb-coded shard to the owner of that range.
2. Each owner responds with a bitmap marking the fingerprints it received more than once.
3. Only rows with a repeated fingerprint, the duplicate candidates, are shuffled and compared byte for byte.

Every other row costs only a few bytes of network traffic and is neither shuffled nor copied. Tasks keep no
state between passes, so the bitmaps are persisted to a shared folder along with their encoded fingerprints.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.llm.batches import Batches
from wattweave.llm.frames import (
    unpack_row,
    use_small_batches,
    pack_row,
    with_group_aggregates,
)
from wattweave.llm.golomb import decode, encode
from wattweave.sources.scratch import allocate_scratch_folder, stage

_WHITE_SPACE = b" \t\n\v\f\r"
_BATCHES_PER_MESSAGE = 50
_SENDERS_PER_GROUP = 16


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    return F.coalesce(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "), F.lit("")
    )


@dataclass(frozen=True)
class FingerprintExchange:
    """Protocol for detecting repeated fingerprints across partitions.

    The hash space is split into `owners` ranges of `span` values each. Responses are stored in `folder`.
    """

    owners: int
    span: int
    folder: str

    def fingerprints(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute a fingerprint for each text, ignoring ASCII whitespace.

        Removing whitespace is cheaper than collapsing it, and duplicates still get the same fingerprint.
        """
        texts = batch["row"].field("text").cast(pa.large_binary()).fill_null(b"")
        hashes = (
            xxhash.xxh3_64_intdigest(text.as_py().translate(None, _WHITE_SPACE))
            for text in texts
        )
        return (np.fromiter(hashes, np.uint64) % (self.owners * self.span)).astype(
            np.int64
        )

    def send(self, batches: Batches) -> Batches:
        """Encode a partition's fingerprints as messages to the owners of their hash ranges.

        Each fingerprint appears at most twice per message, which limits skew from heavily duplicated texts.
        """
        sender_id = TaskContext.get().partitionId()
        for chunk in batched(
            map(self.fingerprints, filter(len, batches)), _BATCHES_PER_MESSAGE
        ):
            distinct, counts = np.unique(np.concatenate(chunk), return_counts=True)
            owner_ids, offsets = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), self.span
            )
            owners, starts = np.unique(owner_ids, return_index=True)
            payloads = [encode(shard) for shard in np.split(offsets, starts[1:])]
            yield pa.record_batch(
                {
                    "sender": np.full(len(owners), sender_id),
                    "owner": owners,
                    "code": payloads,
                }
            )

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        """Add a bitmap to each of one owner's messages, marking the fingerprints it received more than once."""
        shards = [decode(payload) for payload in messages["code"].to_pylist()]
        merged = np.sort(np.concatenate(shards))
        repeat_masks = (
            merged.searchsorted(shard, "right") - merged.searchsorted(shard) > 1
            for shard in shards
        )
        return messages.append_column(
            "bitmap", pa.array(np.packbits(mask).tobytes() for mask in repeat_masks)
        )

    def _answers(
        self, sender_id: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the fingerprints and repeat mask of each response to `sender_id`, or to all senders if None."""
        fs, path = FileSystem.from_uri(self.folder)
        path += "" if sender_id is None else f"/box={sender_id // _SENDERS_PER_GROUP}"
        if fs.get_file_info(path).type == FileType.NotFound:
            return
        sender_filter = None if sender_id is None else ds.field("sender") == sender_id
        for batch in ds.dataset(path, filesystem=fs).to_batches(
            filter=sender_filter, use_threads=False
        ):
            for response in batch.to_pylist():
                shard = decode(response["code"]) + response["owner"] * self.span
                yield shard, np.unpackbits(
                    np.frombuffer(response["bitmap"], np.uint8), count=len(shard)
                ).view(bool)

    def select(self, batches: Batches, suspects: bool) -> Batches:
        """Yield a partition's duplicate candidates if `suspects` is true, or its remaining rows otherwise.

        The result for a fingerprint is the same for every sender, so rows that have changed partitions
        since the messages were sent are resolved by scanning the responses to all partitions.
        """
        sentinel = np.array([self.owners * self.span]), np.array([False])
        responses = [*self._answers(TaskContext.get().partitionId()), sentinel]
        sent_fingerprints, is_repeated = map(
            np.concatenate, zip(*responses, strict=True)
        )
        sort_order = np.argsort(sent_fingerprints)
        for batch in batches:
            fingerprints = self.fingerprints(batch)
            indices = sort_order[
                sent_fingerprints.searchsorted(fingerprints, sorter=sort_order)
            ]
            was_sent = sent_fingerprints[indices] == fingerprints
            is_candidate = was_sent & is_repeated[indices]
            if not was_sent.all():
                for shard, mask in self._answers(None):
                    is_candidate |= np.isin(fingerprints, shard[mask])
            yield batch.filter(is_candidate == suspects)


def split_duplicate_candidates(
    docs: DataFrame, spare_bits: int = 10, rows_per_owner: int = 4_000_000
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into duplicate candidates and rows known to be unique, each packed in a `row` struct.

    The false positive rate is about 1 in 2 ** `spare_bits`. Each owner receives up to roughly `rows_per_owner`
    fingerprints. `docs` is read once here and once for each result, so it should be a materialized table.
    Other inputs give the same result, but run slowly if rows change partitions between passes.
    """
    spark, n_rows = docs.sparkSession, docs.count()
    use_small_batches(spark)
    n_owners = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_owner)
    )
    folder = allocate_scratch_folder(spark, "answers")
    exchange = FingerprintExchange(
        n_owners, (n_rows << spare_bits) // n_owners + 1, folder.uri()
    )

    message_schema = "sender long, owner long, code binary"
    messages = (
        docs.select("text").select(pack_row()).mapInArrow(exchange.send, message_schema)
    )
    by_owner = messages.repartition(n_owners, "owner").groupBy("owner")
    responses = by_owner.applyInArrow(
        exchange.answer, f"{message_schema}, bitmap binary"
    )
    bucketed = responses.withColumn(
        "box", F.floor(F.col("sender") / _SENDERS_PER_GROUP)
    )
    bucketed.repartition("box").write.partitionBy("box").parquet(folder.path)

    rows = docs.select(pack_row())
    candidates, unique = (
        rows.mapInArrow(partial(exchange.select, suspects=s), rows.schema)
        for s in (True, False)
    )
    return candidates, unique


def mark_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, replacing any existing columns with those names.

    Texts are duplicates if they are byte-identical after `collapse_whitespace`, so null matches the empty
    string. Exactly one row per group is marked `kept`: the one with the smallest `doc_id`, with nulls last and
    ties broken arbitrarily. `group_size` counts all rows in the group, including identical ones. Empty input
    returns an empty result.
    """
    resolved = _resolve_duplicates(*split_duplicate_candidates(docs, spare_bits))
    return unpack_row(
        resolved,
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as `kept`, with their original columns unchanged."""
    return (
        _resolve_duplicates(*split_duplicate_candidates(docs, spare_bits))
        .filter("kept")
        .select("row.*")
    )


def _resolve_duplicates(suspects: DataFrame, unique: DataFrame) -> DataFrame:
    """Return each `row` with `keep_id`, `group_size` and `kept`.

    The duplicate candidates in `suspects` are grouped by their normalized text bytes to rule out hash collisions.
    """
    suspects = stage(
        suspects.withColumn("place", F.monotonically_increasing_id()), "suspects"
    )
    verified = with_group_aggregates(
        suspects.withColumn("bytes", collapse_whitespace("row.text").cast("binary")),
        ["bytes"],
        F.min(F.struct(F.isnull("row.doc_id"), "row.doc_id", "place")).alias("first"),
        F.count("*").alias("group_size"),
        spread_by="place",
    )
    marked = verified.selectExpr(
        "row", "first.doc_id AS keep_id", "group_size", "place = first.place AS kept"
    )
    return marked.union(unique.selectExpr("row", "row.doc_id", "1L", "true"))
