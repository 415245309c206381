"""Read and write indexed WARC archives.

The index is a Parquet table with each record's file, offset, length, URL and digest. Select records by applying
any filter or join to it. Their byte ranges are then sorted, and nearby ranges are coalesced into a single read.
Tasks open the files through PyArrow, so the folder must be on a file system that both PyArrow and Spark support.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattweave.llm.batches import Batches
from wattweave.llm.frames import use_small_batches, with_group_aggregates
from wattweave.llm.warc_format import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    decompress_member,
    build_warcinfo_record,
    members,
    build_page_record,
    parse_record,
    labelled_sha1_digest,
)
from wattweave.operators.joins import join_lookup
from wattweave.sources.folders import Folder
from wattweave.sources.scratch import stage

_HEADER_FIELDS = {
    "page_id": pa.int64(),
    **dict.fromkeys(
        ("url", "record_type", "record_id", "original_id", "digest"), "string"
    ),
}
INDEX_SCHEMA = pa.schema(
    _HEADER_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(_HEADER_FIELDS | {"payload": pa.binary()})

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Archive:
    """A folder of `*.warc.gz` files and their `index` table."""

    folder: Folder

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_dedup_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        level: int = 4,
        captured_at: datetime | None = None,
    ) -> "Archive":
        """Write one record per row of `page_id`, `url` and `html` to a folder that has no index yet.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_dedup_bytes`
        are deduplicated: the row with the largest id is stored in full, and the others become revisit records.
        Null ids sort lowest, and all rows tied for the largest id are stored in full. A null or empty URL becomes
        `about:blank`. Other columns are ignored, and empty input gives an empty index.

        Each task attempt writes its own files, and only files listed in the index belong to the archive. The index
        is published atomically after all writes finish, so a lost executor or failed run cannot corrupt the archive.
        """
        use_small_batches(pages.sparkSession)
        folder = Folder(pages.sparkSession, path)
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
        records = pages.select(F.col("page_id").cast("long"), url, payload).withColumn(
            "content", F.sha2("payload", 256)
        )
        # Use a name-based UUID so that any task can derive the same record id for a page.
        name_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
        record_id = F.regexp_replace(
            name_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )
        records = records.withColumn("record_id", record_id)
        records = join_lookup(
            records, _find_original_records(records, min_dedup_bytes), ["record_id"]
        ).drop("content")

        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            _write_files,
            folder=folder.uri(),
            date=date,
            file_bytes=file_bytes,
            level=level,
        )
        return cls._publish(
            folder, records.mapInArrow(write_files, from_arrow_schema(INDEX_SCHEMA))
        )

    @classmethod
    def adopt(cls, spark: SparkSession, path: str) -> "Archive":
        """Index a folder of externally written WARC files, which must have one gzip member per record."""
        folder = Folder(spark, path)
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.warc.gz")
            .load(folder.path)
        )
        file_names = files.select(F.substring_index("path", "/", -1).alias("file"))
        scan_files = partial(_scan_files, folder=folder.uri())
        return cls._publish(
            folder, file_names.mapInArrow(scan_files, from_arrow_schema(INDEX_SCHEMA))
        )

    @classmethod
    def _publish(cls, folder: Folder, index: DataFrame) -> "Archive":
        if (folder / "index").exists():
            raise FileExistsError(f"{folder.path} holds an archive already")
        with folder.publishing("index") as staging_dir:
            index.write.parquet(staging_dir.path)
        return cls(folder)

    def index(self) -> DataFrame:
        """Load the index, with one row per response or revisit. `original_id` is the `record_id` a revisit refers to."""
        return self.folder.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            (self.folder / "index").path
        )

    def read(
        self,
        selected: DataFrame | None = None,
        gap_bytes: int = 1 << 18,
        read_bytes: int = 8 << 20,
        task_bytes: int = 128 << 20,
    ) -> DataFrame:
        """Read the records for the selected index rows (all by default) as stored, with schema `RECORDS_SCHEMA`.

        Each read spans gaps of up to `gap_bytes` and fetches at most `read_bytes`, unless a single record is larger.
        Revisits have a null payload; see `resolve_revisits`. A corrupt record raises an error.
        """
        ranges = (self.index() if selected is None else selected).select(
            "file", "offset", "length"
        )
        (n_bytes,) = ranges.agg(F.coalesce(F.sum("length"), F.lit(0))).first()
        # The index is much smaller than the data it references, so Spark cannot size these partitions itself.
        parallelism = min(
            self.folder.spark.sparkContext.defaultParallelism,
            math.ceil(n_bytes / read_bytes),
        )
        partitioned = ranges.repartitionByRange(
            max(1, parallelism, math.ceil(n_bytes / task_bytes)), "file", "offset"
        )
        fetch = partial(
            _fetch_records,
            folder=self.folder.uri(),
            gap_bytes=gap_bytes,
            read_bytes=read_bytes,
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            fetch, from_arrow_schema(RECORDS_SCHEMA)
        )

    def with_originals(self, selected: DataFrame) -> DataFrame:
        """Return the selected index rows plus those of the original responses that their revisits refer to."""
        original_ids = selected.select(
            F.col("original_id").alias("record_id")
        ).distinct()
        return selected.unionByName(
            self.index().join(original_ids, "record_id", "left_semi")
        ).distinct()


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original response, and add that response's page id as `refers_to`.

    These values are null if the response is not in `records`. To avoid shuffling payloads, derive small columns
    from them first and resolve those instead.
    """
    records = stage(records, "records")
    is_revisit = F.col("record_type") == REVISIT
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*columns)
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    originals = originals.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    resolved = join_lookup(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[dict], gap_bytes: int, read_bytes: int
) -> Iterator[list[dict]]:
    """Group byte ranges that can be fetched in a single read. The input must be sorted by `file` and `offset`."""
    group = []
    for entry in ranges:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
            or entry["offset"] + entry["length"] - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _find_original_records(records: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Map each revisit's `record_id` to its `original` record, shuffling digests rather than payloads."""
    candidates = records.where(F.length("payload") >= min_dedup_bytes).select(
        "content", "page_id", "record_id", "url"
    )
    grouped = with_group_aggregates(
        stage(candidates, "digests"),
        ["content"],
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("copies"),
        spread_by="record_id",
        having="copies > 1",
    )
    revisits = grouped.where("page_id IS DISTINCT FROM original.page_id")
    return stage(revisits.select("record_id", "original").distinct(), "revisits")


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _parse_header(fields: dict[str, str]) -> dict:
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_id": fields.get("warc-refers-to"),
        "digest": fields.get("warc-payload-digest"),
    }


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    pages = _rows(batches)

    def write_file(first_page: dict) -> Iterator[dict]:
        file_id = uuid.uuid4()
        file_name = f"{file_id.hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(
                build_warcinfo_record(f"<{file_id.urn}>", date, file_name)
            )
            for page in chain([first_page], pages):
                digest, original = (
                    labelled_sha1_digest(page["payload"]),
                    page["original"],
                )
                length = file.write(build_page_record(page, digest, date, level))
                revisit_fields = (
                    {"record_type": REVISIT, "original_id": original["record_id"]}
                    if original
                    else {}
                )
                location = {"file": file_name, "offset": offset, "length": length}
                yield page | {
                    "record_type": RESPONSE,
                    "digest": digest,
                } | revisit_fields | location
                offset += length
                if offset >= file_bytes:
                    return

    return _batches(chain.from_iterable(map(write_file, pages)), INDEX_SCHEMA)


def _scan_files(batches: Batches, folder: str) -> Batches:
    fs, path = FileSystem.from_uri(folder)

    def scan_file(row: dict) -> Iterator[dict]:
        with fs.open_input_stream(f"{path}/{row['file']}", compression=None) as file:
            for offset, length, record in members(file):
                header = _parse_header(parse_record(record)[0])
                if header["record_type"] in (RESPONSE, REVISIT):
                    yield header | row | {"offset": offset, "length": length}

    return _batches(chain.from_iterable(map(scan_file, _rows(batches))), INDEX_SCHEMA)


def _fetch_records(
    batches: Batches, folder: str, gap_bytes: int, read_bytes: int
) -> Batches:
    fs, path = FileSystem.from_uri(folder)

    def read_group(group: list[dict]) -> Iterator[dict]:
        start = group[0]["offset"]
        end = group[-1]["offset"] + group[-1]["length"]
        with fs.open_input_file(f"{path}/{group[0]['file']}") as file:
            buffer = memoryview(file.read_at(end - start, start))
        for entry in group:
            fields, payload = parse_record(
                decompress_member(buffer[entry["offset"] - start :][: entry["length"]])
            )
            yield _parse_header(fields) | {
                "payload": None if fields["warc-type"] == REVISIT else payload
            }

    return _batches(
        chain.from_iterable(
            map(read_group, coalesce_ranges(_rows(batches), gap_bytes, read_bytes))
        ),
        RECORDS_SCHEMA,
    )
