"""Parquet tables that jobs write to.

Every write goes to a staging folder that is renamed into place when complete. A failed job therefore leaves
the table unchanged, concurrent readers are unaffected, and existing files are never modified or deleted. New
readers skip folders superseded by compaction, and `superseded_paths` lists them for retention cleanup.
"""

import functools
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from wattweave.period import DAY, Period
from wattweave.sources.folders import Folder, VersionedFolder
from wattweave.sources.schemas import KeyedTable, TimeSeriesTable
from wattweave.sources.scratch import stage, write_parquet

DAY_COLUMN = "stored_day"
_LOAD_PREFIX = "load="
_REPLACES_PREFIX = "_replaces="
_BATCH_PREFIX = "_batch="
_COMPACTED = "compacted"
_WHOLE, _CHANGES = "stored", "changed"
# For periods up to this length, selecting partitions by path is faster than having Spark list and prune the table.
_SHORT_PERIOD = 31 * DAY


def collect_distinct_days(df: DataFrame, layout: TimeSeriesTable) -> set[date]:
    """Collect the distinct dates in `df`. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(layout.day()).distinct().collect()}


def _write_by_day(
    df: DataFrame,
    layout: TimeSeriesTable,
    folder: Folder,
    day_column: str = DAY_COLUMN,
    rebalance: bool = True,
) -> None:
    # Rebalancing writes few files for a small partition and splits a large one across many tasks.
    dated_df = df.withColumn(day_column, layout.day())
    write_parquet(
        dated_df.hint("rebalance", day_column) if rebalance else dated_df,
        folder.path,
        day_column,
        "append",
    )


def _list_day_partitions(
    table_folder: Folder, prefix: str, days: Collection[date] | None
) -> list[str]:
    """List partition paths for `days` (all if None) across loads or versions, without listing other days' files."""
    day_glob = (
        "*" if days is None else "{" + ",".join(day.isoformat() for day in days) + "}"
    )
    return (
        table_folder.find(f"{prefix}*/*_day={day_glob}") if days is None or days else []
    )


def _read_folders(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    )


class SnapshotTable:
    """A table that is fully refreshed on each write. Readers get the latest version."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.versions = VersionedFolder(folder)
        self.schema = schema

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def write(self, df: DataFrame) -> None:
        with self.versions.publishing() as staging:
            write_parquet(df.select(*self.schema.names), staging.path)

    def read(self) -> DataFrame:
        latest = self.versions.latest()
        return latest.spark.read.schema(self.schema).parquet(latest.path)


class AppendTable:
    """An append-only table of named loads, partitioned as `load=<name>/stored_day=<day>`."""

    def __init__(self, folder: Folder, layout: TimeSeriesTable) -> None:
        self.folder = folder
        self.layout = layout

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self) -> None:
        self.folder.create()

    def loads(self) -> list[str]:
        """Return the names of loads that have not been superseded by compaction."""
        return sorted(set(self.folder.labels(_LOAD_PREFIX)) - self._replaced())

    def _replaced(self) -> set[str]:
        markers = self.folder.find(f"{_LOAD_PREFIX}{_COMPACTED}-*/{_REPLACES_PREFIX}*")
        return {marker.rpartition(_REPLACES_PREFIX)[2] for marker in markers}

    def _path(self, load_name: str) -> str:
        return f"{self.folder.path}/{_LOAD_PREFIX}{load_name}"

    def superseded_paths(self) -> list[str]:
        """Return the paths of deletable superseded loads, excluding any whose markers refer to loads still on disk."""
        superseded = self._replaced().intersection(self.folder.labels(_LOAD_PREFIX))
        folders = (
            self.folder / f"{_LOAD_PREFIX}{load_name}"
            for load_name in sorted(superseded)
        )
        return [
            folder.path
            for folder in folders
            if superseded.isdisjoint(folder.labels(_REPLACES_PREFIX))
        ]

    def append(
        self,
        df: DataFrame,
        load_name: str,
        replacing: Iterable[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Append `df`, superseding the loads in `replacing`. This is a no-op if `load_name` was already written."""
        if (
            not (self.folder / f"{_LOAD_PREFIX}{load_name}").exists()
            and load_name not in self._replaced()
        ):
            with self.folder.publishing(f"{_LOAD_PREFIX}{load_name}") as staging:
                _write_by_day(
                    df.select(*self.layout.schema.names),
                    self.layout,
                    staging,
                    rebalance=rebalance,
                )
                for replaced_load in replacing:
                    (staging / f"{_REPLACES_PREFIX}{replaced_load}").create()

    def append_history(self, df: DataFrame, load_name: str) -> None:
        """Append a large multi-day backfill without a shuffle, which would need several times the table's disk space.

        Each task writes one file per day instead. Use `compact` if this produces too many small files.
        """
        self.append(df, load_name, (), False)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge all loads into one, applying `transform` to their rows. Concurrently appended loads are preserved."""
        if loads := self.loads():
            self.append(
                transform(self._read(loads, None)),
                f"{_COMPACTED}-{uuid.uuid4().hex}",
                loads,
            )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or only those in `period`, scanning just the matching day partitions."""
        return self._read(self.loads(), period)

    def _read(self, loads: Collection[str], period: Period | None) -> DataFrame:
        spark = self.folder.spark
        paths = set(map(self._path, loads))
        if period and period.end - period.start <= _SHORT_PERIOD:
            day_paths = (
                p
                for p in _list_day_partitions(self.folder, _LOAD_PREFIX, period.days())
                if posixpath.dirname(p) in paths
            )
            return _read_folders(spark, self.layout.schema, day_paths).filter(
                self.layout.within(period)
            )
        schema = StructType([*self.layout.schema, StructField(DAY_COLUMN, DateType())])
        df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*sorted(paths))
        )
        if period:
            df = df.filter(
                period.whole_days().holds_date(DAY_COLUMN) & self.layout.within(period)
            )
        return df.select(*self.layout.schema.names)


class DayPartitionedTable:
    """A mutable, merge-on-read table partitioned by day.

    A version holds either full day snapshots, as `version=<n>/stored_day=<day>`, or deltas, as
    `version=<n>/changed_day=<day>`. Readers take a day's latest snapshot and apply subsequent deltas, so write
    cost scales with the changed rows. `compact` merges the deltas into a snapshot to avoid that shuffle on read.
    """

    def __init__(self, folder: Folder, layout: KeyedTable) -> None:
        self.spark = folder.spark
        self.versions = VersionedFolder(folder)
        self.layout = layout

    @staticmethod
    def _in_use(paths: Iterable[str]) -> dict[str, list[str]]:
        """Map each partition (a day or the reports) to the paths of its latest snapshot and subsequent deltas."""
        active_paths: dict[str, list[str]] = {}
        for path in sorted(
            paths, key=lambda path: int(posixpath.dirname(path).rpartition("=")[2])
        ):
            kind, _, partition = posixpath.basename(path).partition("_")
            active_paths[partition] = (
                [path] if kind == _WHOLE else [*active_paths.get(partition, ()), path]
            )
        return active_paths

    def _day_paths(self, days: Collection[date] | None = None) -> dict[date, list[str]]:
        active_paths = self._in_use(
            _list_day_partitions(self.versions.folder, VersionedFolder.PREFIX, days)
        )
        return {
            date.fromisoformat(name.partition("=")[2]): paths
            for name, paths in active_paths.items()
        }

    def _report_paths(self) -> list[str]:
        return self._in_use(
            self.versions.folder.find(f"{VersionedFolder.PREFIX}*/*_reports")
        ).get("reports", [])

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def days(self, candidate_days: Collection[date] | None = None) -> set[date]:
        return set(self._day_paths(candidate_days))

    def superseded_paths(self) -> list[str]:
        """Return the paths of versions and partitions that new readers no longer use."""
        paths = self.versions.folder.find(
            f"{VersionedFolder.PREFIX}*/{{{_WHOLE},{_CHANGES}}}_*"
        )
        active_paths = set(chain.from_iterable(self._in_use(paths).values()))
        active_versions = {posixpath.dirname(path) for path in active_paths}
        earlier_versions = [
            self.versions.at(version).path for version in self.versions.numbers()[:-1]
        ]
        stale_paths = [
            path
            for path in paths
            if path not in active_paths and posixpath.dirname(path) in active_versions
        ]
        return [
            path for path in earlier_versions if path not in active_versions
        ] + stale_paths

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current rows for `days` (all if None). The result is isolated from later writes."""
        path_groups = self._day_paths(days).values()
        df = self._written(paths[0] for paths in path_groups if len(paths) == 1)
        if paths_to_merge := [
            path for paths in path_groups if len(paths) > 1 for path in paths
        ]:
            df = df.union(self._prevailing(self._written(paths_to_merge)))
        return df.filter("is_removal IS NULL").select(*self.layout.schema.names)

    def read_matching(
        self,
        days: Collection[date],
        keys_df: DataFrame,
        derived_columns: Mapping[str, Column],
    ) -> DataFrame:
        """Read the current rows for `days` that match `keys_df` on key columns or `derived_columns` computed from them.

        The semi join and the delta merge share one shuffle. The result includes the derived columns.
        """
        raw_df = self._written(
            chain.from_iterable(self._day_paths(days).values())
        ).withColumns(dict(derived_columns))
        df = self._prevailing(
            raw_df.join(keys_df, keys_df.columns, "left_semi"), keys_df.columns
        )
        return df.filter("is_removal IS NULL").drop("change", "is_removal")

    def _written(self, paths: Iterable[str]) -> DataFrame:
        schema = (
            StructType([*self.layout.schema])
            .add("change", LongType())
            .add("is_removal", BooleanType())
        )
        return _read_folders(self.spark, schema, paths)

    def _prevailing(
        self, raw_df: DataFrame, partition_by: Iterable[str] = ()
    ) -> DataFrame:
        sequence_column = self.layout.rising
        ordering = (
            (F.desc(sequence_column), F.asc("change"))
            if sequence_column
            else (F.desc("change"), F.asc("is_removal"))
        )
        rank = F.rank().over(
            Window.partitionBy(
                *dict.fromkeys([*partition_by, *self.layout.key])
            ).orderBy(*ordering)
        )
        return raw_df.withColumn("place", rank).filter("place = 1").drop("place")

    def read_period(self, period: Period) -> DataFrame:
        return self.read(period.days()).filter(self.layout.within(period))

    def reports(self, schema: StructType) -> DataFrame:
        """Read the report rows written by all `upsert` calls."""
        return _read_folders(self.spark, schema, self._report_paths())

    def upsert(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        batch: str | None = None,
        report: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Upsert `df` by key and delete the rows whose keys appear only in `replacing`.

        Only the delta is written. The `batch` name (see `ends_with_batch`) and `report` are committed with it.
        `rebalance` is unnecessary when each input partition covers only a few days.
        """
        changes_df = df.select(*self.layout.schema.names)
        if replacing is not None:
            tombstones_df = replacing.select(
                *self.layout.key, F.lit(True).alias("is_removal")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(
            "change", F.lit(self.versions.next_number()).cast("long")
        )
        with self.versions.publishing() as staging:
            _write_by_day(
                changes_df, self.layout, staging, f"{_CHANGES}_day", rebalance
            )
            if report is not None:
                report.write.parquet((staging / f"{_CHANGES}_reports").path)
            if batch:
                (staging / f"{_BATCH_PREFIX}{batch}").create()

    def ends_with_batch(self, batch: str) -> bool:
        """Return whether `batch` is the last committed batch, the only one that a restarted stream can replay."""
        return self.exists() and batch in self.versions.latest().labels(_BATCH_PREFIX)

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the day partitions present in `df`, and truncate any other partitions listed in `days`."""
        with self.versions.publishing() as staging:
            self._write_days(df, days, staging, rebalance)

    def _write_days(
        self,
        df: DataFrame,
        days: Iterable[date],
        staging: Folder,
        rebalance: bool = True,
    ) -> None:
        _write_by_day(
            df.select(*self.layout.schema.names),
            self.layout,
            staging,
            rebalance=rebalance,
        )
        for empty_day in {day.isoformat() for day in days}.difference(
            staging.labels(f"{DAY_COLUMN}=")
        ):
            (staging / f"{DAY_COLUMN}={empty_day}").create()

    def replace_period(
        self, df: DataFrame, period: Period, rebalance: bool = True
    ) -> None:
        """Overwrite `period` with `df`, whose rows must fall within it. Rows outside the period are not rewritten."""
        self.upsert(
            df,
            replacing=self.read_period(period) if self.days(period.days()) else None,
            rebalance=rebalance,
        )

    def replace_own_times(self, updates: DataFrame | Iterable[DataFrame]) -> None:
        """Overwrite all rows at the timestamps present in `updates`, a bulk load spanning many hours.

        Multiple DataFrames are computed sequentially and committed together. Each task writes one file per
        day, because a shuffle would need more disk space than the table itself.
        """
        dfs = [updates] if isinstance(updates, DataFrame) else updates
        if not self.exists():
            with self.versions.publishing() as staging:
                for df in dfs:
                    self._write_days(df, (), staging, rebalance=False)
            return
        updates = functools.reduce(
            DataFrame.unionByName, (stage(df, self.layout.name) for df in dfs)
        )
        hours_df = F.broadcast(updates.select(self.layout.time_column).distinct())
        unchanged_df = self.read(collect_distinct_days(updates, self.layout)).join(
            hours_df, self.layout.time_column, "left_anti"
        )
        self.replace_days(
            unchanged_df.unionByName(updates.select(*unchanged_df.columns)),
            rebalance=False,
        )

    def compact(self, min_folders: int = 2) -> None:
        """Rewrite each day that spans at least `min_folders` folders as a single snapshot, without changing any rows."""
        days = {
            day for day, paths in self._day_paths().items() if len(paths) >= min_folders
        }
        if not days:
            return
        with self.versions.publishing() as staging:
            self._write_days(self.read(days), days, staging)
            if report_paths := self._report_paths():
                self.spark.read.parquet(*report_paths).hint("rebalance").write.parquet(
                    (staging / f"{_WHOLE}_reports").path
                )
            for batch in self.versions.latest().labels(_BATCH_PREFIX):
                (staging / f"{_BATCH_PREFIX}{batch}").create()
