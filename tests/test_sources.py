import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tests.rows import at, make_readings_df, make_reading, count_rows_on_disk, values
from wattweave.columns import READING_KEY, TIME
from wattweave.period import Period
from wattweave.sources import scratch
from wattweave.sources.schemas import METER_READINGS, KeyedTable
from wattweave.sources.warehouse import CURRENT_READINGS

# All file contents in this module are synthetic test data.


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def inject_failure(df):
    return df.withColumn(
        "target",
        F.when(F.col("target") < 5, F.col("target")).otherwise(F.raise_error("lost")),
    )


class TestTables:
    @pytest.fixture
    def two_days(self, spark):
        return make_readings_df(
            spark, [make_reading(1, 0), make_reading(2, 1), make_reading(9, day=1)]
        )

    def test_append_is_idempotent_per_load(self, warehouse, two_days):
        table = warehouse.append_table(METER_READINGS)
        table.create()
        assert table.read().count() == 0
        for load_id in ("first", "second", "first"):
            table.append(two_days, load_id)
        assert values(table.read(), "target", TIME) == [1, 1, 2, 2, 9, 9]
        assert values(table.read(Period.hour(at(1))), "target") == [2, 2]

    def test_replace_writes_only_new_rows_and_preserves_existing_files(
        self, spark, warehouse, two_days
    ):
        table = warehouse.day_table(
            KeyedTable("latest", METER_READINGS.schema, TIME, READING_KEY)
        )
        table.replace_days(two_days)
        snapshot_df = table.read()
        initial_files = list_files(warehouse.root.path)

        table.replace_period(
            make_readings_df(spark, [make_reading(3, 1, unit=2)]), Period.hour(at(1))
        )
        assert values(table.read(), "target", TIME) == [1, 3, 9]
        assert (
            count_rows_on_disk(table.versions.latest().path) == 2
            and table.superseded_paths() == []
        )

        table.upsert(
            two_days.limit(0), replacing=two_days.filter("target = 9"), batch="last"
        )
        assert values(table.read(), "target", TIME) == [1, 3]
        table.compact()
        assert values(table.read(), "target", TIME) == [1, 3] and table.ends_with_batch(
            "last"
        )
        assert [Path(path).name for path in table.superseded_paths()] == [
            "version=1",
            "version=2",
            "version=3",
        ]
        assert values(snapshot_df, "target", TIME) == [1, 2, 9]
        assert initial_files <= list_files(warehouse.root.path)

    def test_compacted_loads_can_be_deleted_and_are_not_appended_again(
        self, warehouse, two_days
    ):
        table = warehouse.append_table(METER_READINGS)
        for load_id in ("first", "second"):
            table.append(two_days, load_id)
            table.compact()
        while paths := table.superseded_paths():
            shutil.rmtree(paths[0])
            assert table.read().count() == 6
        table.append(two_days, "second")
        assert len(table.folder.labels("load=")) == 1
        assert values(table.read(Period.hour(at(1))), "target") == [2, 2]

    def test_failed_write_leaves_no_partial_files(self, warehouse, two_days):
        day_table = warehouse.day_table(CURRENT_READINGS)
        append_table = warehouse.append_table(METER_READINGS)
        day_table.replace_days(two_days)
        append_table.create()
        initial_files = list_files(warehouse.root.path)
        with pytest.raises(Exception, match="lost"):
            day_table.replace_days(inject_failure(day_table.read()))
        with pytest.raises(Exception, match="lost"):
            append_table.append(inject_failure(day_table.read()), "load")
        assert list_files(warehouse.root.path) == initial_files

    def test_second_concurrent_commit_fails(self, warehouse):
        versions = warehouse.versions("raced")
        with pytest.raises(FileExistsError), versions.publishing() as slow_writer_dir:
            slow_writer_dir.create()
            with versions.publishing() as fast_writer_dir:
                (fast_writer_dir / "winner").create()
        assert versions.latest().labels("") == ["winner"]


class TestScratch:
    def test_stage_writes_to_configured_checkpoint_dir(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
        assert all(
            str(tmp_path) in path
            for path in scratch.stage(session.range(3), "numbers").inputFiles()
        )

    def test_scope_cleans_up_only_its_own_folders(self, spark):
        unscoped_dir = scratch.allocate_scratch_folder(spark, "kept")
        unscoped_dir.create()
        with scratch.scratch_scope(spark):
            scoped_dir = scratch.allocate_scratch_folder(spark, "passing")
            scoped_dir.create()
        assert unscoped_dir.exists() and not scoped_dir.exists()

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
            scratch.allocate_scratch_folder(
                SimpleNamespace(sparkContext=context, conf={}), "anything"
            )
