"""Test that large jobs limit disk usage through few shuffles of the readings, compact copies and prompt cleanup."""

import re
import shutil
import threading
import time
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import at, make_readings_df, make_reading, values
from wattweave.columns import TIME, UNIT
from wattweave.models import examples
from wattweave.operators import joins, layout, readings
from wattweave.plans import features
from wattweave.sources import scratch
from wattweave.sources.warehouse import CURRENT_READINGS


def count_column_shuffles(column: str, plan: str) -> int:
    exchanges = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    return sum(
        bool(re.search(rf"\b{column}#", input_columns)) for input_columns in exchanges
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan_of) -> dict[str, str]:
    """Capture the query plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans[path] = plan_of(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copartitioned_join_matches_left_join(spark):
    key_exprs = ("nullif(id % 5, 0) AS place", "nullif(id % 7, 0) AS key")
    df = spark.range(70).selectExpr(*key_exprs, "id % 35 AS x")
    lookup_df = spark.range(5).selectExpr(
        "nullif(id, 0) AS key", "nullif(10 * id, 20) AS value"
    )
    joined_df = joins.make_copartitioned_join(df, ["place"], 3)(df, lookup_df, ["key"])
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
    )


def test_partition_count_scales_with_row_count(spark):
    assert [
        joins.estimate_partition_count(spark, n_rows) for n_rows in (0, 10**9, 10**10)
    ] == [2, 2000, 20_000]


def test_hot_reading_key_is_deduplicated_before_partitioning(spark, tiny_tasks):
    raw_df = make_readings_df(
        spark,
        [*(make_reading(version) for version in range(30)), make_reading(None, hour=1)],
    )
    assert values(readings.prepare_for_partitioning(raw_df)[0], "target", TIME) == [
        29,
        None,
    ]


def test_fits_run_sequentially_when_training_data_saturates_cluster(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        examples.max_concurrent_fits(spark.range(0, 1000, 1, n * cores)) for n in (1, 4)
    ] == [4, 1]


@pytest.mark.parametrize(
    "keep", [scratch.pin, lambda df: scratch.stage(df, "rows")], ids=["pin", "stage"]
)
def test_long_running_step_cleans_up_shuffle_files(monkeypatch, spark, keep):
    def list_shuffle_files() -> set[str]:
        files = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return set(re.findall(r"shuffle_\w+\.data", files.mkString(" ")))

    monkeypatch.setattr(scratch, "_LONG_STEP_SECONDS", 0)
    initial_files = list_shuffle_files()
    df = spark.range(100).repartition(3, "id")
    materialized_df = keep(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert materialized_df.count() == 100


@pytest.fixture
def fits_side_by_side(monkeypatch, spark):
    """Return a helper that reports a module's fit concurrency on data that saturates the cluster, without fitting."""

    def get_concurrency(module, evaluate) -> int:
        def capture_concurrency(spark, action, items, at_once=8):
            raise InterruptedError(at_once)

        monkeypatch.setattr(module, "concurrently", capture_concurrency)
        df = make_readings_df(spark, [make_reading(day, day=day) for day in range(40)])
        repartitioned_df = df.repartition(4 * spark.sparkContext.defaultParallelism)
        with pytest.raises(InterruptedError) as exc_info:
            evaluate(repartitioned_df.select("*", examples.feature_vector(["target"])))
        return exc_info.value.args[0]

    return get_concurrency


def test_read_matching_joins_and_merges_upserts_in_one_shuffle(
    plan_of, spark, warehouse
):
    table = warehouse.day_table(CURRENT_READINGS)
    table.upsert(
        make_readings_df(spark, [make_reading(1, hour, row_id=10) for hour in range(4)])
    )
    table.upsert(
        make_readings_df(
            spark, [make_reading(2, hour, row_id=9 + hour) for hour in range(4)]
        )
    )
    keys_df = make_readings_df(
        spark, [make_reading(0, hour) for hour in range(3)]
    ).select(UNIT, TIME)
    matched_df = table.read_matching(table.days(), keys_df, {TIME: F.col(TIME)})
    assert count_column_shuffles("target", plan_of(matched_df)) == 1
    assert values(matched_df, "target", TIME) == [1, 1, 2]


def test_chunks_overwrite_matching_timestamps_in_one_version(spark, warehouse):
    table = warehouse.day_table(CURRENT_READINGS)
    table.replace_own_times(
        make_readings_df(spark, [make_reading(1, hour)]) for hour in range(3)
    )
    table.replace_own_times(
        make_readings_df(spark, [make_reading(2, hour)]) for hour in (0, 2)
    )
    assert (values(table.read(), "target", TIME), table.versions.numbers()) == (
        [2, 1, 2],
        [1, 2],
    )


def test_whole_groups_are_packed_into_balanced_contiguous_partitions(spark):
    df = spark.range(240).selectExpr("id AS row_id", "int(id / 10) AS hour")
    partitioned_df = layout.make_fill_partitioner(
        df, ["hour"], "row_id", 4, in_chunks=False
    )(df)
    assert values(partitioned_df, layout.FILL_PARTITION, "row_id") == [
        row_id // 60 for row_id in range(240)
    ]


def test_splitting_large_groups_colocates_consecutive_hours_per_unit(spark, tiny_tasks):
    df = spark.range(6 * 80).selectExpr(
        "id AS row_id", "int(id / 80) AS hour", "id % 80 AS unit"
    )
    partitioned_df = layout.make_fill_partitioner(
        df, ["hour"], "row_id", 4, in_chunks=True
    )(df)
    partition_ids = values(
        partitioned_df.select("unit", layout.FILL_PARTITION).distinct(),
        layout.FILL_PARTITION,
    )
    assert len(partition_ids) == 80 and len(set(partition_ids)) > 2


def test_only_skewed_counties_are_split_into_areas(spark):
    df = spark.range(1010).selectExpr(
        f"id AS {UNIT}", "IF(id < 1000, NULL, 1L) AS county"
    )
    area_counts_df = (
        layout.with_area(df, df, "county").groupBy("county", layout.AREA).count()
    )
    assert values(area_counts_df.filter("county = 1"), "count") == [10]
    assert max(values(area_counts_df, "count")) < 100
