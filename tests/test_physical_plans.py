"""Test physical plan properties that affect performance at scale and can be verified on small tables."""

import re

import pytest

from tests.rows import at
from wattweave.operators.joins import join_lookup
from wattweave.plans import analysis, features
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.scratch import pin


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a helper that captures a DataFrame's plan, preceded by the plans of its materialized intermediates."""

    def explain_and_pin(df):
        df.explain("formatted")
        return pin(df)

    for module in (analysis, features):
        monkeypatch.setattr(module, "pin", explain_and_pin)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_type}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_skew_join_splits_hot_key_with_aggregated_lookup(plan_of, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS x", "IF(id % 4 > 0, 0, id) AS county"
    )
    lookup_df = (
        session.range(40_000)
        .selectExpr("id % 20000 AS county")
        .groupBy("county")
        .count()
    )

    joined_df = join_lookup(df, lookup_df, ["county"])
    counts = [row["count"] for row in joined_df.collect()]
    assert (len(counts), counts.count(2)) == (40_000, 35_000)
    assert "skew=true" in plan_of(joined_df)
