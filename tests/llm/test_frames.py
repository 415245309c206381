import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_multiset, words
from wattweave.llm import components, frames
from wattweave.llm.batches import split_words, split_text_batches
from wattweave.llm.frames import (
    TILE_KEY,
    assign_join_tiles,
    filter_most_frequent,
    sum_over_partitions,
    with_group_aggregates,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85 aZÉ😀"), max_size=12))
def test_batching_and_tokenization_preserve_all_words(texts):
    actual = []
    for batch in split_text_batches(
        iter([pa.record_batch({"text": pa.array(texts, pa.string())})]), block_bytes=700
    ):
        flat_words, counts = split_words(batch["text"])
        actual += [
            doc_words.tolist()
            for doc_words in np.split(
                flat_words.to_numpy(zero_copy_only=False), np.cumsum(counts)[:-1]
            )
        ]
    assert actual == [words(text) for text in texts]


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    grouped = with_group_aggregates(
        df, ["key"], F.count("*").alias("n"), spread_by="id", having="n > 1"
    )
    partition_counts = collect_multiset(grouped.select("n", F.spark_partition_id()))
    assert (
        {n for n, _ in partition_counts} == {1000}
        and partition_counts.total() == 1000
        and max(partition_counts.values()) < 400
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [(1, {}), (2, {9: 2}), (4, {9: 2}), (5, {9: 2, 4: 3})]
)
def test_filter_most_frequent_respects_limit_without_splitting_ties(
    spark, limit, expected
):
    counts = spark.range(1).select(F.explode(F.lit([4, 9, 1, 4, 9, 4])).alias("count"))
    assert collect_multiset(filter_most_frequent(counts, "count", limit)) == {
        (count,): n for count, n in expected.items()
    }


def test_tiled_join_matches_each_pair_in_exactly_one_tile(spark):
    left, right = (
        spark.range(n).selectExpr("id", "IF(id < 2, 1, 0) AS key") for n in (42, 62)
    )
    left, right = assign_join_tiles(
        left, right, "key", spread_by="id", share=F.lit(1 / 8)
    )
    pairs = left.join(
        right.withColumnRenamed("id", "other"), ["key", *TILE_KEY]
    ).collect()
    assert (
        len(pairs) == len({(pair.id, pair.other) for pair in pairs}) == 40 * 60 + 2 * 2
    )
    assert len({pair[:3] for pair in pairs}) == 5 * 8 + 1


def test_sums_arrays_across_partitions(spark):
    def count_by_bucket(batches):
        return np.bincount(
            pa.Table.from_batches(batches)["id"].to_numpy() % 9000, minlength=20_000
        )

    total = sum_over_partitions(
        spark.range(0, 27_000, numPartitions=4), count_by_bucket, (2, 10_000), np.int64
    )
    assert total.ravel().tolist() == [3] * 9000 + [0] * 11_000


@pytest.mark.parametrize("with_combiner", [True, False])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, with_combiner
):
    if not with_combiner:
        monkeypatch.setattr(components, "_contract", lambda batches: batches)
    chain = random.Random(0).sample(range(10, 34), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, n) for n in range(100, 150)),
        (7, 7),
        (-1, 5),
        (5, -1),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges, strict=True))), ["a", "b"])
    )
    expected = (
        dict.fromkeys(range(11, 34), 10)
        | dict.fromkeys([*range(101, 150), 200], 100)
        | {5: -1}
    )
    assert sorted(
        collect_multiset(components.connected_components(edges_df)).elements()
    ) == sorted(expected.items())


@pytest.mark.parametrize("n_words", [1, 1 << 18])
def test_bitmap_joins_are_exact_regardless_of_saturation(monkeypatch, spark, n_words):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", n_words)
    df = spark.range(600).selectExpr(
        "id % 7 AS kind", "int(nullif(id % 300 - 100, 0)) AS doc_id"
    )
    lookup_df = spark.range(-50, 400, 5).selectExpr(
        "nullif(id % 200, 5) AS doc_id", "id % 3 AS kind"
    )
    for keys_df in (lookup_df, lookup_df.select("doc_id"), lookup_df.limit(0)):
        assert collect_multiset(
            frames.bitmap_semi_join(df, keys_df)
        ) == collect_multiset(df.join(keys_df, "doc_id", "left_semi"))
        expected = df.join(keys_df, keys_df.columns, "left_anti").select(*df.columns)
        assert collect_multiset(
            frames.bitmap_anti_join(df, keys_df)
        ) == collect_multiset(expected)
