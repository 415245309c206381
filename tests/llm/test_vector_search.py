import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import stored, with_conflicting_columns
from wattweave.llm import vector_search
from wattweave.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from wattweave.llm.vector_search import SearchConfig, find_nearest_neighbours

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def collect_neighbours_by_query(neighbours_df) -> dict[int, list]:
    by_query = {}
    for row in sorted(neighbours_df.collect()):
        by_query.setdefault(row.query_id, []).append(row)
        assert row.rank == len(by_query[row.query_id])
    return by_query


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_multiprobe_starts_at_query_bucket_and_finds_neighbours_in_few_probes():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeLSH(32, bits=9, n_tables=1)
    vectors = rng.normal(size=(300, 32))
    all_probes = lsh.probes(vectors, 0, 1000)
    top_probes = lsh.probes(vectors, 0, 12)
    assert (all_probes[:, 0] == lsh.buckets(vectors, 0)).all() and (
        np.sort(all_probes) == np.arange(512)
    ).all()
    assert (top_probes == all_probes[:, :12]).all()
    neighbour_buckets = lsh.buckets(vectors + 0.3 * rng.normal(size=vectors.shape), 0)
    assert (top_probes == neighbour_buckets[:, None]).any(axis=1).mean() > 0.9


@pytest.mark.parametrize("tile_values", [1 << 22, 1 << 14])
def test_recall_against_brute_force_with_one_third_duplicate_vectors(
    spark, monkeypatch, tile_values
):
    monkeypatch.setattr(vector_search, "_TILE_VALUES", tile_values)
    matrix = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = with_conflicting_columns(
        stored(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA),
        "score",
        "rank",
        "digest",
    )
    neighbours = collect_neighbours_by_query(
        find_nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 10 = 0"),
            5,
            SearchConfig(tuning_queries=100),
        )
    )

    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    hits = 0
    assert list(neighbours) == list(range(0, 3000, 10))
    for query_id, rows in neighbours.items():
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        expected_ids = [
            n for n in np.argsort(-cosines, kind="stable")[:6] if n != query_id
        ][:5]
        assert [row.score for row in rows] == pytest.approx(
            [cosines[row.vec_id] for row in rows], abs=1e-12
        )
        assert len(rows) == 5 and rows == sorted(
            rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert query_id % 3 or [row.vec_id for row in rows] == expected_ids
        hits += len({row.vec_id for row in rows}.intersection(expected_ids)) * bool(
            query_id % 3
        )
    assert hits >= 0.9 * 5 * 200


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1, 0]),
        (1, [-3e38, 0]),
        (2, [0, 1e-40]),
        (3, [2]),
        (3, [2]),
        (4, [0, -1]),
        (4, [5, 0]),
    ]
    vectors_df = stored(
        spark,
        [*rows, (None, [1, 0]), *enumerate(invalid_vectors, start=10)],
        VECTORS_SCHEMA,
    )
    # With such a low target recall, the search must expand to return complete neighbour lists.
    neighbours = collect_neighbours_by_query(
        find_nearest_neighbours(
            vectors_df,
            vectors_df,
            9,
            SearchConfig(n_tables=1, bucket_rows=1, recall=0.01),
        )
    )
    assert {
        query_id: len(rows) for query_id, rows in neighbours.items()
    } == dict.fromkeys(range(5), 4)
    assert [(row.vec_id, row.score) for row in neighbours[0]] == [
        (3, 1),
        (4, 1),
        (2, 0),
        (1, -1),
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_queries_or_candidates(
    spark, n_vectors, n_queries
):
    vectors_df, queries_df = (
        stored(spark, [(0, [1.0, 2.0])][:n], VECTORS_SCHEMA)
        for n in (n_vectors, n_queries)
    )
    assert find_nearest_neighbours(vectors_df, queries_df).collect() == []
