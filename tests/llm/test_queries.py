"""Test the corpus queries on the sample tables against DuckDB reference SQL, accuracy thresholds or round trips."""

import math
import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from wattweave.llm import queries
from wattweave.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def data_dir(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


def table(data_dir: str, name: str) -> dict:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()


def assert_matches_sql(result: pa.Table, data_dir: str, reference_sql: str) -> None:
    """Compare the result with a DuckDB reference query, which covers only the columns expressible in SQL."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(reference_sql))
    assert_same_rows(result.select(expected.column_names), expected)


def test_exact_duplicates(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir).toArrow(),
        data_dir,
        queries.EXACT_DUPLICATES_SQL,
    )


def test_near_duplicates(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir).toArrow(),
        data_dir,
        queries.NEAR_DUPLICATES_SQL,
    )


def test_archived_pages(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir).toArrow(),
        data_dir,
        queries.ARCHIVED_PAGES_SQL,
    )


def test_url_verdicts(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(result, data_dir, queries.URL_RULES_SQL)
    matched_pdf = result.to_pandas().dropna(subset="rule")
    assert (
        (matched_pdf.block_probability > 0.5) == (matched_pdf.verdict == "block")
    ).mean() > 0.85


def test_document_scores(spark, data_dir):
    result = queries.document_scores(spark, data_dir).toArrow()
    assert_matches_sql(result, data_dir, queries.BASE_SCORES_SQL)
    held_out = result.filter(result["held_out"]).to_pandas()
    assert (
        held_out.score.sum() > 0.98 * held_out.base_score.sum()
        and (held_out.score < 0).all()
    )


def test_document_languages(spark, data_dir):
    docs = table(data_dir, "documents")
    result = queries.document_languages(spark, data_dir).collect()
    labels = dict(zip(docs["doc_id"], docs["lang"], strict=True))
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.98
    )


def test_source_mix(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toArrow().to_pandas()
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert (
        sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources.largest / 2).all()


def test_packed_pieces(spark, data_dir):
    docs = table(data_dir, "documents")
    pieces = queries.packed_pieces(spark, data_dir).collect()
    encodings = Tokenizer.from_file(default_tokenizer()).encode_batch(
        docs["text"], add_special_tokens=False
    )
    ids = {
        n: np.array([*encoding.ids, 0], "<u4")
        for n, encoding in zip(docs["doc_id"], encodings, strict=True)
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= math.ceil(n_tokens / 2048) + 2


def test_embedding_neighbours(spark, data_dir):
    vectors = table(data_dir, "embeddings")
    result = queries.embedding_neighbours(spark, data_dir).collect()
    ids = np.array(vectors["vec_id"])
    matrix = np.array(vectors["embedding"])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (ids[q], n)
        for q in np.flatnonzero(ids % 50 == 0)
        for n in ids[np.argsort(-unit_vectors @ unit_vectors[q])[1:6]]
    }
    assert len(result) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(expected)
