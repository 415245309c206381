"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweave.sources.scratch import stage

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "aa": ("th", "ing", "er", "wh", "ou", "st", "ea", "ly"),
    "bb": ("sch", "ung", "ei", "ü", "keit", "pf", "en", "zu"),
    "cc": ("eau", "é", "oi", "ment", "ç", "que", "aux", "ou"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "ÀB   c\x0bd\x1ce",
    "😀 😀",
    "12 + 3",
    "a\x00b <|endoftext|>  x",
)

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def stored(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
    n_files: int = 3,
) -> DataFrame:
    """Write rows to a multi-file Parquet table and read it back. Missing trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return stage(spark.createDataFrame(table).coalesce(n_files), "test-table")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys(("row", "place", "salt", "size", "a.b", *names), F.lit("extra"))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
