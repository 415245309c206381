import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
)
from wattweave.llm import golomb
from wattweave.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)

LONG_TEXT = generate_text(random.Random(0), 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\nb",
    "ab",
    " a b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
    *["hot"] * 60,
]
ROWS = [
    *enumerate(TEXTS + [f"unique {n}" for n in range(100)]),
    (3, "one"),
    (None, "one"),
    (None, "no id"),
    (3, "two"),
]


def brute_force_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), n == 0)
        for ids in groups.values()
        for n, doc_id in enumerate(ids)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**62)))
def test_golomb_codes_round_trip(numbers):
    assert golomb.decode(
        golomb.encode(np.array(sorted(numbers), np.int64))
    ).tolist() == sorted(numbers)


def test_golomb_encoded_size_is_near_entropy_bound():
    numbers = np.sort(np.random.default_rng(0).integers(10_000 << 20, size=10_000))
    assert 8 * len(golomb.encode(numbers)) / 10_000 < 20 + math.log2(math.e) + 0.2


@pytest.mark.parametrize("spare_bits", [10, 0])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, spare_bits):
    marked = mark_exact_duplicates(
        with_conflicting_columns(stored(spark, ROWS), "kept", "bytes"), spare_bits
    )
    assert collect_multiset(
        marked, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_exact_dedup(ROWS)


def test_duplicate_candidate_split_is_independent_of_partitioning(spark):
    files = stored(spark, ROWS).inputFiles()
    session = spark.newSession()
    candidates, unique = split_duplicate_candidates(session.read.parquet(*files))
    n_candidates = sum(
        n
        for n in Counter(
            re.sub(r"[ \t\n]", "", text or "") for _, text in ROWS
        ).values()
        if n > 1
    )
    assert (candidates.count(), unique.count()) == (
        n_candidates,
        len(ROWS) - n_candidates,
    )
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (candidates.count(), unique.count()) == (
        n_candidates,
        len(ROWS) - n_candidates,
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_conflicting_columns(
        stored(
            spark, [(2, "x", "aa"), (1, "x", "bb"), (1, "x", "bb"), (5, None), (6, "")]
        ),
        "kept",
    )
    extras = ("extra",) * 6
    assert collect_multiset(drop_exact_duplicates(docs)) == {
        (1, "x", "bb", None, *extras): 1,
        (5, None, None, None, *extras): 1,
    }


def test_empty_input(spark):
    assert mark_exact_duplicates(stored(spark, [])).collect() == []
