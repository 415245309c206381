import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from wattweave.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wattweave.llm.setsketch import JointLikelihood, SetSketch


def brute_force_near_dedup(rows, shingle_size: int) -> Counter:
    shingle_sets = []
    for doc_id, text in rows:
        tokens = words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(tokens[n : n + shingle_size])
                    for n in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
                },
            )
        )
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            left_set
            and None not in (left_id, right_id)
            and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
        ):
            min_root, max_root = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return Counter(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate documents on both sides of the similarity threshold.

    Also includes a transitive chain of near duplicates, a passage shared by many documents, and edge cases.
    """
    rng = random.Random(1)

    def replace_random_words(text: str, n_edits: int) -> str:
        tokens = text.split()
        for index in rng.sample(range(len(tokens)), n_edits):
            tokens[index] = generate_text(rng, 1, "bb")
        return " ".join(tokens)

    template = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    chain_text = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "a b c a",
        long_text,
        replace_random_words(long_text, 50),
        *[passage.upper()] * 30,
    ]
    texts += [replace_random_words(template, rng.randint(2, 6)) for _ in range(80)]
    texts += [f"{generate_text(rng, rng.randint(5, 40))} {passage}" for _ in range(60)]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 250, 10)
    ]
    # With four-word shingles, Jaccard similarity is exactly 80/100 for the first pair and 79/100 for the second.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("xxyy", (103, 83, 103, 82), strict=True)
    ]
    texts += [generate_text(rng, 100) for _ in range(30)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, template),
        (900, chain_text),
        (901, chain_text),
        (901, long_text),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(4),
        SimilarityConfig(4, crowd=1, tile_rows=8),
        SimilarityConfig(5, crowd=1000),
    ],
)
def test_clusters_match_brute_force(spark, rule):
    rows = generate_near_duplicate_corpus()
    clusters = cluster_near_duplicates(
        with_conflicting_columns(stored(spark, rows), "bucket", "root"), rule
    )
    assert collect_multiset(clusters) == brute_force_near_dedup(
        rows, rule.shingle_words
    )


def test_large_bucket_is_clustered_despite_dissimilar_representative(spark):
    """The document with the fewest rare shingles has all the bucket's shared shingles plus a more frequent passage."""
    rng = random.Random(2)
    template = generate_text(rng, 100)
    passage = generate_text(rng, 60, "cc")
    texts = [f"{template} {passage}", *(f"{template} own{n}" for n in range(150))]
    rows = list(enumerate(texts + [f"other{n} {passage}" for n in range(200)]))
    assert collect_multiset(
        cluster_near_duplicates(stored(spark, rows), SimilarityConfig(tile_rows=60))
    ) == brute_force_near_dedup(rows, 5)


def test_drop_near_duplicates_preserves_all_columns(spark):
    text = generate_text(random.Random(0), 200)
    docs = with_conflicting_columns(
        stored(spark, [(4, text), (2, f"{text} more", "aa"), (7, None), (None, text)]),
        "kept",
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = {(2, "aa", "extra"): 1, (7, None, "extra"): 1, (None, None, "extra"): 1}
    assert collect_multiset(deduped, "doc_id", "lang", "kept") == expected


def test_empty_input(spark):
    assert cluster_near_duplicates(stored(spark, [])).collect() == []


def test_merged_registers_equal_union_registers():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    sketch = SetSketch()
    small, large, union, empty = sketch.registers(
        [elements[:2], elements[1:], elements, elements[:0]]
    )
    np.testing.assert_array_equal(sketch.merge(small, large), union)
    np.testing.assert_array_equal(sketch.registers([elements[:2]])[0], small)
    assert not empty.any()


@pytest.mark.parametrize(
    ("shared", "only_one", "only_other"),
    [(400, 50, 50), (400, 0, 100), (100, 100, 200), (4, 1, 0)],
)
def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    shared, only_one, only_other
):
    sketch = SetSketch()
    union_size = shared + only_one + only_other
    elements = np.random.default_rng(1).integers(
        2**64, size=(300, union_size), dtype=np.uint64
    )
    left, right = (
        sketch.registers(list(sets))
        for sets in (elements[:, : only_one + shared], elements[:, only_one:])
    )
    likelihood = JointLikelihood(
        sketch, left, right, np.tile([[shared + only_one], [shared + only_other]], 300)
    )
    similarity = shared / union_size
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert likelihood.estimate().std() < 1.1 * np.sqrt(
        similarity * (1 - similarity) / sketch.size
    )
    assert set(likelihood.may_reach(0.8, 1e-7)) == {similarity >= 0.8}
