import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from wattweave.llm.lm_scoring import fit_word_model, score_texts
from wattweave.llm.maxent import END, FeatureConfig, MaxEnt


def generate_patterned_text(rng: random.Random, n_phrases: int) -> str:
    """Generate four-word phrases with bigram and skip-gram dependencies.

    The first word determines the second, the second determines the fourth, and the third is random.
    """
    return " ".join(
        f"a{n} B{n} {generate_text(rng, 1)} c{n}"
        for n in rng.choices(range(30), k=n_phrases)
    )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        *(generate_patterned_text(rng, 40) for _ in range(150)),
    ]
    return [*enumerate(texts), (None, "one"), (3, "one")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_word_model(
        with_conflicting_columns(stored(spark, training_rows), "word", "n"),
        frequent_words=200,
    )


@pytest.mark.parametrize("n_tokens", [2, 8, 9, 300])
def test_conditional_token_probabilities_sum_to_one(n_tokens):
    rng = np.random.default_rng(0)
    unigram_weights = 1 / np.arange(1, n_tokens + 1)
    maxent = MaxEnt.unigram(unigram_weights, FeatureConfig(bits=8))
    maxent.weights += rng.normal(0, 2, maxent.weights.shape)
    sequences = np.column_stack(
        [np.ones((n_tokens, 2), int), np.arange(n_tokens), np.full(n_tokens, END)]
    )
    gains = maxent.log10_gains(sequences.ravel())[2::4]
    assert (unigram_weights / unigram_weights.sum()) @ 10**gains == pytest.approx(
        1, rel=1e-5
    )
    assert not np.allclose(gains, 0, atol=1e-4)


def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unseen_words(
    spark, training_rows, model
):
    counts = Counter(
        token for _, text in training_rows for token in [*words(text), None]
    )
    assert len(model.lexicon.words) <= 200 < len(counts)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        generate_patterned_text(random.Random(1), 8000),
        generate_text(random.Random(1), 50, "cc"),
    ]
    docs = with_conflicting_columns(
        stored(spark, [*enumerate(texts), (3, "one"), (None, "one")]), "rare", "score"
    )
    scores = score_texts(docs, model).collect()
    assert len(scores) == len(texts) + 2
    assert np.ptp([row.score for row in scores if row.doc_id in (3, None)]) < 1e-5
    for row in scores:
        tokens = [*words("one" if row.doc_id is None else texts[row.doc_id]), None]
        expected_base_score = sum(
            math.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert (
            row.base_score == pytest.approx(expected_base_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_model_learns_bigrams_skip_grams_and_word_order(spark, model):
    rng = random.Random(2)
    held_out_words = generate_patterned_text(rng, 200).split()
    corrupted_words = [
        f"c{rng.randrange(30)}" if n % 4 == 3 else word
        for n, word in enumerate(held_out_words)
    ]
    texts = map(
        " ".join,
        (
            held_out_words,
            corrupted_words,
            rng.sample(held_out_words, len(held_out_words)),
        ),
    )
    original, corrupted, shuffled = sorted(
        score_texts(stored(spark, enumerate(texts)), model).collect()
    )
    assert original.score > 0.75 * original.base_score
    assert corrupted.score < original.score - 100
    assert shuffled.score < shuffled.base_score == pytest.approx(original.base_score)


def test_empty_input(spark):
    empty_model = fit_word_model(stored(spark, []))
    assert score_texts(stored(spark, []), empty_model).collect() == []
    (row,) = score_texts(stored(spark, [(1, "two words")]), empty_model).collect()
    assert row[:5] == (1, 3, 0, 0, 0) and row.score == pytest.approx(0, abs=1e-6)
