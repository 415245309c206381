import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    stored,
    with_conflicting_columns,
    words,
)
from wattweave.llm.mixing import (
    LANDING_DOCS,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    round_oversized_probabilities,
    plan_mix,
)
from wattweave.llm.queries import cyclic_weights
from wattweave.session import create_small_dataframe


def make_weights_df(spark, weights: dict):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.uniform(0.05, 0.95, 60)
    sizes = np.append(rng.integers(0, 500, 50), [7.0] * 10)
    samples = np.array([run_flight_phase(probs, sizes, rng) for _ in range(600)])
    assert (
        ((samples % 1 > 0).sum(axis=1) <= LANDING_DOCS).all()
        and samples.min() == 0
        and samples.max() == 1
    )
    np.testing.assert_allclose(samples.sum(axis=1), probs.sum())
    np.testing.assert_allclose(samples @ sizes, probs @ sizes)
    np.testing.assert_allclose(
        samples.mean(axis=0), probs, atol=4 * 0.5 / math.sqrt(600)
    )


def test_sampling_compensates_for_oversized_document():
    rng = np.random.default_rng(0)
    probs = np.full(51, 0.4)
    sizes = np.append(5000.0, np.linspace(400, 10, 50))
    adjusted_probs = [
        round_oversized_probabilities(probs, sizes, sizes.sum(), rng)
        for _ in range(400)
    ]
    samples = np.array(
        [
            run_landing_phase(run_flight_phase(trial_probs, sizes, rng), sizes)
            for trial_probs in adjusted_probs
        ]
    )
    assert np.abs(samples @ sizes - probs @ sizes).max() <= 200
    assert samples[:, 0].mean() == pytest.approx(0.4, abs=0.1)


def test_landing_phase_minimizes_word_count_error():
    selection = run_landing_phase(
        np.array([0.5, 0.5, 1.0, 0.5]), np.array([10.0, 7.0, 99.0, 4.0])
    )
    assert selection.tolist() in ([1, 0, 1, 0], [0, 1, 1, 1])


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 50, None: 140, "empty": 0, "unweighted": 0}
    docs = stored(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    # Of the 300-word budget, a is capped at 20. b would get 2/3 of the other 280 but is capped at 100, leaving 180.
    plan = plan_mix(
        docs, make_weights_df(spark, {"a": 5, "b": 2, None: 1, "empty": 5, "absent": 9})
    )
    assert dict(collect_multiset(plan, "source", "target").keys()) == {
        "a": 20,
        "b": 100,
        None: 180,
        "empty": 0,
        "unweighted": 0,
    }


@pytest.mark.parametrize("block_docs", [4096, 64])
def test_sources_meet_word_and_document_targets(spark, block_docs):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(1, 200) for _ in range(1200))]
    rows = [
        (n, text, None, ("hot", "hot", "hot", "small", None)[n % 5])
        for n, text in enumerate(texts)
    ]
    rows += [
        (None, "no id", None, "hot"),
        *[(20, "again and again", None, "hot")] * 9,
        (-1, "w " * 40_000, None, "z"),
    ]
    docs = with_conflicting_columns(stored(spark, rows), "copies", "unit", "target")
    weights = make_weights_df(spark, {"hot": 3, "small": 0.3, None: 1, "z": 9})
    plan = plan_mix(docs, weights, block_docs=block_docs)
    plan_pdf = plan.toArrow().to_pandas()

    assert collect_multiset(plan) == collect_multiset(
        plan_mix(docs.repartition(5), weights, block_docs=block_docs)
    )
    assert sorted(plan_pdf["size"]) == sorted(len(words(row[1])) for row in rows)
    assert plan_pdf.groupby(
        "source", dropna=False
    ).target.first().sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    for _, group in plan_pdf.groupby("source", dropna=False):
        sampling_rate = group.target.iloc[0] / group["size"].sum()
        assert (
            set(group.copies) <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            and (group.taken == group.copies * group["size"]).all()
        )
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 100
        assert abs(group.copies.sum() - sampling_rate * len(group)) <= LANDING_DOCS / 2

    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert collect_multiset(mixed, "doc_id") == Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )


def test_copy_counts_for_duplicate_keys_are_independent_of_partitioning(spark):
    docs = stored(
        spark,
        [
            *[(7, "the same", None, "a")] * 200,
            *((None, f"text {n}", None, None) for n in range(400)),
        ],
    )
    plan_rows = [
        *((7, "a", 2, 1 + n % 2) for n in range(200)),
        *((None, None, 2, int(n < 30)) for n in range(400)),
    ]
    plan = create_small_dataframe(
        spark, plan_rows, "doc_id long, source string, size long, copies long"
    )
    mixed = collect_multiset(apply_mix(docs, plan), "text")
    assert mixed == collect_multiset(apply_mix(docs.repartition(5), plan), "text")
    assert mixed.pop(("the same",)) == 300 and list(mixed.values()) == [1] * 30


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = stored(
        spark,
        [(0, "", None, source) for source in ("é", None, "a10", "Z", "a2", "a2", "")],
    )
    assert dict(collect_multiset(cyclic_weights(docs)).keys()) == {
        "": 5,
        "Z": 2,
        "a10": 1,
        "a2": 5,
        "é": 2,
        None: 1,
    }


def test_empty_input(spark):
    docs = stored(spark, [])
    assert apply_mix(docs, plan_mix(docs, cyclic_weights(docs))).collect() == []
