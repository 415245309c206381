"""Check that document text is not shuffled, even when no table is small enough for an automatic broadcast join."""

import random

import pytest

from tests.llm.corpus import collect_multiset, stored
from wattweave.llm import frames
from wattweave.llm.mixing import apply_mix, plan_mix
from wattweave.llm.near_dedup import drop_near_duplicates
from wattweave.llm.queries import cyclic_weights
from wattweave.session import create_small_dataframe


@pytest.fixture
def docs(spark):
    """Build 4 MB of poorly compressible random hex text. The last document is a near duplicate of the first."""
    no_broadcast_session = spark.newSession()
    rng = random.Random(3)
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [" ".join(rng.randbytes(20).hex() for _ in range(500)) for _ in range(200)]
    return stored(no_broadcast_session, list(enumerate([*texts, f"{texts[0]} more"])))


@pytest.fixture
def shuffled_bytes(request, spark, docs):
    """Yield a function that returns the shuffle bytes written by the current test so far."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_shuffle_write_bytes() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(
            store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_shuffle_write_bytes
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_near_dedup_does_not_shuffle_dissimilar_texts(docs, shuffled_bytes):
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        docs.filter("doc_id < 200")
    )
    assert 0 < shuffled_bytes() < 1_000_000


def test_whole_plan_mix_does_not_shuffle_texts(docs, shuffled_bytes):
    plan = plan_mix(docs, cyclic_weights(docs))
    mixed = collect_multiset(apply_mix(docs, plan, whole_plan=True))
    assert 0 < shuffled_bytes() < 1_000_000
    assert mixed == collect_multiset(apply_mix(docs, plan))


@pytest.mark.parametrize("n_words", [1, 1 << 18])
def test_whole_plan_mix_matches_default_with_colliding_duplicate_or_null_ids(
    monkeypatch, spark, n_words
):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", n_words)
    ids = [*range(90), 7, 7, 8, None, None]
    docs = stored(
        spark, [(doc_id, f"text {n}", None, "a") for n, doc_id in enumerate(ids)]
    )
    plan_rows = [(doc_id, "a", 2, n % 4) for n, doc_id in enumerate(ids)]
    plan = create_small_dataframe(
        spark, plan_rows, "doc_id long, source string, size long, copies long"
    )
    assert collect_multiset(apply_mix(docs, plan, whole_plan=True)) == collect_multiset(
        apply_mix(docs, plan)
    )
