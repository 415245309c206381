import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_multiset,
    generate_text,
    stored,
    with_conflicting_columns,
)
from wattweave.llm.language_id import (
    UNDETERMINED,
    TrainingConfig,
    fit_language_id_model,
    identify_languages,
    filter_by_language,
)

TRAINING_CONFIG = TrainingConfig(max_examples=450)


def generate_labelled_docs(seed: int, n_docs: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), (6, 1, 1), k=n_docs)
    return [
        (n, generate_text(rng, rng.randint(1, max_words), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training_docs(spark):
    edge_case_rows = [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (0, "unlabelled", None),
        (1, "123", "digits"),
    ]
    return with_conflicting_columns(
        stored(
            spark,
            [
                *generate_labelled_docs(0, 1200, 60),
                *edge_case_rows,
                *[(5, "thing", "aa")] * 400,
            ],
        ),
        "lot",
        "count",
    )


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_language_id_model(training_docs, TRAINING_CONFIG)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    assert model.languages == list(SYLLABLES)
    for max_words, min_accuracy in ((60, 0.99), (2, 0.9)):
        predictions = (
            identify_languages(
                stored(spark, generate_labelled_docs(1, 600, max_words)), model
            )
            .toArrow()
            .to_pandas()
        )
        is_correct = predictions.lang == predictions.lang_pred
        assert (
            is_correct.mean() >= min_accuracy
            and predictions.score.between(1 / 3, 1).all()
        )
        assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.04)


def test_model_is_sparse_and_independent_of_partitioning(training_docs, model):
    assert 1 < len(model.weights) < 0.8 * (model.idf < model.idf.max()).sum()
    refit_model = fit_language_id_model(training_docs.repartition(5), TRAINING_CONFIG)
    np.testing.assert_array_equal(refit_model.weights, model.weights)
    assert refit_model.temperature == model.temperature != 1


def test_label_noise_does_not_bias_model_towards_rarest_language(spark):
    rng = random.Random(3)
    labels = rng.choices(list(SYLLABLES), (20, 4, 1), k=4000)
    texts = (
        generate_text(rng, 12, "aa" if rng.random() < 0.15 else label)
        for label in labels
    )
    model = fit_language_id_model(
        stored(spark, zip(range(4000), texts, labels, strict=True)), TRAINING_CONFIG
    )
    assert (
        np.mean([model.predict(generate_text(rng, 12))[0] == "aa" for _ in range(300)])
        >= 0.99
    )


def test_predict_does_not_truncate_long_text(model):
    rng = random.Random(2)
    assert model.predict("12 " * 200_000 + generate_text(rng, 300, "cc"))[0] == "cc"


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "schung keitpf"),
        (5, "eaument çoi"),
        (5, "eaument çoi"),
    ]
    docs = with_conflicting_columns(stored(spark, rows), "score", "guess")
    predictions = identify_languages(docs, model)
    assert collect_multiset(predictions.where("doc_id < 4"), "lang_pred", "score") == {
        (UNDETERMINED, 0): 3
    }
    assert collect_multiset(filter_by_language(docs, model), "doc_id", "score") == {
        (None, "extra"): 1,
        (5, "extra"): 2,
    }
    assert collect_multiset(
        filter_by_language(docs, model, languages=["bb"]), "doc_id"
    ) == {(None,): 1}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (UNDETERMINED, 0)), ([(1, "only text", "zz")], ("zz", 1))],
)
def test_insufficient_training_data(spark, rows, expected):
    model = fit_language_id_model(stored(spark, rows))
    assert model.predict("anything") == expected
    assert identify_languages(stored(spark, []), model).collect() == []
