"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample using
FTRL-Proximal with elastic net regularisation (McMahan et al. 2013). Part of the sample is held out to calibrate
the probabilities by temperature scaling (Guo et al. 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.functions.numeric import deterministic_uniform
from wattweave.llm.batches import Batches, split_text_batches
from wattweave.llm.frames import (
    broadcast_model,
    sum_over_partitions,
    unpack_row,
    use_small_batches,
    pack_row,
)
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

UNDETERMINED = "und"

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FIT_SCHEMA = "languages array<string>, used binary, weights binary, temperature double"
_SAMPLING_BUCKETS = 1 << 40
_EXCERPT_WORDS = 8
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature hashing and FTRL hyperparameters.

    N-grams of up to `order` characters are hashed to 2 ** `bits` features. The weights are fitted on at most
    `max_examples` texts, balanced across languages as far as the available data allows.
    """

    order: int = 3
    bits: int = 18
    max_examples: int = 4000
    epochs: int = 2
    learning_rate: float = 0.3
    smoothing: float = 0.1
    l1: float = 0.25
    l2: float = 1.0


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


def count_ngrams(text: str, training: TrainingConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram feature indices of the full text and their counts.

    The text is lowercased, and all non-letter ASCII characters are treated as the same separator.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    code_points = code_points * ((code_points - ord("a") < 26) | (code_points > 127))
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(training.order):
        hashes = (hashes[:-1] + code_points[offset:]) * _NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - training.bits), return_counts=True)


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier with sparse weights.

    `rows` maps each feature index to its row in `weights`. Features with no non-zero weight share a row of zeros.
    """

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float
    training: TrainingConfig

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most probable language and its probability, breaking ties alphabetically."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        features, counts = count_ngrams(text, self.training)
        logits = tf_idf(features, counts, self.idf) @ self.weights.take(
            self.rows[features], axis=0
        )
        probs = _softmax(logits / self.temperature)
        return self.languages[probs.argmax()], probs.max()


def fit_language_id_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageIdModel:
    """Fit a classifier on the `text` and `lang` columns, skipping rows with no label or no letters.

    Duplicate rows all count towards the document frequencies but are deduplicated in the training sample. The
    result is independent of partitioning. If there are no usable rows, the model has no languages.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select(
        _valid_utf8_text().alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = stage(labelled.groupBy("lang").count(), "languages")
    n_languages, n_texts = lang_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()

    counter = partial(_count_document_frequencies, training=training)
    frequencies = sum_over_partitions(
        labelled.select("text"), counter, (1 << training.bits,), np.int64
    )
    idf = (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)

    def fit(examples: pa.Table) -> pa.Table:
        languages = sorted(examples["lang"].unique().to_pylist())
        train, holdout = _split_examples(examples.sort_by("lot"), languages, idf)
        weights = _fit_ftrl(train, len(languages), training)
        nonzero = weights.any(axis=1)
        sparse = {"used": [nonzero.tobytes()], "weights": [weights[nonzero].tobytes()]}
        return pa.table(
            {
                "languages": [languages],
                **sparse,
                "temperature": [_fit_temperature(holdout, weights)],
            }
        )

    sample = _sample_examples(
        join_lookup(labelled, lang_counts, ["lang"]), max(1, n_languages), training
    )
    for languages, nonzero, weights, temperature in (
        sample.groupBy().applyInArrow(fit, _FIT_SCHEMA).collect()
    ):
        nonzero, weights = np.frombuffer(nonzero, bool), np.frombuffer(
            weights, np.float32
        ).reshape(-1, len(languages))
        rows = np.cumsum(nonzero, dtype=np.int32) * nonzero
        return LanguageIdModel(
            languages,
            idf,
            rows,
            np.pad(weights, ((1, 0), (0, 0))),
            temperature,
            training,
        )
    return LanguageIdModel(
        [],
        idf,
        np.zeros(len(idf), np.int32),
        np.zeros((1, 0), np.float32),
        1.0,
        training,
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score` to every row, replacing any columns of those names.

    Predictions use only `text`, without truncation. If it is null or has no letters, or the model has no
    languages, the prediction is `UNDETERMINED` with a score of 0.
    """
    predictions = docs.select(pack_row(), _predict_language(docs, model).alias("guess"))
    return unpack_row(
        predictions, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a probability of at least `min_score`.

    `languages` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions = docs.select(pack_row(), _predict_language(docs, model).alias("guess"))
    return predictions.filter(
        F.col("guess.language").isin(allowed) & (F.col("guess.score") >= min_score)
    ).select("row.*")


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _predict_language(docs: DataFrame, model: LanguageIdModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("language string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [model_broadcast.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic, or Spark may evaluate it again for a filter on its result.
    return predict_batch.asNondeterministic()(_valid_utf8_text())


def _count_document_frequencies(
    batches: Batches, training: TrainingConfig
) -> np.ndarray:
    frequencies = np.zeros(1 << training.bits, np.int64)
    for batch in batches:
        for text in batch["text"]:
            frequencies[count_ngrams(text.as_py(), training)[0]] += 1
    return frequencies


def _sample_examples(
    labelled: DataFrame, n_languages: int, training: TrainingConfig
) -> DataFrame:
    """Sample at most `max_examples` distinct texts and return n-gram counts for each text and a short excerpt."""
    rate = training.max_examples / n_languages / F.col("count")
    sampled = (
        labelled.filter(deterministic_uniform("text") < rate)
        .select("lang", "text")
        .distinct()
    )
    # Order by a hash independent of the sampling hash, or the last examples would all be in the rarest language.
    sampled = sampled.withColumn(
        "lot", F.pmod(F.xxhash64("lang", "text"), F.lit(_SAMPLING_BUCKETS))
    )
    schema = "lot long, lang string, views array<struct<features: array<int>, counts: array<int>>>"
    examples = stage(
        sampled.mapInArrow(
            partial(_count_text_and_excerpt_ngrams, training=training), schema
        ),
        "examples",
    )
    (max_bucket,) = (
        examples.select("lot")
        .orderBy("lot")
        .limit(training.max_examples)
        .agg(F.max("lot"))
        .first()
    )
    return examples.filter(F.col("lot") <= F.lit(max_bucket))


def _count_text_and_excerpt_ngrams(
    batches: Batches, training: TrainingConfig
) -> Batches:
    """Count the n-grams in each full text and in a short excerpt of it.

    Full texts are easy to classify, so excerpts are included to train and calibrate the model on short inputs.
    """
    views_type = pa.list_(
        pa.struct({"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})
    )

    def iter_views(bucket: int, text: str) -> Iterator[str]:
        words = text.split()
        start = bucket // _EXCERPT_WORDS % len(words)
        yield text
        yield " ".join(words[start : start + 1 + bucket % _EXCERPT_WORDS])

    for block in split_text_batches(batches):
        rows = zip(block["lot"].to_pylist(), block["text"].to_pylist(), strict=True)
        ngram_counts = [
            [count_ngrams(view, training) for view in iter_views(*row)] for row in rows
        ]
        yield block.select(["lot", "lang"]).append_column(
            "views", pa.array(ngram_counts, views_type)
        )


def _split_examples(
    sample: pa.Table, languages: list[str], idf: np.ndarray
) -> tuple[list[Example], list[Example]]:
    """Split the sample into training and calibration examples, holding out every fifth text per language."""
    train = []
    holdout = []
    lang_counts = np.zeros(len(languages), int)
    for language, views in zip(
        sample["lang"].to_pylist(), sample["views"], strict=True
    ):
        label = languages.index(language)
        lang_counts[label] += 1
        for view in views:
            features = view["features"].values.to_numpy()
            counts = view["counts"].values.to_numpy()
            split = train if lang_counts[label] % _CALIBRATION_FOLDS else holdout
            split.append(Example(features, tf_idf(features, counts, idf), label))
    return train, holdout


def _fit_ftrl(
    examples: list[Example], n_languages: int, training: TrainingConfig
) -> np.ndarray:
    """Fit weights by FTRL-Proximal. A weight is exactly 0 while its adjusted gradient sum is within the L1 penalty."""
    grad_sums, grad_norms = np.zeros((2, 1 << training.bits, n_languages), np.float32)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = grad_sum - grad_sum.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.smoothing + grad_norm) / training.learning_rate + training.l2
        )

    for features, values, label in examples * training.epochs:
        grad_sum, grad_norm = grad_sums.take(features, axis=0), grad_norms.take(
            features, axis=0
        )
        weights = compute_weights(grad_sum, grad_norm)
        errors = _softmax(values @ weights).astype(np.float32)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        grad_norms[features] = new_norm = np.sqrt(grad_norm**2 + gradient**2)
        grad_sums[features] = (
            grad_sum
            + gradient
            - (new_norm - grad_norm) / training.learning_rate * weights
        )
    return compute_weights(grad_sums, grad_norms)


def _fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Grid search for the maximum-likelihood softmax temperature. Return 1 if there are no examples."""
    if not examples:
        return 1.0
    logits = np.array(
        [example.values @ weights[example.features] for example in examples]
    )
    label_indices = np.arange(len(examples)), [example.label for example in examples]
    return float(
        max(
            _TEMPERATURES,
            key=lambda t: np.log(_softmax(logits / t)[label_indices] + 1e-300).sum(),
        )
    )
