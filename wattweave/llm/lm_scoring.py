"""Document scoring with a maximum-entropy language model trained on the corpus.

Every word in the training texts is counted. The most frequent words, up to a fixed limit, get their own token ids
and are broadcast to the executors. All other words share one rare-word class, whose probability is divided among
them by count. Those counts are looked up with a join, so the full vocabulary need not fit in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweave.llm.batches import (
    Batches,
    counts_to_offsets,
    split_words,
    split_text_batches,
)
from wattweave.llm.frames import (
    broadcast_model,
    select_id_and_text,
    filter_most_frequent,
    sum_over_partitions,
    use_small_batches,
)
from wattweave.llm.maxent import END, FAN_OUT, FeatureConfig, MaxEnt
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

SMOOTHING = 0.1
RARE, _FIRST_WORD = END + 1, END + 2

_BLOCK_BYTES = 4 << 20
_PARTIAL_COUNT_BYTES = 12 << 20
_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """The frequent-word vocabulary and each token's log10 unigram probability. `RARE` is scored as an unseen word."""

    words: pa.Array
    log10_unigram: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated token ids, the token count per text including `END`, and the `RARE` words."""
        words, counts = split_words(texts)
        vocab_indices = pc.index_in(words, self.words)
        tokens = pc.add(vocab_indices, _FIRST_WORD).fill_null(RARE).to_numpy()
        return (
            np.insert(tokens, np.cumsum(counts), END),
            counts + 1,
            words.filter(vocab_indices.is_null()),
        )


@dataclass(frozen=True)
class WordModel:
    """A fitted language model. `counts` is the staged table of every training `word` and its count `n`."""

    counts: DataFrame
    train_tokens: int
    lexicon: Lexicon
    maxent: MaxEnt


def fit_word_model(
    docs: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    frequent_words: int = 1 << 18,
    steps: int = 2,
) -> WordModel:
    """Fit a language model on the full `text` of every row, including duplicates. Null text is treated as empty.

    Texts are split on ASCII whitespace, with A-Z lowercased and an `END` token appended. They are hashed by
    `doc_id` into `steps` shards. For each shard, all tasks run gradient descent from the same weights and their
    updates are merged. The weights therefore depend slightly on the partitioning; the counts do not.
    """
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, n long"
    )
    counts = stage(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_texts = docs.count()
    n_distinct, n_words = counts.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    short_words = counts.filter(F.octet_length("word") <= _FREQUENT_WORD_BYTES)
    vocab = (
        filter_most_frequent(short_words, "n", frequent_words).toArrow().sort_by("word")
    )

    vocab_counts = vocab["n"].to_numpy()
    # The rare class reserves mass for one unseen word. `END` counts as seen only if there is at least one text.
    rare_mass = n_words - vocab_counts.sum() + SMOOTHING * (n_distinct - len(vocab) + 1)
    total_mass = n_words + n_texts + SMOOTHING * (n_distinct + (n_texts > 0) + 1)
    unigram = (np.concatenate([[n_texts, 0], vocab_counts]) + SMOOTHING) / total_mass
    lexicon = Lexicon(vocab["word"].combine_chunks(), np.log10(unigram))
    maxent = MaxEnt.unigram(
        np.concatenate([[n_texts + SMOOTHING, rare_mass], vocab_counts + SMOOTHING]),
        features,
    )

    for step in range(steps):
        shard = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step).select(
            "text"
        )
        maxent.absorb(_aggregate_weight_updates(shard, lexicon, maxent))
    return WordModel(counts, n_words + n_texts, lexicon, maxent)


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each input row.

    `score` is the model's log10 probability of the full text, including `END`. `base_score` is the same under a
    unigram model with additive `SMOOTHING`. `n_known` counts the tokens seen in training. A null or empty text
    consists only of `END`. Rows are scored independently, even with null or duplicate ids. Other columns are
    ignored. A model trained on an empty corpus gives every text a `base_score` of 0.
    """
    model_broadcast = broadcast_model(docs.sparkSession, (model.lexicon, model.maxent))

    def score_batches(batches: Batches) -> Batches:
        lexicon, maxent = model_broadcast.value
        for block in split_text_batches(batches, _BLOCK_BYTES):
            tokens, counts, rare = lexicon.encode(block["text"])
            offsets = counts_to_offsets(counts)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": counts,
                    "base": np.add.reduceat(
                        lexicon.log10_unigram[tokens], offsets[:-1]
                    ),
                    "gain": np.add.reduceat(maxent.log10_gains(tokens), offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        counts_to_offsets(tokens == RARE)[offsets].astype(np.int32),
                        rare,
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, base double, gain double, rare array<string>"
    helper_cols = {"place": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
    scored = stage(
        select_id_and_text(docs)
        .mapInArrow(score_batches, schema)
        .withColumns(helper_cols),
        "scores",
    )

    # All rare words were scored as unseen above. Correct the scores of those that occur in the training data.
    known_rare = join_lookup(
        scored.select("place", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "inner",
    )
    corrections = known_rare.groupBy("place").agg(
        F.count("*").alias("n_seen"),
        F.sum(F.log10(F.col("n") + SMOOTHING) - math.log10(SMOOTHING)).alias("credit"),
    )
    n_known = F.col("n_tokens") - F.col("n_rare") + F.coalesce("n_seen", F.lit(0))
    base_score = F.col("base") + F.coalesce("credit", F.lit(0.0))
    return scored.join(corrections, "place", "left").select(
        "doc_id",
        "n_tokens",
        (n_known if model.train_tokens else F.lit(0)).cast("long").alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts, buffered up to a size limit so that a task emits each word roughly once."""
    vocab, counts = None, np.zeros(0, np.int64)
    for block in split_text_batches(batches, _BLOCK_BYTES):
        words, _ = split_words(block["text"])
        encoded = (
            words if vocab is None else pa.concat_arrays([vocab, words])
        ).dictionary_encode()
        merged_counts = np.bincount(
            encoded.indices.to_numpy()[len(counts) :], minlength=len(encoded.dictionary)
        )
        merged_counts[: len(counts)] += counts
        vocab, counts = encoded.dictionary, merged_counts
        if vocab.nbytes > _PARTIAL_COUNT_BYTES:
            yield pa.record_batch({"word": vocab, "n": counts})
            vocab, counts = None, counts[:0]
    if vocab is not None:
        yield pa.record_batch({"word": vocab, "n": counts})


def _aggregate_weight_updates(
    texts: DataFrame, lexicon: Lexicon, maxent: MaxEnt
) -> np.ndarray:
    model_broadcast = broadcast_model(texts.sparkSession, (lexicon, maxent))

    def train_partition(batches: Batches) -> np.ndarray:
        task_lexicon, task_maxent = model_broadcast.value
        return task_maxent.learn(
            task_lexicon.encode(b["text"])[0]
            for b in split_text_batches(batches, _BLOCK_BYTES)
        )

    update = sum_over_partitions(
        texts, train_partition, (*maxent.features.shape, FAN_OUT + 1), np.float32
    )
    model_broadcast.destroy()
    return update
