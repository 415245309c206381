"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattweave.llm.batches import (
    Batches,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    split_text_batches,
)
from wattweave.llm.frames import broadcast_model, select_id_and_text, use_small_batches

TOKEN_ID_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 256
_BLANKS, _MARKS = " \n", ",."
_IS_BLANK, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode())) for chars in (_BLANKS, _MARKS)
)
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length`, and `ids` packed as little-endian uint32.

    Each text is encoded with the `tokenizers` file at `tokenizer_path`, and `eos_id` is appended. Only documents
    longer than `max_tokens` are split, with the remainder in the first piece. A null or empty text yields only
    `eos_id`. Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    encoder_cls = (
        CachedWordEncoder
        if CachedWordEncoder.suits(json.loads(tokenizer_json))
        else Encoder
    )
    # Python workers reuse broadcast values across tasks, so the encoder's word cache stays warm.
    encoder = broadcast_model(docs.sparkSession, encoder_cls(tokenizer_json))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            ids, counts = encoder.value.encode(batch["text"])
            n_pieces = counts // max_tokens + 1
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = counts[row_idx] % max_tokens + 1 + piece_idx * max_tokens
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, np.cumsum(counts), eos_id), lengths
                    ),
                }
            )

    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """Encode whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self.tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array(encoding.ids, TOKEN_ID_DTYPE)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class CachedWordEncoder(Encoder):
    """A faster `Encoder` that produces the same ids but only tokenizes words missing from its cache.

    A byte-level tokenizer always starts a new token at a space or newline that follows non-whitespace, and at
    punctuation that follows a letter, regardless of earlier context. The spans between these boundaries, called
    words here, can therefore be encoded independently.
    """

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "unk_token",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and all(
                char.isascii() and char not in _BLANKS + _MARKS
                for token in added_tokens
                for char in token["content"]
            )
        )

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary maps each byte to one character, so a token's length is its byte count.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._id_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_idx = self._codes(to_binary_array(data, np.diff(word_offsets)))
        starts = self._id_bounds[cache_idx]
        counts = self._id_bounds[cache_idx + 1] - starts
        return self._ids[concat_ranges(starts, counts)], np.diff(
            counts_to_offsets(counts)[word_offsets.searchsorted(text_offsets)]
        )

    def _codes(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding new words. Eviction keeps the older half, which has the frequent words."""
        while self._words.nbytes > _CACHE_BYTES:
            self._words = self._words[: len(self._words) // 2]
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > n_cached:
            ids, ends = self._encode_words(self._words[n_cached:])
            n_ids = self._id_bounds[n_cached]
            self._ids = np.concatenate([self._ids[:n_ids], ids])
            self._id_bounds = np.concatenate(
                [self._id_bounds[: n_cached + 1], n_ids + ends]
            )
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and each word's end offset. Words separated by a safe boundary share a tokenizer call."""
        data, offsets = flatten_bytes(words)
        is_batch_start = ~_find_word_boundaries(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(
            to_binary_array(data, np.diff(offsets[is_batch_start])).cast(pa.string())
        )
        return ids, np.cumsum(self._token_bytes[ids]).searchsorted(offsets[1:], "right")


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over all UTF-8 byte offsets, including the end offset."""
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    current = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    follows_non_space = (prev > 0x20) & ((prev < 0x80) | ~_IS_UNICODE_SPACE_BYTE[prev2])
    follows_letter = (prev | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_BLANK[current] & follows_non_space | _IS_MARK[current] & follows_letter
    )
    return is_boundary
