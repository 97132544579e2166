"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. Byte-level BPE never merges across a space that follows a visible
character, so texts are split there and each distinct word is encoded once per worker and cached. The ids
match those from encoding the full text. Other tokenizer types encode each text without splitting.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fairday.llm.batches import (
    Batches,
    to_list_array,
    to_binary_array,
    list_sizes,
    list_values,
    sizes_to_offsets,
    get_text_buffers,
    iter_text_chunks,
)

TOKEN_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit of the per-worker word cache. On overflow, keep the oldest half, which holds the common words.
MAX_REMEMBERED_BYTES = 12 * 2**20
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class TokenizerSettings:
    """Tokenizer file path and end-of-document token id.

    If ``path`` is unset, the default file in ``TOKENIZER_DIR`` is used. Only the driver needs the
    file. No special tokens are added. Special tokens that appear in the text are encoded as their
    reserved ids unless ``special_tokens_as_text`` is set.
    """

    path: str | None = None
    end_id: int = 0
    special_tokens_as_text: bool = False


class EncodedBatch(NamedTuple):
    """Consecutive tokenized documents. Document i is ``ids[offsets[i]:offsets[i + 1]]``, including its end token."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def _splits_at_spaces(config: dict) -> bool:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and [
            splitter.get(option) for option in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces whose preceding character is guaranteed not to be whitespace."""
    starts = data == 0x20
    starts[1:] &= data[:-1] > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return starts


class Encoder:
    """Encodes arrays of texts, caching token ids by word."""

    def __init__(self, tokenizer_json: str, end_id: int, special_tokens_as_text: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._end_id = end_id
        self._by_words = _splits_at_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        # The empty word is the end-of-document sentinel.
        self._words = pa.array([b""], pa.large_binary())
        self._word_ids = pa.array([[end_id]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end token after each text, and the per-text offsets."""
        if not self._by_words:
            encoded = [[*self._ids(text), self._end_id] for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), TOKEN_TYPE
            ), sizes_to_offsets([len(ids) for ids in encoded])
        data, offsets = get_text_buffers(texts)
        starts = _word_start_mask(data)
        starts[offsets[offsets < len(data)]] = True
        word_offsets = np.sort(
            np.concatenate([np.flatnonzero(starts), offsets[1:], offsets[-1:]]),
            kind="stable",
        )
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        codes = dict_array.indices[len(self._words) :]
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._encode_words(dict_array.dictionary[len(self._words) :]),
            ]
        )
        self._remember(dict_array.dictionary, word_ids)
        tokens = word_ids.take(codes)
        end_offsets = np.cumsum(list_sizes(tokens))[codes.to_numpy() == 0]
        return list_values(tokens), np.concatenate([[0], end_offsets])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch words that cannot merge with their neighbour into shared calls, then split the ids by byte length."""
        data, offsets = get_text_buffers(words)
        is_chunk_start = ~_word_start_mask(data)[offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_binary_array(data, offsets[np.append(is_chunk_start, True)]).cast(
            pa.large_string()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, chunks.to_pylist())), TOKEN_TYPE
        )
        return to_list_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )

    def _remember(self, words: pa.Array, word_ids: pa.Array) -> None:
        n_cached = len(words)
        while n_cached > 1 and words[:n_cached].nbytes > MAX_REMEMBERED_BYTES:
            n_cached //= 2
        self._words, self._word_ids = words[:n_cached], word_ids[:n_cached]


def broadcast_tokenizer(
    spark: SparkSession, tokenization: TokenizerSettings
) -> Broadcast:
    """Broadcast the tokenizer file to the executors. Its size is independent of the corpus."""
    path = Path(
        tokenization.path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    )
    encoder_args = (
        path.read_text(encoding="utf-8"),
        tokenization.end_id,
        tokenization.special_tokens_as_text,
    )
    return spark.sparkContext.broadcast({"arguments": encoder_args})


def encode_batches(batches: Batches, tokenizer: Broadcast) -> Iterator[EncodedBatch]:
    """Encode batches of ``doc_id`` and non-null ``text`` within a task, preserving input order."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(*worker_state["arguments"])
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            yield EncodedBatch(
                batch["doc_id"][chunk],
                *worker_state["encoder"].encode(batch["text"][chunk])
            )
    # Arrow's memory pool would otherwise retain freed memory while the worker is idle.
    pa.default_memory_pool().release_unused()
