"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import json
import pickle
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flockmart.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    offsets_to_group_ids,
    concat_ranges,
)
from flockmart.llm.texts import decode_utf8, iter_slice_bounds

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Each worker's token id cache is trimmed to this many distinct words.
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SLICE_BYTES = 4 << 20


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each ``text`` in full, append ``end_id``, and split into pieces of ``max_tokens``.

    Returns one row per piece, with ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can be
    shorter than ``max_tokens``.

    A null or empty text gives one piece containing ``end_id``. Every row is encoded, even if its id
    is null or duplicated. Other columns are ignored, and empty input gives an empty result.

    Args:
        tokenizer_file: A ``tokenizers`` JSON file. It only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(Encoder(tokenizer_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][start:end])
                ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][start:end],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-sizes // max_tokens))
    doc_idx = offsets_to_group_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = (sizes[doc_idx] - 1) % max_tokens + 1 + piece_idx * max_tokens
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": binary_array(ids, sizes_to_offsets(length)),
        }
    )


class _PickleByValue:
    """Wrapper that unpickles as the given object, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class Encoder:
    """A tokenizer that caches token ids per distinct word when that cannot change the output.

    A byte-level BPE never merges across the boundary before a space that is followed by a visible
    character. Texts are split at those boundaries and only uncached words are tokenized. Any other
    kind of tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_words = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._known = pa.array([], pa.binary())
        self._known_ids = np.zeros(0, np.uint32)
        self._known_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        texts = decode_utf8(texts).fill_null("")
        if not self._by_words:
            return self._encode_each(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_idx = self._look_up(binary_array(data, word_offsets))
        starts = self._known_bounds[cache_idx]
        sizes = self._known_bounds[cache_idx + 1] - starts
        ids = self._known_ids[concat_ranges(starts, sizes)]
        return ids, sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Mask of byte values that start neither Unicode whitespace nor an added token."""
        can_start_word = np.arange(256) > 0x20
        can_start_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            can_start_word[added_token.content.encode()[0]] = False
        return can_start_word

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_start[spaces] = self._opens_word[data[spaces + 1]]
        return is_start

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # One text per call keeps the tokenizer on the task's own core.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            [len(x) for x in ids]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since common words tend to be cached early.
            self._known = self._known[:_REMEMBERED_WORDS]
            self._known_bounds = self._known_bounds[: _REMEMBERED_WORDS + 1]
            self._known_ids = self._known_ids[: self._known_bounds[-1]]
        encoded = words.dictionary_encode()
        dict_idx = pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return cache_idx[encoded.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words in batches, using token byte lengths to split the ids by word."""
        data, offsets = flatten_bytes(words)
        can_concat = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=offsets[-1]) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            binary_array(data, offsets[~can_concat]).cast(pa.string())
        )
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._known = pa.concat_arrays([self._known, words])
        self._known_bounds = np.append(self._known_bounds, len(self._known_ids) + ends)
        self._known_ids = np.append(self._known_ids, ids)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens cover exactly the input bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    has_boundary_sensitive_tokens = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not model.get("end_of_word_suffix")
        and not model.get("continuing_subword_prefix")
        and not has_boundary_sensitive_tokens
    )
