"""Tokenization of documents, and chunking of the token ids to fit a training sequence."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.support.batches import (
    Columns,
    as_numpy,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from wardlens.llm.support.rows import PassthroughTable

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 21
_WORD_CACHE_SIZE = 1 << 21
_WORDS_PER_CALL = 128
_SPACE = ord(" ")


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where encoding word by word gives the same ids."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Tokenizer wrapper that encodes Arrow arrays of text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        ids = [self._ids(text) for text in as_numpy(texts)]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(Encoder):
    """Byte-level encoder that caches token ids per word, giving the same ids as :class:`Encoder` many times faster."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids, self._word_offsets = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)

    @staticmethod
    def _word_starts(data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that are guaranteed to start a token, regardless of non-adjacent bytes."""
        is_visible_ascii = (data - np.uint8(_SPACE + 1)) < 94
        is_letter = ((data | np.uint8(32)) - np.uint8(ord("a"))) < 26
        is_start = data == _SPACE
        is_start[1:-1] &= is_visible_ascii[:-2] | is_letter[2:]
        is_start[-1:] = False
        return is_start

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, batching tokenizer calls wherever concatenation preserves word boundaries."""
        data, offsets = flatten_to_bytes(words)
        can_concat = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        buffer = data.tobytes()
        spans = pairwise([*offsets[:-1][~can_concat].tolist(), len(buffer)])
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(buffer[start:end].decode()) for start, end in spans
            ),
            ID_TYPE,
        )
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._words = pa.concat_arrays([self._words, words])
        self._word_offsets = np.append(self._word_offsets, ends + len(self._word_ids))
        self._word_ids = np.append(self._word_ids, ids)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are not yet cached."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = as_numpy(pc.index_in(self._words, words).fill_null(-1))
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        cache_indices = self._numbers(words.dictionary)
        starts = self._word_offsets[cache_indices]
        lengths = (self._word_offsets[cache_indices + 1] - starts)[
            as_numpy(words.indices)
        ]
        ids = self._word_ids[concat_ranges(starts[as_numpy(words.indices)], lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a ``tokenizers`` JSON definition, cached across tasks in each Python worker."""
    return (
        WordEncoder(definition)
        if _is_plain_byte_level_bpe(json.loads(definition))
        else Encoder(definition)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk may be shorter than ``capacity``. The tokenizer file
    is read on the driver and broadcast. Null and empty texts produce only the EOS token. Each row is treated as a
    separate document, regardless of its id.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_batch_slices(_SLICE_BYTES, batch["text"]):
                ids, offsets = encoder_for(definition.value).encode(
                    batch["text"][row_slice]
                )
                ids = np.insert(ids, offsets[1:], eos_token_id)
                lengths = np.diff(offsets) + 1
                chunk_counts = -(-lengths // capacity)
                doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                ends = (
                    lengths[doc_idx]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
                )
                starts = np.maximum(ends - capacity, 0)
                chunks = to_binary_array(ids, lengths_to_offsets(ends - starts))
                yield batch["doc_id"][row_slice].take(
                    doc_idx
                ), chunk_idx, starts, ends - starts, chunks
            pa.default_memory_pool().release_unused()

    texts = PassthroughTable(docs, "doc_id", "text").rows.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
