"""Text tokenization with a public byte-level BPE vocabulary."""

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    from_list_array,
    slice_batches,
    positions_within_groups,
    to_utf8_bytes,
)
from tallyhouse.llm.frames import select_id_and_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that the 50k byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs without a word break overflow the tokenizer's stack, so they are encoded in chunks.
_SAFE_CHUNK_PATTERN = re.compile(r".{1,20000}", re.DOTALL)
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a local `.tiktoken` file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


def tokenize_documents(
    documents: DataFrame, vocabulary: dict[bytes, int], max_length: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `token_start`, `n_tokens` and `token_ids`.

    Each row holds at most `max_length` ids, packed as the bytes of a `token_id_dtype` array. Every
    document ends with an EOS token, whose id is one past the vocabulary's largest. Null text yields
    only that token. The vocabulary is shipped to executors in the task closure.
    """
    schema = "doc_id long, token_start long, n_tokens long, token_ids binary"
    return select_id_and_text(documents).mapInArrow(
        partial(_tokenize, vocabulary, max_length), schema
    )


def token_id_dtype(vocabulary: dict[bytes, int]) -> np.dtype:
    """Return uint16 if it can hold every token id including EOS, otherwise uint32."""
    return np.dtype(np.uint16 if max(vocabulary.values()) + 1 < 2**16 else np.uint32)


class _WordTokenCache(dict):
    """A bounded, lazily populated cache that maps words to their packed token ids."""

    def __init__(self, vocabulary: dict[bytes, int]):
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )
        self._encode = encoding.encode_ordinary
        self._type = token_id_dtype(vocabulary).char

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return b"".join(
                array(self._type, self._encode(chunk))
                for chunk in _SAFE_CHUNK_PATTERN.findall(word)
            )
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids = array(self._type, self._encode(word)).tobytes()
        return ids


def _pretokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's offsets into them.

    Splits occur before each space adjacent to a visible ASCII character, a boundary no token spans.
    """
    texts = to_utf8_bytes(column)
    text_starts = sizes_to_bounds([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    prev_visible = np.roll(is_visible, 1)
    next_visible = np.roll(is_visible, -1)
    next_visible[text_starts[text_starts > 0] - 1] = False
    is_boundary = np.append((data == 0x20) & (prev_visible | next_visible), True)
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


def _tokenize(
    vocabulary: dict[bytes, int], max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _WordTokenCache(vocabulary)
    eos_token_id = max(vocabulary.values()) + 1
    dtype = token_id_dtype(vocabulary)
    for batch in slice_batches(batches, 4 * 2**20):
        words, word_bounds = _pretokenize(batch["text"])
        words = words.dictionary_encode()
        packed = list(
            map(cache.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        ids_by_word = to_list_array(
            np.frombuffer(b"".join(packed), dtype),
            sizes_to_bounds(list(map(len, packed))) // dtype.itemsize,
        )
        ids, id_bounds = from_list_array(ids_by_word.take(words.indices))
        ids, lengths = (
            np.insert(ids, id_bounds[word_bounds[1:]], eos_token_id),
            np.diff(id_bounds[word_bounds]) + 1,
        )

        n_chunks = -(-lengths // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = positions_within_groups(n_chunks) * max_length
        counts = np.minimum(lengths[doc_indices] - starts, max_length)
        sequences = [chunk.tobytes() for chunk in np.split(ids, np.cumsum(counts)[:-1])]
        doc_ids = batch["doc_id"].take(doc_indices)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "token_start": starts,
                "n_tokens": counts,
                "token_ids": sequences,
            }
        )
