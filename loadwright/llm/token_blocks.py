"""Encode whole texts as blocks of word hashes, which are smaller than the raw text and faster to re-read."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from loadwright.llm.batches import (
    to_numpy,
    lengths_to_offsets,
    chunk_by_weight,
    to_utf8_buffers,
)
from loadwright.llm.packed import pack, unpack
from loadwright.llm.texts import sanitize_text

BYTES_PER_BLOCK = 3_000_000

# Sentinel hash values for the start-of-text and end-of-text markers.
START, END = 0, 1

_HASH_SEED = 42
# The five XXH64 primes.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# Small enough for a batch to stay in the CPU cache through all mixing steps.
_HASH_BATCH_SIZE = 16_000
# Hashing is vectorized up to this many bytes per word. Only the tail of a longer word needs a separate call.
_HEAD_BYTES = 64
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_token_blocks(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per block: per-text arrays of ``passthrough_cols``, ``lang`` and ``n_words``, and packed tokens."""
    texts_df = docs_df.select(*passthrough_cols, "lang", sanitize_text().alias("text"))
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in texts_df.dtypes[:-1]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), BYTES_PER_BLOCK
            ):
                yield _encode_block(batch[chunk])

    return texts_df.mapInArrow(
        encode_batches,
        f"{array_fields}, n_words array<long>, vocabulary binary, codes binary",
    )


class TokenBlock:
    """A decoded row of ``build_token_blocks``.

    ``tokens`` concatenates the token hashes of all texts, including start and end markers, seeded by language.
    ``codes`` holds each token's index into ``vocabulary``. For each text, ``sizes`` holds its token count
    and ``languages`` holds the XXH64 of its ``lang``.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_index: int = 0):
        self.sizes = to_numpy(rows["n_words"][row_index].values) + 2
        self.languages = _hash_texts(rows["lang"][row_index].values.fill_null("")).view(
            np.int64
        )
        self.vocabulary = unpack(rows["vocabulary"][row_index].as_py())[0]
        self.codes = unpack(rows["codes"][row_index].as_py())[0].view(np.int64)
        self.tokens = self.vocabulary[self.codes]


def extended(grams: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one token: the XXH64 of the token's eight bytes, seeded with the n-gram hash."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    hashes = np.empty(len(tokens), np.uint64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        chunk = slice(start, start + _HASH_BATCH_SIZE)
        state = (grams[chunk] + (prime5 + 8)) ^ (
            rotate_left(tokens[chunk] * prime2, 31) * prime1
        )
        state = rotate_left(state, 27) * prime1 + prime4
        state = (state ^ state >> 33) * prime2
        state = (state ^ state >> 29) * prime3
        hashes[chunk] = state ^ state >> 32
    return hashes


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    word_lists = pc.ascii_split_whitespace(batch["text"])
    data, byte_offsets = to_utf8_buffers(word_lists.values)
    lengths = np.diff(byte_offsets)
    non_empty = np.flatnonzero(lengths > 0)
    word_counts = np.diff(np.searchsorted(non_empty, to_numpy(word_lists.offsets)))
    token_offsets = lengths_to_offsets(word_counts + 2)
    lang_hashes = _hash_texts(batch["lang"].fill_null(""))

    tokens = np.empty(token_offsets[-1], np.uint64)
    is_word = np.ones(token_offsets[-1], bool)
    for marker, positions in (
        (START, token_offsets[:-1]),
        (END, token_offsets[1:] - 1),
    ):
        tokens[positions], is_word[positions] = (
            extended(lang_hashes, np.full_like(lang_hashes, marker)),
            False,
        )
    tokens[is_word] = _hash_words(
        data,
        byte_offsets[non_empty],
        lengths[non_empty],
        np.repeat(lang_hashes, word_counts),
    )
    codes, vocabulary = pd.factorize(tokens, size_hint=len(tokens) // 4)

    metadata = batch.drop_columns("text").append_column(
        "n_words", pa.array(word_counts)
    )
    arrays = {
        name: pa.ListArray.from_arrays([0, len(batch)], metadata[name])
        for name in metadata.column_names
    }
    return pa.record_batch(
        {**arrays, "vocabulary": [pack(vocabulary)], "codes": [pack(codes)]}
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Hash each word in ``data`` eight bytes at a time with ``extended``, starting from its seed plus its length."""
    lanes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = extended(
        seeds + lengths.view(np.uint64),
        lanes[starts] & _BYTE_MASKS.take(lengths, mode="clip"),
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _HEAD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = extended(
            hashes[pending],
            lanes[starts[pending] + offset] & _BYTE_MASKS.take(remaining, mode="clip"),
        )
        pending = pending[remaining > 8]
    tail_hashes = [
        xxhash.xxh64_intdigest(data[starts[i] :][_HEAD_BYTES : lengths[i]], _HASH_SEED)
        for i in pending
    ]
    hashes[pending] = extended(hashes[pending], np.array(tail_hashes, np.uint64))
    return hashes


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).dictionary_encode()
    hashes = [
        xxhash.xxh64_intdigest(text, _HASH_SEED)
        for text in to_numpy(encoded.dictionary)
    ]
    return np.array(hashes, np.uint64)[to_numpy(encoded.indices)]
