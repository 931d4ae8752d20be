"""Byte-level BPE encoding and decoding with vectorized merge rounds.

Each task concatenates the bytes of the distinct words in a batch of texts into one flat array. In
each round, every word merges all occurrences of its lowest-ranked pair, and finished words are
removed from the array. Ranks are looked up by binary search over the sorted keys of all mergeable
pairs. Words are first split between any two bytes that are never adjacent within a token, so long
text without whitespace also needs few rounds. There is no shuffle, and only the vocabulary is
broadcast.

Null text is treated as empty and produces no tokens. Text is never truncated. Rows are processed
independently, so duplicate rows are preserved and empty input produces empty output. Other columns
pass through, unless an output column of the same name replaces them.
"""

import json
import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loadwright.functions.scalars import quoted
from loadwright.llm.batches import (
    BroadcastModel,
    to_binary_array,
    rechunk_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_weight,
    concat_ranges,
    to_utf8_buffers,
)
from loadwright.llm.pretokenize import find_word_offsets
from loadwright.llm.texts import sanitize_text, expand_struct

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
IDS_PER_CHUNK = 500_000

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair ``keys``, their ``ranks``, and merged ids (``results``) indexed by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def in_order(
        cls, left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
    ) -> Self:
        rank_by_merged_id = dict(zip(merged_ids.tolist(), range(len(merged_ids))))
        for rank, pair in enumerate(zip(left_ids.tolist(), right_ids.tolist())):
            if any(rank_by_merged_id.get(token_id, -1) >= rank for token_id in pair):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        keys = _pack_pair_keys(left_ids, right_ids)
        ranks = np.argsort(keys).astype(np.int32)
        # Append a sentinel key so that searchsorted always returns a valid index.
        return cls(
            np.append(keys[ranks], np.iinfo(np.int64).max),
            np.append(ranks, _NO_RANK),
            merged_ids,
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated non-empty words. Return the tokens and per-word token counts."""
        word_count = len(lengths)
        word_ids = lengths_to_segment_ids(lengths)
        ranks = self._rank_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_RANK
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.results[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True

            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(is_stale[is_active])
            ranks[stale_idx] = self._rank_at(symbols, word_ids, stale_idx)
        tokens, word_ids = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=word_count
        )

    def _rank_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index, or ``_NO_RANK`` if it has none."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[idx], symbols[next_idx])
        key_idx = np.searchsorted(self.keys, keys)
        is_pair = (
            (next_idx > idx)
            & (word_ids[next_idx] == word_ids[idx])
            & (self.keys[key_idx] == keys)
        )
        return np.where(is_pair, self.ranks[key_idx], _NO_RANK)


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE tokenizer.

    ``joinable[a, b]`` is true if byte ``b`` can follow byte ``a`` within a token. ``token_bytes`` is
    indexed by token id.
    """

    byte_ids: np.ndarray
    joinable: np.ndarray
    merges: MergeTable
    token_bytes: pa.Array
    special_ids: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str | None = None, match_special: bool = True) -> Self:
        """Load a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        If ``match_special`` is false, special token strings are encoded as ordinary text. Raises
        ``ValueError`` if the file has settings that would produce different ids than this encoder.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            "rb",
        ) as file:
            config = json.load(file)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merge_rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)

        alphabet = _build_byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        joinable = np.zeros((256, 256), bool)
        for left, right, _ in merge_rules.tolist():
            joinable[id_to_bytes[left][-1], id_to_bytes[right][0]] = True
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            joinable,
            MergeTable.in_order(*merge_rules.T),
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            special_ids if match_special else {},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be non-null."""
        data, text_offsets = to_utf8_buffers(texts)
        starts, ends, special_ids = self._find_special(data.tobytes(), text_offsets)
        word_offsets = find_word_offsets(
            data, np.concatenate([text_offsets, starts, ends])
        )
        word_offsets = np.delete(
            word_offsets, _cut_indices_between(word_offsets, starts, ends)
        )

        dict_encoded = to_binary_array(data, word_offsets).dictionary_encode()
        tokens, lengths = self._encode_words(*to_utf8_buffers(dict_encoded.dictionary))

        # Append each special token match as an extra single-token word.
        word_ids = dict_encoded.indices.to_numpy().copy()
        word_ids[np.searchsorted(word_offsets, starts)] = len(lengths) + np.arange(
            len(starts)
        )
        tokens = np.append(tokens, special_ids)
        lengths = np.append(lengths, np.ones_like(special_ids))

        ids = tokens[
            concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
        ].astype(np.int32)
        offsets = lengths_to_offsets(lengths[word_ids])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.token_bytes))
        data, offsets = to_utf8_buffers(
            self.token_bytes.take(pa.array(ids, mask=is_unknown))
        )
        byte_strings = to_binary_array(
            data, offsets[lengths_to_offsets(_list_lengths(id_lists))]
        ).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words. Return the tokens and per-word token counts."""
        split_offsets = np.union1d(
            offsets, np.flatnonzero(~self.joinable[data[:-1], data[1:]]) + 1
        )
        tokens, lengths = self.merges.apply(self.byte_ids[data], np.diff(split_offsets))
        return tokens, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, offsets)]
        )

    def _find_special(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of special tokens, using leftmost-longest matching."""
        matches = []
        if present := sorted(
            (token for token in self.special_ids if token in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in zip(text_offsets, text_offsets[1:]):
                matches += [
                    (*match.span(), self.special_ids[match[0]])
                    for match in pattern.finditer(data, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column, without inserting special tokens, truncating or padding."""
    broadcast_vocab = BroadcastModel(df.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.encode, rechunk_batches(batches))

    return df.withColumn("token_ids", bpe_encode(sanitize_text(text_col)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens.

    Null lists and null or unknown ids decode to empty text. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = BroadcastModel(df.sparkSession, vocabulary)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                broadcast_vocab.value.decode(id_lists[chunk])
                for chunk in chunk_by_weight(_list_lengths(id_lists), IDS_PER_CHUNK)
            )

    return df.withColumn("decoded", bpe_decode(quoted(token_ids_col)))


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single Python UDF."""
    broadcast_vocab = BroadcastModel(df.sparkSession, vocabulary)

    @arrow_udf("token_ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(broadcast_vocab.value.encode, rechunk_batches(batches)):
            yield pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["token_ids", "decoded"]
            )

    return expand_struct(df, bpe_round_trip(sanitize_text(text_col)))


def _list_lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, left to right, so "aaa" merges to "aa", "a"."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _cut_indices_between(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    first_idx = np.searchsorted(offsets, starts, "right")
    return concat_ranges(first_idx, np.searchsorted(offsets, ends) - first_idx)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
