"""Near-duplicate document detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match on at least ``8 - d`` of their eight bytes. The
index maps each (position, byte) to a posting list of fingerprints. Byte matches are counted over
those lists, and the exact distance is computed only for pairs that reach the minimum.

A single posting list would hold 1/256 of the corpus, so the index is sharded. At least half of the
matching bytes lie in the same half of the fingerprint. Each such set of positions is a blocking key
(``anchor``), and the fingerprints that agree on it form a shard. At distance 3 there are eight
three-byte blocking keys, so a shard holds about one fingerprint in 17 million and no match is missed.

Fingerprints are deduplicated before indexing. Oversized shards are split into tiles, and each task
emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
)

from loadwright.llm.batches import (
    to_numpy,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_weight,
    concat_ranges,
)
from loadwright.llm.grouping import build_tiles, assign_component_ids
from loadwright.llm.texts import row_key, unique_column_name, sanitize_text
from loadwright.operators.components import collapse_to_stars
from loadwright.workspace import materialize_sized

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

BLOCK_SIZE = 1_024
PAIRS_PER_CHUNK = 500_000
SHINGLES_PER_CHUNK = 2**16 - 1


def fingerprint(text: Column, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Every shingle, including
    duplicates, is hashed with XXH64, and a bit is set if more than half of the hashes have it set.
    A text with fewer than ``shingle_size`` words is one shingle. A text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _fingerprint(text.as_py(), shingle_size) for text in texts
        )
        return pa.array(np.frombuffer(fingerprint_bytes, "<i8"))

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs_df``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the minimum ``doc_id`` in the row's connected component. Null and empty texts have fingerprint 0
    and are matched like any other. Texts are never truncated. Duplicate rows and rows that share an
    id are treated as separate documents. Rows with a null id are matched too, but never supply the
    ``component_id``, so it is null for a group with only such rows. Other columns are ignored, and
    empty input gives empty output.
    """
    hashed_df = docs_df.select(
        "doc_id", fingerprint(sanitize_text(), shingle_size).alias("fingerprint")
    )
    grouped_df = _with_component_ids(
        materialize_sized(hashed_df), "doc_id", max_distance, block_size
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with null ids sorted last. Ties between rows that share an
    id are broken by a content hash.
    """
    rank = struct(
        col("doc_id").isNull().alias("lacks_id"), row_key(docs_df).alias("key")
    )
    hashed_df = docs_df.select(
        rank.alias("rank"),
        fingerprint(sanitize_text(), shingle_size).alias("fingerprint"),
    )
    grouped_df = _with_component_ids(
        materialize_sized(hashed_df), "rank", max_distance, BLOCK_SIZE
    )
    key_col = unique_column_name(docs_df, "key")
    retained_keys_df = materialize_sized(
        grouped_df.filter("rank = component_id")
        .groupBy(col("rank.key").alias(key_col))
        .count()
    )

    # Few retained rows have exact duplicates, so only those go through the sort in dropDuplicates.
    keyed_df = docs_df.withColumn(key_col, row_key(docs_df))
    deduped_df = keyed_df.join(
        retained_keys_df.filter("count = 1").select(key_col), key_col, "semi"
    )
    dup_keys_df = retained_keys_df.filter("count > 1").select(key_col)
    if not dup_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(
                materialize_sized(dup_keys_df), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def build_blocking_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that any two fingerprints within ``max_distance`` match on some set."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "only fingerprints within 7 bits are sure to have a byte in common"
        )
    key_width = (8 - max_distance + 1) // 2
    return [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, key_width)
    ]


def _with_component_ids(
    hashed_df: DataFrame, order: str, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``component_id``, the minimum of the ``order`` column over each row's connected component."""
    nodes_df = materialize_sized(
        hashed_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min(order).alias("first_id")
        )
    )
    components_df = assign_component_ids(
        nodes_df, _build_edges(nodes_df, max_distance, block_size)
    )
    groups_df = nodes_df.join(components_df, "node", "left").select(
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return hashed_df.join(materialize_sized(groups_df), "fingerprint")


def _build_edges(nodes_df: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all matching pairs would."""
    blocking_positions = build_blocking_positions(max_distance)
    free_positions = np.array(
        [sorted(set(range(8)) - set(anchor)) for anchor in blocking_positions]
    )
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in anchor)
            for anchor in blocking_positions
        ],
        np.uint64,
    )
    shard_keys = array(
        *(col("node").bitwiseAND(lit(mask)) for mask in masks.view(np.int64).tolist())
    )
    entries_df = nodes_df.select(
        posexplode(shard_keys).alias("anchor", "shard"), col("node").alias("member")
    )
    tiles_df = build_tiles(entries_df, ["anchor", "shard"], "member", block_size)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = _sizes(batch["left"]) * _sizes(batch["right"])
            for chunk in chunk_by_weight(pair_counts, PAIRS_PER_CHUNK):
                anchor, left, right = batch[chunk].columns
                positions = free_positions[to_numpy(anchor)]
                src, dst = _find_candidate_pairs(
                    left, right, positions, positions.shape[1] - max_distance
                )
                is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
                yield pa.record_batch(
                    list(collapse_to_stars(src[is_match], dst[is_match])),
                    ["node", "parent"],
                )

    tile_sides_df = tiles_df.selectExpr(
        "anchor", "left", "if(is_diagonal, left, right) AS right"
    )
    return tile_sides_df.mapInArrow(find_edges, "node long, parent long")


def _find_candidate_pairs(
    left: pa.ListArray, right: pa.ListArray, positions: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's left-right pairs with at least ``min_matches`` equal bytes at the tile's ``positions``.

    The right side is indexed and the left side probes the index. The blocking key's bytes are not
    counted, since all members of a tile share them.
    """
    probes, probe_keys = _build_postings(left, positions)
    indexed, index_keys = _build_postings(right, positions)
    order = np.argsort(index_keys)
    sorted_keys = index_keys[order]
    postings = order // positions.shape[1]
    starts = np.searchsorted(sorted_keys, probe_keys)
    lengths = np.searchsorted(sorted_keys, probe_keys, "right") - starts

    # Each probe has a row of match counters, one per indexed fingerprint in its tile.
    tile_ids = lengths_to_segment_ids(_sizes(left))
    row_offsets = lengths_to_offsets(_sizes(right)[tile_ids])
    shifts = row_offsets[:-1] - lengths_to_offsets(_sizes(right))[tile_ids]
    pair_ids = (
        np.repeat(np.repeat(shifts, positions.shape[1]), lengths)
        + postings[concat_ranges(starts, lengths)]
    )
    candidate_ids = np.flatnonzero(
        np.bincount(pair_ids, minlength=row_offsets[-1]) >= min_matches
    )
    probe_indices = np.searchsorted(row_offsets, candidate_ids, "right") - 1
    return probes[probe_indices], indexed[candidate_ids - shifts[probe_indices]]


def _build_postings(
    side: pa.ListArray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened fingerprints and, in the same order, their (tile, position, byte) index keys."""
    fingerprints = to_numpy(side.flatten())
    tile_ids = lengths_to_segment_ids(_sizes(side))
    keys = (tile_ids[:, None] * 8 + positions[tile_ids]) * 256 + (
        fingerprints[:, None] >> 8 * positions[tile_ids] & 0xFF
    )
    return fingerprints, keys.ravel()


def _sizes(side: pa.ListArray) -> np.ndarray:
    return to_numpy(side.value_lengths()).astype(np.int64)


def _fingerprint(text: bytes, shingle_size: int) -> bytes:
    """Compute the fingerprint as little-endian bytes. ``bytes.lower`` and ``bytes.split`` are ASCII-only."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(64, np.int64)
    for chunk in batched(hashes, SHINGLES_PER_CHUNK):
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            chunk
        )
    return np.packbits(bit_weights > 0)[::-1].tobytes()
