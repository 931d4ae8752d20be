"""Compressed serialization of unsigned integer tables for files and shuffles.

A table is stored as runs, which are compressed batches of rows. Within a task, it is a NumPy matrix
indexed as ``[column, row]``. Using one Spark row per table row would take several times the space and time.
"""

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from loadwright.llm.batches import concat_ranges

RUNS_SCHEMA = "shard int, run binary"

# Row count, column count, whether the first column holds sorted hashes and, if so, the first hash's high 32 bits.
_HEADER_FORMAT = "<QB?I"
# The smallest unsigned dtype for each byte width.
_DTYPES_BY_WIDTH = (np.uint8, np.uint8, np.uint16, *[np.uint32] * 2, *[np.uint64] * 4)


def pack(table: np.ndarray) -> bytes:
    """Serialize a table with lossless compression.

    Small integers are split into byte planes, omitting leading zero bytes. Hashes are stored unsplit so
    that the compressor can detect repeats. If the first column holds sorted hashes, their high 32 bits
    are delta-encoded and their low 32 bits, which are effectively random, are stored uncompressed.
    """
    table = np.atleast_2d(np.ascontiguousarray(table, f"<u{table.itemsize}"))
    columns, keys = list(table), table[0]
    is_sorted = bool(
        len(keys) and int(keys[-1]) >> 32 and (keys[1:] >= keys[:-1]).all()
    )
    delta_base, low_bytes = 0, b""
    if is_sorted:
        low = keys.astype("<u4")
        high = (keys >> 32).astype("<u4")
        delta_base, low_bytes, columns[0] = high[0], low.tobytes(), np.zeros_like(high)
        np.subtract(high[1:], high[:-1], out=columns[0][1:])
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    body = b"".join(
        (
            column
            if width == 8
            else column.view(np.uint8).reshape(-1, column.itemsize)[:, :width].T
        ).tobytes()
        for column, width in zip(columns, widths, strict=True)
    )
    header = struct.pack(_HEADER_FORMAT, len(keys), len(widths), is_sorted, delta_base)
    return b"".join(
        [header, widths, low_bytes, pa.compress(body, "zstd", asbytes=True)]
    )


class PackedRun:
    """Reader for a packed table of ``size`` rows that decodes values on demand."""

    def __init__(self, run: bytes | pa.Buffer):
        self.size, column_count, self._is_sorted, self._first = struct.unpack_from(
            _HEADER_FORMAT, run
        )
        payload = memoryview(run)[struct.calcsize(_HEADER_FORMAT) :]
        self.widths = payload[:column_count].tolist()
        self._noise = np.frombuffer(
            payload, "<u4", self.size * self._is_sorted, column_count
        )
        body = pa.decompress(
            payload[column_count + self._noise.nbytes :],
            self.size * sum(self.widths),
            "zstd",
            True,
        )
        self._planes = np.frombuffer(body, np.uint8).reshape(
            sum(self.widths), self.size
        )

    def column(
        self, col_idx: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Decode the selected rows of a column, using the smallest dtype that fits the column."""
        if col_idx or not self._is_sorted:
            return self._stored(col_idx, rows)
        keys = self._stored(0, slice(None)).astype(np.uint64)
        keys[0] = self._first
        np.cumsum(keys, out=keys)
        keys <<= 32
        keys |= self._noise
        return keys[rows]

    def _stored(self, col_idx: int, rows: np.ndarray | slice) -> np.ndarray:
        width = self.widths[col_idx]
        planes = self._planes[sum(self.widths[:col_idx]) :][:width]
        if width == 8:
            return planes.ravel().view("<u8")[rows]
        values = (planes[-1] if width else np.zeros(self.size, np.uint8))[rows].astype(
            _DTYPES_BY_WIDTH[width]
        )
        for plane in planes[-2::-1]:
            values <<= 8
            values |= plane[rows]
        return values


class HashIndex:
    """Lookup index over a sorted set of hashes.

    Hashes are uniformly distributed, so bucketing by their high bits resolves most lookups without a binary search.
    """

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._least, max_hash = (
            (int(hashes[0]), int(hashes[-1])) if len(hashes) else (0, 0)
        )
        self._shift = ((max_hash - self._least) // (4 * len(hashes) + 1)).bit_length()
        slots = self._slots(hashes)
        first_indices = np.flatnonzero(is_first_occurrence(slots))
        self._starts = np.full(
            (max_hash - self._least >> self._shift) + 1, -1, np.int32
        )
        self._starts[slots[first_indices]] = first_indices

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes in ``queries`` and their positions in the index."""
        starts = self._starts.take(self._slots(queries), mode="clip")
        candidates = np.flatnonzero(starts >= 0)
        queries = queries[candidates]
        positions = starts[candidates].astype(np.int64)
        positions += self._hashes[positions] < queries
        unresolved = np.flatnonzero(self._hashes.take(positions, mode="clip") < queries)
        positions[unresolved] = np.searchsorted(self._hashes, queries[unresolved])
        matched = np.flatnonzero(self._hashes.take(positions, mode="clip") == queries)
        return candidates[matched], positions[matched]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes - self._least >> self._shift).view(np.int64)


def unpack(run: bytes) -> np.ndarray:
    """Deserialize a table produced by ``pack``."""
    return _concat_runs([PackedRun(run)])


def unpack_all(
    runs: Iterable[pa.BinaryScalar], columns: Sequence[int] = ()
) -> np.ndarray:
    """Unpack and concatenate one or more runs, selecting ``columns`` (all by default)."""
    return _concat_runs([PackedRun(run.as_buffer()) for run in runs], columns)


def sum_by_key(
    keys: np.ndarray, table: np.ndarray, first_sum_col: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one row per key, summing the columns from ``first_sum_col`` onward."""
    keys, sort_order = _sort_with_indices(keys)
    is_first = is_first_occurrence(keys)
    group_starts = np.flatnonzero(is_first)
    duplicates = np.flatnonzero(~is_first)
    aggregated = table.take(sort_order[group_starts], axis=1)
    source_rows = sort_order[duplicates]
    target_rows = duplicates - np.arange(1, len(duplicates) + 1)
    for sums, column in zip(
        aggregated[first_sum_col:], table[first_sum_col:], strict=True
    ):
        np.add.at(sums, target_rows, column[source_rows])
    return keys[group_starts], aggregated


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices, like ``np.unique(keys, return_inverse=True)``."""
    keys, sort_order = _sort_with_indices(keys)
    is_first = is_first_occurrence(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys.compress(is_first), inverse


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each key. The keys must be sorted."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def shard_by_hash(hashes: np.ndarray, table: np.ndarray, num_shards: int) -> pa.Table:
    """Range-partition a table by its sorted row hashes into packed runs with ``RUNS_SCHEMA``.

    Each shard covers an equal range of the hash space.
    """
    bounds = (
        (np.arange(num_shards, dtype=np.uint64) << 32) + (num_shards - 1)
    ) // num_shards << 32
    offsets = np.append(np.searchsorted(hashes, bounds), len(hashes))
    non_empty_shards = np.flatnonzero(np.diff(offsets))
    runs = [
        pack(table[..., offsets[shard] : offsets[shard + 1]])
        for shard in non_empty_shards
    ]
    return pa.table(
        {"shard": non_empty_shards.astype(np.int32), "run": pa.array(runs, pa.binary())}
    )


def _concat_runs(runs: list[PackedRun], columns: Sequence[int] = ()) -> np.ndarray:
    columns = columns or range(len(runs[0].widths))
    table = np.empty((len(columns), sum(run.size for run in runs)), np.uint64)
    for values, col_idx in zip(table, columns, strict=True):
        np.concatenate([run.column(col_idx) for run in runs], out=values)
    return table


def _sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their ``argsort`` indices.

    Each hash's low bits are replaced with its index before sorting, so only the few hashes whose
    high bits collide need to be re-sorted.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_order = (sort_keys & index_mask).view(np.int64)
    hashes = hashes.take(sort_order)

    tied_prefixes = np.unique(
        sort_keys[np.flatnonzero(hashes[1:] < hashes[:-1])] & ~index_mask
    )
    starts = np.searchsorted(sort_keys, tied_prefixes)
    tied_idx = concat_ranges(
        starts, np.searchsorted(sort_keys, tied_prefixes | index_mask, "right") - starts
    )
    sorted_tied_idx = tied_idx[np.argsort(hashes[tied_idx], stable=True)]
    hashes[tied_idx], sort_order[tied_idx] = (
        hashes[sorted_tied_idx],
        sort_order[sorted_tied_idx],
    )
    return hashes, sort_order
