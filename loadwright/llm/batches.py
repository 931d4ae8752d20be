"""Helpers for processing Arrow batches in chunks to limit per-task memory use."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

BYTES_PER_CHUNK = 2_000_000


class BroadcastModel:
    """A model of bounded size, broadcast with its code so executors don't need the package installed."""

    def __init__(self, spark: SparkSession, model: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``, or a single oversized item."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        limit = cumulative_weights[start] - weights[start] + max_weight
        stop = max(start + 1, int(np.searchsorted(cumulative_weights, limit, "right")))
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of non-null texts of about ``BYTES_PER_CHUNK`` bytes each. Texts are never split."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), BYTES_PER_CHUNK)


def rechunk_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of non-null texts into chunks using ``chunk_texts``."""
    return (texts[chunk] for texts in batches for chunk in chunk_texts(texts))


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying if necessary. Numeric nulls become NaN."""
    return values.to_numpy(zero_copy_only=False)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
