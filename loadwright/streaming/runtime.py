"""Shared streaming utilities: query startup, exactly-once batch writes and merge-on-read tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.shaping import conform_to_schema
from loadwright.sinks.tables import Table
from loadwright.workspace import intermediates_scope, session_settings

# Without a ``poll`` interval, a stream processes all available data and then stops.
AVAILABLE_NOW = None
POLL_INTERVAL = "5 minutes"

# With 64-bit words, the false positive rate is under 2% for a batch of a million keys.
BLOOM_FILTER_WORDS = 2**20

# Store streaming state on executor disks rather than on the JVM heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# A query copies the session config at startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch and a tag that is stable across replays."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediates_scope(batch_df.sparkSession):
            process_batch(batch_df, f"{checkpoint}#{batch_id}")

    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _START_LOCK, session_settings(stream_df.sparkSession, _ROCKSDB_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def append_idempotent(df: DataFrame, table: Table, tag: str) -> None:
    """Append a batch unless it is already committed. Only the most recent batch can be replayed."""
    if table.tag() != tag:
        table.append(df, tag)


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose key is in the batch, plus a few false positives, without shuffling them.

    The batch's key range is pushed down to the file scan. Rows in that range are then checked against
    a broadcast Bloom filter of the batch's keys, which has at most ``BLOOM_FILTER_WORDS`` rows.
    """
    word_index = f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, hash({key}))"
    bloom_filter = batch_df.groupBy(expr(f"{word_index} AS _word_no")).agg(
        expr(f"bit_or({bit_mask}) AS _word")
    )
    in_range = col(key).between(*map(lit, batch_df.agg(F.min(key), F.max(key)).first()))
    might_contain = expr(f"{word_index} = _word_no AND _word & {bit_mask} != 0")
    return stored_df.filter(in_range).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )


class MergeOnReadTable(ABC):
    """A large table that appends each batch as changes, so write cost scales with the batch, not the table.

    Reads merge the changes into current rows. Every ``compact_after`` batches the table is compacted
    and sorted by its first column, the key, so that ``prefilter_by_batch_keys`` can skip files.
    """

    schema: str

    def __init__(self, table: Table, compact_after: int = 24):
        self.table = table
        self.compact_after = compact_after

    @staticmethod
    @abstractmethod
    def fold(changes: DataFrame) -> DataFrame:
        """Merge changes into current rows, e.g. the latest or the sum per key. The output is also valid input."""

    def add(self, changes: DataFrame, tag: str) -> None:
        append_idempotent(conform_to_schema(changes, self.schema), self.table, tag)
        if len(self.table.folders()) > self.compact_after:
            compacted_df = conform_to_schema(self.read(), self.schema)
            self.table.replace(compacted_df.orderBy(compacted_df.columns[0]), tag)

    def has(self, tag: str) -> bool:
        """Return whether the most recently added batch has this tag."""
        return self.table.tag() == tag

    def changes(self) -> DataFrame:
        return self.table.read_or_empty(self.schema)

    def read(self) -> DataFrame:
        return self.fold(self.changes())
