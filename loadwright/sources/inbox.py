"""Streaming sources that watch a folder for new files.

Spark's file source never reads a path twice, so a feed that reuses one file name must put each
drop in its own subfolder, and move it there only once fully written. A file placed directly in the
inbox is also picked up, but only once; use polling for files that are overwritten in place.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, split, substring_index, when
from pyspark.sql.types import StructType

from loadwright.files import FileEntry, FileSystemClient, literal_pattern

_DROP_FOLDER_PATTERN = re.compile(r"([0-9]{8}T[0-9]{6}(?:\.[0-9]+)?)_(-?[0-9]+)")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, the file source skips files that are more than a week older than the newest file.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True, order=True)
class FileArrival:
    """A file and its wall-clock arrival time. Instances sort in processing order."""

    arrived_at: datetime
    drop_id: int
    path: str

    @property
    def file_name(self) -> str:
        return self.path.rpartition("/")[2]


def format_drop_folder(drop_id: int, arrived_at: datetime) -> str:
    """Return the subfolder name that encodes a drop's arrival time and id, e.g. ``20250308T063000_7``."""
    return f"{re.sub('[-:]', '', arrived_at.isoformat())}_{drop_id}"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(schema)
        .options(**options, **_NO_AGE_LIMIT_OPTIONS)
        .parquet(folder)
    )


class Inbox:
    """A folder that receives drops at ``[<subfolder>/]<file_name>``, each a file or a folder of part files.

    If the subfolder name follows ``format_drop_folder``, the arrival time and drop id are parsed from
    it. Otherwise both come from the file's modification time, in UTC and epoch milliseconds respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_name: str,
        files_per_batch: int = 1_000,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.file_name = file_name
        self.files_per_batch = files_per_batch
        self._files = FileSystemClient(spark, folder)

    def watch(self) -> DataFrame:
        """Return a stream of new paths that match the expected file name, without reading file contents."""
        self._files.make_folder(self.folder)
        listing = (
            self.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=self.files_per_batch,
                **_NO_AGE_LIMIT_OPTIONS,
            )
            .load(self.folder)
        )
        inbox_depth = len(self._files.entry(self.folder).path.split("/"))
        segments = split("path", "/")
        drop_path = coalesce(
            *(
                when(
                    get(segments, depth) == self.file_name,
                    substring_index("path", "/", depth + 1),
                )
                for depth in (inbox_depth, inbox_depth + 1)
            )
        )
        return listing.select("path", drop_path.alias("drop")).filter(
            "drop IS NOT NULL"
        )

    def arrivals(self, batch: DataFrame) -> list[FileArrival]:
        """Return the drops in a micro-batch from ``watch``. A multi-part drop is reported only for its first part."""
        new_arrivals = []
        for drop_path, first_path in batch.groupBy("drop").agg(F.min("path")).collect():
            if first_path == drop_path or first_path == self._first_part(drop_path):
                new_arrivals.append(self._arrival(self._files.entry(drop_path)))
        return sorted(new_arrivals)

    def zero_byte_arrivals(
        self, days: Iterable[date] | None = None
    ) -> list[FileArrival]:
        """Return the zero-byte drops, which Spark's file source silently skips.

        If ``days`` is given, only subfolders named for those dates are searched.
        """
        subfolders = (
            ["*/"] if days is None else [f"{day:%Y%m%d}T*/" for day in set(days)]
        )
        folder = literal_pattern(self.folder)
        name = literal_pattern(self.file_name)
        entries = (
            entry
            for sub in ("", *subfolders)
            for entry in self._files.glob(f"{folder}/{sub}{name}")
        )
        return [
            self._arrival(entry)
            for entry in entries
            if not entry.is_folder and not entry.size
        ]

    def _first_part(self, drop_path: str) -> str:
        return min(part.path for part in self._files.parts(drop_path) if part.size)

    @staticmethod
    def _arrival(entry: FileEntry) -> FileArrival:
        match = _DROP_FOLDER_PATTERN.fullmatch(entry.path.split("/")[-2])
        if match:
            return FileArrival(
                datetime.fromisoformat(match[1]), int(match[2]), entry.path
            )
        modified_at = datetime.fromtimestamp(entry.modified_ms / 1000, UTC).replace(
            tzinfo=None
        )
        return FileArrival(modified_at, entry.modified_ms, entry.path)
