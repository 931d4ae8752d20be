"""Tables with atomic writes on a plain file system.

Spark's ``overwrite`` mode deletes the old files before writing the new ones, so a failed job loses
the data. This module stages rows in a hidden folder and then publishes them in one of three ways:

- ``Folder``: the staged folder is renamed to the table path. Any tool can read its plain part files.
- ``Table``: a small manifest file lists the folders that make up the table. No data is moved, so it
  suits appends and partition overwrites, and a job can read the same table that it overwrites.
- ``NamedTable``: a ``Table`` exposed through a catalog view.

Staged, rejected and superseded rows are never visible to readers and are never deleted. A single
writer per table is assumed.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.files import FileSystemClient, literal_pattern
from loadwright.functions.scalars import quoted
from loadwright.operators.shaping import conform_to_schema
from loadwright.workspace import create_local_df, scratch_folder

# An append that would exceed this folder count compacts the smaller half of the folders.
MAX_FOLDERS = 32

_PARTITION = "loadwright_partition"
_VIEW_COMMENT = "loadwright version "


@dataclass(frozen=True)
class Version:
    """A table version's metadata. ``tag`` is any JSON value the writer uses to identify its commit."""

    schema: StructType
    folders: Sequence[str]
    tag: Any = None

    @classmethod
    def from_json(cls, text: str) -> Self:
        content = json.loads(text)
        return cls(
            StructType.fromJson(content["schema"]), content["folders"], content["tag"]
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "folders": self.folders,
                "tag": self.tag,
            }
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition value to its folder. The result is empty for an unpartitioned version."""
        split_paths = (folder.partition(f"/{_PARTITION}=") for folder in self.folders)
        return {
            value: write_id + separator + value
            for write_id, separator, value in split_paths
            if separator
        }


class Table:
    """A path-based Parquet table, stored as ``_writes/<id>/part-*`` and ``_versions/<number>.json``.

    An existing plain Parquet folder at the path is treated as the table. It can be read, but only a
    ``Folder`` may modify it, since other tools could not read the versioned layout.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystemClient(spark, path)
        self._writes = f"{self.path}/_writes"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Return a new, not yet written table in the shared scratch folder."""
        return cls(spark, scratch_folder(spark, purpose))

    def exists(self) -> bool:
        return self._files.exists(self._marker(1)) or bool(self._files.names(self.path))

    def tag(self) -> Any:
        """Return the tag of the latest commit, or None."""
        current = self._current()
        return current.tag if current else None

    def columns(self) -> list[str]:
        current = self._current()
        return current.schema.names if current else self.read().columns

    def folders(self) -> Sequence[str]:
        """Return the data folders of the current version."""
        current = self._current()
        return current.folders if current else []

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned write folders, which a retention job may delete between runs."""
        in_use = {folder.split("/")[0] for folder in self.folders()}
        return [
            self.location(name)
            for name in self._files.names(self._writes)
            if name not in in_use
        ]

    def location(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self._writes}/{folder}"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the current or a staged version. Later writes don't affect the result."""
        version = version or self._current()
        if version is not None:
            return self._load(list(map(self.location, version.folders)), version.schema)
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._read_foreign()

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def is_partitioned(self) -> bool:
        """Return whether all current rows were written by ``replace_partitions``."""
        current = self._current()
        return current is not None and len(current.partitions()) == len(current.folders)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without scanning the others."""
        current = self._current()
        folders = map(current.partitions().get, map(str, values))
        return self.read(
            Version(current.schema, [folder for folder in folders if folder])
        )

    def stage(self, df: DataFrame, partition_col: Column | None = None) -> Version:
        """Write ``df`` to a hidden staging folder. ``partition_col`` must be an integer or a date."""
        folder = str(uuid.uuid4())
        location = self.location(folder)
        if partition_col is None:
            self._writer(df).save(location)
            return Version(df.schema, [folder])
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.withColumn(_PARTITION, partition_col).hint(
            "rebalance", _PARTITION
        )
        self._writer(rebalanced_df).partitionBy(_PARTITION).save(location)
        return Version(
            df.schema, [f"{folder}/{name}" for name in self._files.names(location)]
        )

    def publish(
        self, staged: Version, keep: Sequence[str] = (), tag: Any = None
    ) -> None:
        """Commit the staged folders, plus those in ``keep``, as the table's new version."""
        version_number = self._version_count() + 1
        if version_number == 1 and self._files.names(self.path):
            raise ValueError(
                f"{self.path} holds plain files; open it with open_table or as a Folder"
            )
        temp_path = f"{self.path}/_versions/_{uuid.uuid4()}"
        self._files.write_text(
            temp_path, Version(staged.schema, [*keep, *staged.folders], tag).to_json()
        )
        self._files.move(temp_path, self._marker(version_number))

    def replace(self, df: DataFrame, tag: Any = None) -> None:
        """Atomically overwrite the table's data and schema."""
        self.publish(self.stage(df), tag=tag)

    def append(self, df: DataFrame, tag: Any = None) -> None:
        """Append rows that match the table's schema. An externally created table is copied once."""
        keep = self.folders()
        if not keep and self.exists():
            df = df.unionByName(self.read(), allowMissingColumns=True)
        elif len(keep) >= MAX_FOLDERS:
            by_size = sorted(
                keep, key=lambda folder: self._files.size(self.location(folder))
            )
            to_compact = by_size[: len(keep) // 2]
            keep = by_size[len(keep) // 2 :]
            df = df.unionByName(self.read(Version(df.schema, to_compact)))
        self.publish(self.stage(df), keep=keep, tag=tag)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self.replace(df)
        return True

    def replace_partitions(
        self, df: DataFrame, partition_col: Column | str, clear: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``clear``, and keep the others.

        An unpartitioned table is fully rewritten the first time.
        """
        partition_col = (
            col(partition_col) if isinstance(partition_col, str) else partition_col
        )
        staged = self.stage(df, partition_col)
        previous = self._current()
        if self.exists() and not self.is_partitioned():
            previous = self.stage(
                conform_to_schema(self.read(), staged.schema), partition_col
            )
        replaced = {*staged.partitions(), *map(str, clear)}
        existing = previous.partitions() if previous else {}
        self.publish(
            staged,
            [folder for value, folder in existing.items() if value not in replaced],
        )

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(literal_pattern, paths))

    def _read_foreign(self) -> DataFrame:
        return self.spark.read.parquet(literal_pattern(self.path))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"

    def _version_count(self) -> int:
        """Count versions by binary search over the consecutively numbered manifests.

        This avoids listing the thousands of manifests that a streaming job produces.
        """

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._marker(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _current(self) -> Version | None:
        """Return the latest published version, or None if the table is missing or externally created."""
        version_number = self._version_count()
        return (
            Version.from_json(self._files.read_text(self._marker(version_number)))
            if version_number
            else None
        )


class Folder(Table):
    """A folder of plain Parquet part files, created by any tool, that is always overwritten in full.

    Staged and previous data is stored in a hidden sibling folder. Publishing takes two renames, so
    the path is briefly missing; if a run fails in between, the swap is completed the next time the
    folder is opened. An overwrite invalidates any DataFrame that reads the previous data.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        parent, _, name = self.path.rpartition("/")
        self._writes = f"{parent}/_writes/{name}"
        self._finish_swap()

    def folders(self) -> Sequence[str]:
        return []

    def is_partitioned(self) -> bool:
        return False

    def read(self, version: Version | None = None) -> DataFrame:
        if version is None and (current := self._current()):
            return self._load([self.path], current.schema)
        return super().read(version)

    def publish(
        self, staged: Version, keep: Sequence[str] = (), tag: Any = None
    ) -> None:
        if keep or len(staged.folders) != 1:
            staged = self.stage(
                self.read(Version(staged.schema, [*keep, *staged.folders]))
            )
        staged_path = self.location(staged.folders[0])
        self._files.write_text(
            f"{staged_path}/_version.json", Version(staged.schema, [], tag).to_json()
        )
        self._files.move(staged_path, self.location("_next"))
        self._finish_swap()

    def _finish_swap(self) -> None:
        if self._files.exists(self.location("_next")):
            if self._files.exists(self.path):
                self._files.move(self.path, self.location(str(uuid.uuid4())))
            self._files.move(self.location("_next"), self.path)

    def _current(self) -> Version | None:
        manifest_path = f"{self.path}/_version.json"
        if not self._files.exists(manifest_path):
            return None
        return Version.from_json(self._files.read_text(manifest_path))


class NamedTable(Table):
    """A table that can be queried in SQL as ``[[catalog.]database.]name``.

    Its files are stored under the database location, and the name is a view of the current version.
    An externally created table or view with the same name is left unchanged until the next publish,
    when it is renamed to ``<name>_before_<id>`` and this table takes over the name.
    """

    def __init__(self, spark: SparkSession, name: str):
        db_name, _, table_name = name.rpartition(".")
        database = spark.catalog.getDatabase(db_name or spark.catalog.currentDatabase())
        super().__init__(
            spark, f"{unquote(database.locationUri)}/{table_name.lower()}.versions"
        )
        self.name = ".".join(map(quoted, name.split(".")))
        self._former_name = f"{quoted(database.name)}.{quoted(f'{table_name}_before_{uuid.uuid4().hex[:8]}')}"
        # A previous run may have failed between writing its manifest and updating the view.
        if (
            self._current()
            and self._comment() != f"{_VIEW_COMMENT}{self._version_count()}"
        ):
            self._point_view()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def publish(
        self, staged: Version, keep: Sequence[str] = (), tag: Any = None
    ) -> None:
        if not keep and not staged.folders:
            # The view infers its schema from the data files, so write an empty one.
            staged = self.stage(self.read(staged))
        super().publish(staged, keep, tag)
        if self._is_foreign():
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(self.name).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(
                f"ALTER {object_type} {self.name} RENAME TO {self._former_name}"
            )
        self._point_view()

    def _current(self) -> Version | None:
        return None if self._is_foreign() else super()._current()

    def _read_foreign(self) -> DataFrame:
        return self.spark.table(self.name)

    def _comment(self) -> str | None:
        return (
            (self.spark.catalog.getTable(self.name).description or "")
            if self.exists()
            else None
        )

    def _is_foreign(self) -> bool:
        comment = self._comment()
        return comment is not None and not comment.startswith(_VIEW_COMMENT)

    def _point_view(self) -> None:
        folders = ",".join(self.folders())
        location = quoted(
            self.location(f"{{{folders}}}" if "," in folders else folders)
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT '{_VIEW_COMMENT}{self._version_count()}'"
            f" AS SELECT * FROM parquet.{location}"
        )


def open_table(spark: SparkSession, name_or_path: str, in_parts: bool = False) -> Table:
    """Open a table by catalog name, or by path if ``name_or_path`` contains a slash.

    An existing path keeps its layout. A new path defaults to a plain ``Folder``. Set ``in_parts`` to
    get a versioned ``Table`` for appends or partition overwrites, which would fully rewrite a ``Folder``.
    """
    if "/" not in name_or_path:
        return NamedTable(spark, name_or_path)
    table = Table(spark, name_or_path)
    is_plain = (
        bool(FileSystemClient(spark, name_or_path).names(name_or_path))
        if table.exists()
        else not in_parts
    )
    return Folder(spark, name_or_path) if is_plain else table
