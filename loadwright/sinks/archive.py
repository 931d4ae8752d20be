"""Named CSV archives, each an atomically written folder of plain part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loadwright.files import FileSystemClient
from loadwright.operators.shaping import union_by_name
from loadwright.sinks.csv_format import csv_writer
from loadwright.sinks.tables import Folder, Version
from loadwright.sources.csv_files import read_csv
from loadwright.workspace import create_local_df


class CsvFolder(Folder):
    """A folder of CSV part files, each with a header, read back losslessly by the strict reader."""

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        dfs = (read_csv(self.spark, path, schema, null_words=()) for path in paths)
        return union_by_name([create_local_df(self.spark, [], schema), *dfs])

    def _read_foreign(self) -> DataFrame:
        return read_csv(self.spark, self.path, null_words=())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return csv_writer(df)


class Archive:
    """A collection of ``CsvFolder`` archives keyed by name. The first write creates the root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> CsvFolder:
        return CsvFolder(self.spark, f"{self.folder}/{name}")

    def published(self) -> dict[str, CsvFolder]:
        """Return the published archives by name, excluding partial writes from interrupted runs."""
        return {
            name: self[name]
            for name in FileSystemClient(self.spark, self.folder).names(self.folder)
        }

    def replace_each(self, df: DataFrame, date_col: Column) -> None:
        """Overwrite one archive per date in ``df``, in a single job. Other dates are unchanged."""
        staging_archive = self["batch"]
        fs = FileSystemClient(self.spark, self.folder)
        staged = staging_archive.stage(df, date_col)
        for name, folder in staged.partitions().items():
            archive = self[f"{name}.csv"]
            write_id = folder.partition("/")[0]
            fs.move(staging_archive.location(folder), archive.location(write_id))
            archive.publish(Version(staged.schema, [write_id]))

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all archives into one DataFrame. Every archive must match ``schema``."""
        if not self.published():
            return create_local_df(self.spark, [], schema)
        return read_csv(self.spark, self.folder, schema, null_words=())
