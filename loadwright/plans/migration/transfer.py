"""Transfer tables between systems as CSV exports without introducing data drift."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.sinks.csv_format import csv_writer
from loadwright.sinks.loads import LoadCounts
from loadwright.sinks.tables import open_table
from loadwright.sources.csv_files import CsvBatch


@dataclass(frozen=True)
class Export:
    """A CSV file or directory, its declared schema, and the name of its destination table."""

    path: str
    schema: StructType | str
    table: str


def export_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as UTF-8 CSV with upper-case column names."""
    csv_writer(df.toDF(*(name.upper() for name in df.columns))).save(path)


def import_exports(spark: SparkSession, exports: Sequence[Export]) -> list[LoadCounts]:
    """Overwrite each export's table. A record that violates its schema fails the whole import.

    No table is published until all are staged and their row counts match the input files.
    """
    batch = CsvBatch(spark, [export.path for export in exports], null_words=())
    tables = [open_table(spark, export.table) for export in exports]
    staged_versions, load_counts = [], []
    for file, export, table in zip(batch.inspected, exports, tables):
        staged_versions.append(table.stage(batch.read_declared(file, export.schema)))
        load_counts.append(
            LoadCounts(file.record_count, table.read(staged_versions[-1]).count())
        )
        load_counts[-1].verify(export.table)
    for table, version in zip(tables, staged_versions):
        table.publish(version)
    return load_counts
