"""Ingest the daily payments file into the table on weekdays and into the archive on weekends."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loadwright.files import FileSystemClient
from loadwright.functions.dates import ARCHIVE, TABLE, archive_name, route
from loadwright.plans.payments.fields import (
    ARCHIVE_FOLDER,
    FILE_NAME,
    PAYMENT_SCHEMA,
    select_payment_fields,
    resolve_storage_types,
    text_in_record,
    build_field_cast_exprs,
)
from loadwright.sinks.archive import Archive
from loadwright.sinks.loads import LoadCounts, run_concurrently
from loadwright.sinks.tables import Table, Version, open_table
from loadwright.sources.csv_files import CsvLoadError, CsvFileInfo, CsvBatch
from loadwright.sources.inbox import FileArrival
from loadwright.workspace import intermediates_scope, create_local_df

log = logging.getLogger(__name__)


@dataclass
class IntakeResult:
    """The result of ingesting one file.

    ``outcome`` is 'ignored' (unexpected file name), 'failed' (see ``problem``), 'empty', 'table',
    'archive', 'replayed' (already in its sink) or 'superseded' (its sink contains a later arrival).
    ``table_rows`` is the row count of the payments table after the file is processed.
    """

    arrival: FileArrival
    outcome: str = "ignored"
    rows_read: int | None = None
    table_rows: int = 0
    archive_name: str | None = None
    problem: str | None = None


class Intake:
    """Routes each file to exactly one sink: ``table``, or an archive under ``folder``.

    Each sink is tagged with the arrival it contains, which makes reruns idempotent.
    """

    def __init__(self, table: Table, folder: str, file_name: str = FILE_NAME):
        self.spark = table.spark
        self.table = table
        self.file_name = file_name
        self.archive = Archive(self.spark, f"{folder.rstrip('/')}/{ARCHIVE_FOLDER}")

    def take(self, arrivals: Sequence[FileArrival]) -> list[IntakeResult]:
        """Ingest the files in arrival order. An invalid file doesn't block the others.

        Files are validated in a single pass and staged concurrently; only publishing is sequential.
        """
        results = [IntakeResult(arrival) for arrival in sorted(arrivals)]
        pending = self._route(
            [result for result in results if result.arrival.file_name == self.file_name]
        )
        table_rows = self._table_rows()
        with intermediates_scope(self.spark):
            batch = CsvBatch(self.spark, [result.arrival.path for result in pending])
            for result, file in zip(pending, batch.inspected):
                self._decide(result, file)
            to_write = [
                (r, f)
                for r, f in zip(pending, batch.inspected)
                if r.outcome in (TABLE, ARCHIVE)
            ]
            self._store(batch, to_write)
        for result in results:
            if result.outcome == TABLE:
                table_rows = result.rows_read
            result.table_rows = table_rows
        return results

    def stored_payments(self) -> DataFrame:
        """Return the payments from all written sinks, with ``sink`` set to 'table' or the archive name."""
        archives = self.archive.published()
        batch = CsvBatch(self.spark, [archive.path for archive in archives.values()])
        for file in batch.inspected:
            file.require_sound()
        metadata_df = create_local_df(
            self.spark,
            [
                (file.number, name, file.names)
                for name, file in zip(archives, batch.inspected)
            ],
            "file_no int, sink string, names array<string>",
        )
        archive_df = batch.records.join(metadata_df, "file_no").selectExpr(
            "sink", *build_field_cast_exprs(text_in_record)
        )
        table_df = select_payment_fields(self.table.read_or_empty(PAYMENT_SCHEMA))
        return archive_df.unionByName(table_df.withColumn("sink", lit(TABLE)))

    def archived_payments(self) -> DataFrame:
        """Return the payments from all archives, each with its ``archive_name``."""
        return (
            self.stored_payments()
            .filter(col("sink") != TABLE)
            .withColumnRenamed("sink", "archive_name")
        )

    def sink_summaries(self) -> DataFrame:
        """Read back each written sink and return its drop ID, columns, row count and total amount."""
        metadata_df = create_local_df(
            self.spark,
            [
                (name, _get_stored_arrival(sink).drop_id, sink.columns())
                for name, sink in self._written_sinks().items()
            ],
            "sink string, drop_id bigint, column_names array<string>",
        )
        aggregates = count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
        return metadata_df.join(
            self.stored_payments().groupBy("sink").agg(*aggregates), "sink"
        )

    def _written_sinks(self) -> dict[str, Table]:
        return (
            {TABLE: self.table} if self.table.exists() else {}
        ) | self.archive.published()

    def _table_rows(self) -> int:
        if _get_stored_arrival(self.table):
            return self.table.tag()["rows"]
        return self.table.read().count() if self.table.exists() else 0

    def _route(self, results: Sequence[IntakeResult]) -> list[IntakeResult]:
        """Assign each file a sink by arrival time, and return the results whose files still need reading."""
        arrival_time = col("moment")
        destinations = (
            create_local_df(
                self.spark,
                [[result.arrival.arrived_at] for result in results],
                "moment timestamp_ntz",
            )
            .select(
                route(arrival_time), archive_name(lit(self.file_name), arrival_time)
            )
            .collect()
        )
        for result, (sink_type, name) in zip(results, destinations):
            result.archive_name = name if sink_type == ARCHIVE else None
            stored = _get_stored_arrival(self._sink(result))
            # A file overwritten since it was stored counts as new, regardless of arrival time.
            is_overwritten = (
                stored
                and stored.path == result.arrival.path
                and stored.drop_id != result.arrival.drop_id
            )
            if stored is None or stored < result.arrival or is_overwritten:
                result.outcome = sink_type
            else:
                result.outcome = (
                    "replayed" if stored == result.arrival else "superseded"
                )
        return [result for result in results if result.outcome != "replayed"]

    def _decide(self, result: IntakeResult, file: CsvFileInfo) -> None:
        if file.problem:
            result.outcome, result.problem, result.archive_name = (
                "failed",
                file.problem,
                None,
            )
            log.warning("%s is not taken in: %s", file.path, file.problem)
            return
        result.rows_read = file.record_count
        if not file.record_count:
            result.outcome, result.archive_name = "empty", None

    def _sink(self, result: IntakeResult) -> Table:
        return self.archive[result.archive_name] if result.archive_name else self.table

    def _store(
        self, batch: CsvBatch, to_write: Sequence[tuple[IntakeResult, CsvFileInfo]]
    ) -> None:
        def stage_file(result: IntakeResult, file: CsvFileInfo) -> Version:
            if result.outcome == ARCHIVE:
                # Read as strings so the archive preserves every value exactly as received.
                return self._sink(result).stage(batch.read(file))
            staged = self.table.stage(
                batch.read(file, resolve_storage_types(file.types))
            )
            LoadCounts(file.record_count, self.table.read(staged).count()).verify(
                self.table.path
            )
            return staged

        for (result, _), staged in zip(
            to_write, run_concurrently(self.spark, stage_file, to_write)
        ):
            self._sink(result).publish(staged, tag=_build_sink_tag(result))


def run_intake(
    spark: SparkSession, folder: str, file_name: str, table: str, run_time: datetime
) -> IntakeResult:
    """Run one scheduled ingestion of ``<folder>/<file_name>``, routed by ``run_time``.

    Intended for feeds that overwrite a single file. If the file is missing or unreadable, raises
    ``CsvLoadError`` without writing anything.
    """
    path = f"{folder.rstrip('/')}/{file_name}"
    fs = FileSystemClient(spark, folder)
    # The modification time distinguishes a corrected file from a rerun of the same file.
    modified_ms = fs.entry(path).modified_ms if fs.exists(path) else 0
    intake = Intake(open_table(spark, table), folder, file_name)
    (result,) = intake.take([FileArrival(run_time, modified_ms, path)])
    if result.problem:
        raise CsvLoadError(f"{path}: {result.problem}")
    return result


def _build_sink_tag(result: IntakeResult) -> dict:
    return asdict(result.arrival) | {
        "arrived_at": result.arrival.arrived_at.isoformat(),
        "rows": result.rows_read,
    }


def _get_stored_arrival(sink: Table) -> FileArrival | None:
    """Return the arrival recorded in the sink's tag, or None if no intake has written the sink."""
    tag = sink.tag()
    return tag and FileArrival(
        datetime.fromisoformat(tag["arrived_at"]), tag["drop_id"], tag["path"]
    )
