"""Poll a single path where the payments file is overwritten in place.

Spark's file source never reads a path twice, so this job polls instead. File versions are
identified by modification time and size. The source file is never moved or modified.
"""

import time
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.files import FileSystemClient, literal_pattern
from loadwright.functions.dates import ARCHIVE, TABLE
from loadwright.plans.payments.intake import Intake, IntakeResult
from loadwright.sinks.csv_format import csv_reader
from loadwright.sinks.tables import Table, Version, open_table
from loadwright.sources.inbox import FileArrival
from loadwright.sources.tables import scan_table
from loadwright.workspace import create_local_df

POLL_INTERVAL = timedelta(minutes=5)
LOG_SCHEMA = (
    "poll_at timestamp_ntz, outcome string, archive_name string, row_count bigint, "
    "column_names array<string>, problem string"
)


def next_poll(moment: datetime) -> datetime:
    """Return the first five-minute boundary at or after ``moment``."""
    return moment + (datetime.min - moment) % POLL_INTERVAL


def generate_poll_times() -> Iterator[datetime]:
    """Yield poll times indefinitely, sleeping until each one is due."""
    while True:
        poll_at = next_poll(datetime.now())
        time.sleep(max((poll_at - datetime.now()).total_seconds(), 0))
        yield poll_at


def watch_file(
    spark: SparkSession,
    folder: str,
    file_name: str,
    table: str,
    poll_times: Iterable[datetime],
) -> DataFrame:
    """Poll at each of ``poll_times``, ingest each new file version once, and return the full poll log.

    A version overwrites ``table`` on weekdays and is archived on weekends. Its log entry records what
    an external reader then sees in that sink, or the ``problem`` if the file is unreadable. A poll
    that finds no new version writes nothing. The log is stored under ``folder`` and serves as the
    checkpoint for restarts.
    """
    folder = folder.rstrip("/")
    path = f"{folder}/{file_name}"
    fs = FileSystemClient(spark, folder)
    intake = Intake(open_table(spark, table), folder, file_name)
    poll_log = Table(spark, f"{folder}/_polls/{file_name}")
    schema = StructType.fromDDL(LOG_SCHEMA)
    for now in poll_times:
        if not fs.exists(path):
            continue
        file_status = fs.entry(path)
        checkpoint = poll_log.tag()
        file_version = [file_status.modified_ms, file_status.size]
        if not checkpoint or checkpoint["version"] != file_version:
            # Checkpoint the poll time first so that a restart routes this version to the same sink.
            checkpoint = {
                "version": file_version,
                "poll_at": now.isoformat(),
                "is_done": False,
            }
            poll_log.publish(Version(schema, poll_log.folders()), tag=checkpoint)
        if not checkpoint["is_done"]:
            poll_at = datetime.fromisoformat(checkpoint["poll_at"])
            (result,) = intake.take(
                [FileArrival(poll_at, file_status.modified_ms, path)]
            )
            entry = create_local_df(
                spark,
                [(poll_at, *_inspect_sink(intake, table, result), result.problem)],
                schema,
            )
            poll_log.append(entry, tag=checkpoint | {"is_done": True})
    return poll_log.read_or_empty(schema)


def _inspect_sink(intake: Intake, table: str, result: IntakeResult) -> tuple:
    """Return the outcome, archive name, and the sink's row count and columns as external readers see them."""
    if result.outcome not in (TABLE, ARCHIVE, "replayed"):
        return result.outcome, None, None, None
    if result.archive_name:
        sink_df = csv_reader(intake.spark).load(
            literal_pattern(intake.archive[result.archive_name].path)
        )
        return ARCHIVE, result.archive_name, sink_df.count(), sink_df.columns
    sink_df = scan_table(intake.spark, table)
    return TABLE, None, sink_df.count(), sink_df.columns
