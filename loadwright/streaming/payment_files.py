"""Streaming ingestion of the files in the payments folder.

The stream contains only file paths. The files in each micro-batch are read with the batch reader,
because every file has its own header and is accepted or rejected as a whole.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.plans.payments.fields import (
    PAYMENT_SCHEMA,
    text_in_record,
    build_field_cast_exprs,
)
from loadwright.plans.payments.intake import Intake
from loadwright.sinks.tables import Table
from loadwright.sources.csv_files import CsvBatch
from loadwright.sources.inbox import FileArrival, Inbox
from loadwright.streaming.runtime import POLL_INTERVAL, append_idempotent, start
from loadwright.workspace import create_local_df

_ARRIVAL_SCHEMA = "drop_id bigint, arrived_at timestamp_ntz"
LANDING_SCHEMA = f"{_ARRIVAL_SCHEMA}, {PAYMENT_SCHEMA}"


def route_files(
    inbox: Inbox,
    intake: Intake,
    unreadable: Table,
    checkpoint: str,
    poll: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Route each new file to the table or the archive based on its arrival time.

    The arrival time is a property of the file, so a replayed micro-batch is routed the same way.
    """

    def write_batch(batch: DataFrame, _: str) -> None:
        runs = intake.take(inbox.arrivals(batch))
        _record_file_problems(
            inbox, unreadable, ((run.arrival, run.problem) for run in runs)
        )

    _record_file_problems(inbox, unreadable)
    return start(inbox.watch(), write_batch, checkpoint, poll)


def land_files(
    inbox: Inbox,
    landing: Table,
    unreadable: Table,
    checkpoint: str,
    poll: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append the payments from every valid file to the landing table, exactly once."""

    def write_batch(batch: DataFrame, batch_tag: str) -> None:
        arrivals = inbox.arrivals(batch)
        csv_batch = CsvBatch(inbox.spark, [arrival.path for arrival in arrivals])
        inspected_files = list(zip(arrivals, csv_batch.inspected))
        valid_files = create_local_df(
            inbox.spark,
            [
                (arrival.drop_id, arrival.arrived_at, file.number, file.names)
                for arrival, file in inspected_files
                if not file.problem
            ],
            f"{_ARRIVAL_SCHEMA}, file_no int, names array<string>",
        )
        records = csv_batch.records.join(valid_files, "file_no")
        payments = records.selectExpr(
            "drop_id", "arrived_at", *build_field_cast_exprs(text_in_record)
        )
        append_idempotent(payments, landing, batch_tag)
        _record_file_problems(
            inbox,
            unreadable,
            ((arrival, file.problem) for arrival, file in inspected_files),
        )

    _record_file_problems(inbox, unreadable)
    return start(inbox.watch(), write_batch, checkpoint, poll)


def _record_file_problems(
    inbox: Inbox,
    table: Table,
    problems: Iterable[tuple[FileArrival, str | None]] | None = None,
) -> None:
    """Append unreadable files to the table, skipping any that are already recorded.

    At stream startup, when ``problems`` is None, the whole inbox is scanned for zero-byte files. For a
    micro-batch, the scan covers only its files' arrival dates and the day before each.
    """
    days = None
    if problems is not None:
        problems = list(problems)
        days = [
            arrival.arrived_at.date() - timedelta(days_back)
            for arrival, _ in problems
            for days_back in (0, 1)
        ]
    zero_byte_problems = (
        (arrival, "no_header") for arrival in inbox.zero_byte_arrivals(days)
    )
    rows = [
        (arrival.drop_id, arrival.arrived_at, arrival.path, problem)
        for arrival, problem in (*(problems or ()), *zero_byte_problems)
        if problem
    ]
    schema = f"{_ARRIVAL_SCHEMA}, path string, problem string"
    new_problems = create_local_df(inbox.spark, rows, schema).subtract(
        table.read_or_empty(schema)
    )
    if rows and not new_problems.isEmpty():
        table.append(new_problems.coalesce(1))
