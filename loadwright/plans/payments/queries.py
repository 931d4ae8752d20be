"""Entry points that run the payments jobs on a dataset directory, writing to scratch tables."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.functions.dates import is_business_day
from loadwright.plans.payments import monitoring, payers, recovery
from loadwright.plans.payments.anomalies import score_files
from loadwright.plans.payments.drops import RecordedDrops
from loadwright.plans.payments.fields import (
    FILE_NAME,
    PAYMENT_SCHEMA,
    select_payment_fields,
)
from loadwright.plans.payments.intake import Intake
from loadwright.plans.payments.polling import next_poll, watch_file
from loadwright.sinks.archive import Archive
from loadwright.sinks.tables import Folder, Table
from loadwright.sources.replay import replay_into_folder, restore_drops
from loadwright.sources.tables import read_dataset_table
from loadwright.workspace import create_local_df, scratch_database, scratch_folder

_RUN_SCHEMA = "drop_id bigint, outcome string, rows_read bigint, table_rows bigint, archive_name string"


def read_drops_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the recorded files and their raw lines."""
    return (
        read_dataset_table(spark, data_dir, "payment_drops"),
        read_dataset_table(spark, data_dir, "payment_lines"),
    )


def read_recorded_drops(spark: SparkSession, data_dir: str) -> RecordedDrops:
    return RecordedDrops(*read_drops_and_lines(spark, data_dir))


def scratch_intake(spark: SparkSession) -> Intake:
    return Intake(Folder.scratch(spark, "payments"), scratch_folder(spark, "intake"))


def payments_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the recorded files, ingest them in arrival order, and return one result row per file."""
    results = scratch_intake(spark).take(
        restore_drops(*read_drops_and_lines(spark, data_dir))
    )
    report_rows = (
        (
            result.arrival.drop_id,
            result.outcome,
            result.rows_read,
            result.table_rows,
            result.archive_name,
        )
        for result in results
    )
    return create_local_df(spark, report_rows, _RUN_SCHEMA)


def payments_folder_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's outcome when all files overwrite one path that is polled every five minutes."""
    arrivals = restore_drops(*read_drops_and_lines(spark, data_dir))
    folder = scratch_folder(spark, "watched")
    table = f"{scratch_database(spark)}.payments"
    poll_times = replay_into_folder(spark, arrivals, folder, next_poll)
    watch_file(spark, folder, FILE_NAME, table, islice(poll_times, len(arrivals) // 2))
    poll_log = watch_file(spark, folder, FILE_NAME, table, poll_times)

    poll_by_drop = {
        drop.drop_id: next_poll(drop.arrived_at)
        for drop in arrivals
        if drop.file_name == FILE_NAME
    }
    last_drop_by_poll = {poll_at: drop_id for drop_id, poll_at in poll_by_drop.items()}
    drops = create_local_df(
        spark,
        [
            (drop_id, poll_at, last_drop_by_poll[poll_at] == drop_id)
            for drop_id, poll_at in poll_by_drop.items()
        ],
        "drop_id bigint, poll_at timestamp_ntz, is_seen boolean",
    )
    outcomes = drops.join(
        poll_log.withColumn("is_seen", lit(True)), ["poll_at", "is_seen"], "left"
    )
    return outcomes.fillna({"outcome": "overwritten"}).select(
        "drop_id", *poll_log.drop("problem").columns
    )


def payments_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table's data and schema with each weekday file, and return the final payments."""
    drops, lines = read_drops_and_lines(spark, data_dir)
    intake = scratch_intake(spark)
    intake.take(restore_drops(drops.filter(is_business_day("arrived_at")), lines))
    return select_payment_fields(intake.table.read_or_empty(PAYMENT_SCHEMA))


def payments_weekend_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the weekend files as timestamped CSVs and read their payments back."""
    drops, lines = read_drops_and_lines(spark, data_dir)
    intake = scratch_intake(spark)
    intake.take(restore_drops(drops.filter(~is_business_day("arrived_at")), lines))
    return intake.archived_payments()


def payments_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine the rest, and return every record with its validation result."""
    table = Table.scratch(spark, "payments")
    quarantine = Table.scratch(spark, "bad-records")
    return recovery.load_with_quarantine(
        read_recorded_drops(spark, data_dir), table, quarantine
    )


def payments_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the files and their corrections into the history, and return the latest row per payment."""
    table = Table.scratch(spark, "payments")
    quarantine = Table.scratch(spark, "without-id")
    recovery.initialize_history_table(
        read_dataset_table(spark, data_dir, "payment_history"), table, quarantine
    )
    return recovery.merge_drops(read_recorded_drops(spark, data_dir), table, quarantine)


def payments_never_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments that were archived but never loaded to a catch-up table, and return them."""
    return recovery.catch_up(
        read_recorded_drops(spark, data_dir), Table.scratch(spark, "catch-up")
    )


def payments_backfill_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each history row to the table or the archive, and return daily totals."""
    table = Table.scratch(spark, "payments")
    archive = Archive(spark, scratch_folder(spark, "archive"))
    return recovery.backfill(
        read_dataset_table(spark, data_dir, "payment_history"), table, archive
    )


def payment_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's inferred schema and its drift from the previous file."""
    return monitoring.detect_schema_drift(read_recorded_drops(spark, data_dir))


def payment_repeated_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each file's records are duplicates from earlier files."""
    return monitoring.find_duplicate_drops(read_recorded_drops(spark, data_dir))


def payment_arrival_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and failed files, late payments and table staleness by day."""
    return monitoring.build_arrival_calendar(read_recorded_drops(spark, data_dir))


def payments_by_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count, payer count and total amount by the payer's home state."""
    history = read_dataset_table(spark, data_dir, "payment_history")
    return payers.aggregate_by_user_state(
        history, read_dataset_table(spark, data_dir, "stored_users")
    )


def approx_payers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers and payments by day, week and overall, using only stored daily summaries."""
    summary_table = Table.scratch(spark, "daily-payers")
    summary_table.replace(
        payers.build_daily_summaries(
            read_dataset_table(spark, data_dir, "payment_history")
        )
    )
    return payers.aggregate_by_period(summary_table.read())


def learn_payment_file_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files deviate from the historical daily baseline, and on which features."""
    history = read_dataset_table(spark, data_dir, "payment_history")
    return score_files(
        history,
        read_recorded_drops(spark, data_dir),
        Table.scratch(spark, "normal-day"),
    )
