"""Run the streaming jobs against a dataset folder, writing their output to scratch tables.

The recorded data is split into several deliveries. After each one, the stream starts from its
checkpoint, processes all available input and stops, so every query exercises restart recovery.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwright.plans.payments.fields import FILE_NAME, PAYMENT_SCHEMA
from loadwright.plans.payments.intake import Intake
from loadwright.plans.payments.queries import read_drops_and_lines, scratch_intake
from loadwright.sinks.tables import Table
from loadwright.sources.inbox import Inbox, read_parquet_stream
from loadwright.sources.replay import DeliverySimulator, restore_drops
from loadwright.sources.tables import SCHEMAS, read_dataset_table
from loadwright.streaming import (
    localities,
    payment_files,
    payment_rows,
    reconciliation,
    users,
)
from loadwright.streaming.runtime import AVAILABLE_NOW
from loadwright.workspace import scratch_folder

NUM_DELIVERIES = 2


def stream_payments_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table and each archive after streaming all files through the intake."""
    return _run_streaming_intake(spark, data_dir).sink_summaries()


def stream_routed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment rows stored in the table and the archives by the streaming intake."""
    return _run_streaming_intake(spark, data_dir).stored_payments()


def stream_file_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table, which contains the payments from every valid file."""
    deliveries, inbox = _replay_files(spark, data_dir)
    landing = Table.scratch(spark, "landing")
    unreadable = Table.scratch(spark, "unreadable-files")
    _run_stream(
        spark, partial(payment_files.land_files, inbox, landing, unreadable), deliveries
    )
    return landing.read_or_empty(payment_files.LANDING_SCHEMA)


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment history with duplicates removed and corrections kept."""
    deliveries, receipts = _replay_rows(spark, data_dir, "payment_history")
    output = Table.scratch(spark, "payments")
    _run_stream(spark, partial(payment_rows.deduplicate, receipts, output), deliveries)
    return output.read_or_empty(PAYMENT_SCHEMA)


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running control totals per payment date and channel, including late payment counts."""
    deliveries, receipts = _replay_rows(spark, data_dir, "payment_history")
    totals = Table.scratch(spark, "totals")
    _run_stream(spark, partial(payment_rows.keep_totals, receipts, totals), deliveries)
    return totals.read_or_empty(payment_rows.TOTALS_SCHEMA)


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user, regardless of the order in which pages arrived."""
    deliveries, responses = _replay_rows(spark, data_dir, "user_responses")
    current_users = users.CurrentUsers(Table.scratch(spark, "users"))
    quarantine_tables = Table.scratch(spark, "rejects"), Table.scratch(
        spark, "without-id"
    )
    _run_stream(
        spark,
        partial(users.upsert_users, responses, current_users, *quarantine_tables),
        deliveries,
    )
    return current_users.read().drop("record_pos")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators over all users' latest records, updated incrementally per micro-batch."""
    deliveries, responses = _replay_rows(spark, data_dir, "user_responses")
    indicators = Table.scratch(spark, "indicators")
    counted_users = users.CountedUsers(Table.scratch(spark, "counted-users"))
    _run_stream(
        spark,
        partial(users.track_indicators, responses, indicators, counted_users),
        deliveries,
    )
    return indicators.read().drop("indicator")


def stream_locality_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the localities built from the latest state and city lists."""
    state_deliveries, states = _replay_rows(spark, data_dir, "state_responses")
    city_deliveries, cities = _replay_rows(spark, data_dir, "city_responses")
    localities_table = localities.Localities(Table.scratch(spark, "localities"))
    current_lists = localities.CurrentLists(Table.scratch(spark, "place-lists"))
    start_query = partial(
        localities.assemble_localities, states, cities, localities_table, current_lists
    )
    _run_stream(spark, start_query, state_deliveries, city_deliveries)
    return localities_table.read()


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-row and mismatch metrics per education category, updated as target rows arrive."""
    source = read_dataset_table(spark, data_dir, "application_source")
    deliveries, target = _replay_rows(spark, data_dir, "application_target")
    metrics = Table.scratch(spark, "figures")
    target_ids = reconciliation.TargetIds(Table.scratch(spark, "arrived-ids"))
    start_query = partial(
        reconciliation.follow_migration, source, target, metrics, target_ids
    )
    _run_stream(spark, start_query, deliveries)
    return metrics.read()


def _run_streaming_intake(spark: SparkSession, data_dir: str) -> Intake:
    deliveries, inbox = _replay_files(spark, data_dir)
    intake = scratch_intake(spark)
    unreadable = Table.scratch(spark, "unreadable-files")
    _run_stream(
        spark, partial(payment_files.route_files, inbox, intake, unreadable), deliveries
    )
    return intake


def _replay_rows(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DeliverySimulator, DataFrame]:
    deliveries = DeliverySimulator.of_rows(
        read_dataset_table(spark, data_dir, table_name), NUM_DELIVERIES
    )
    return deliveries, read_parquet_stream(spark, deliveries.inbox, SCHEMAS[table_name])


def _replay_files(
    spark: SparkSession, data_dir: str
) -> tuple[DeliverySimulator, Inbox]:
    arrivals = restore_drops(*read_drops_and_lines(spark, data_dir))
    deliveries = DeliverySimulator.of_drops(spark, arrivals, NUM_DELIVERIES)
    return deliveries, Inbox(spark, deliveries.inbox, FILE_NAME)


def _run_stream(
    spark: SparkSession,
    start_query: Callable[..., StreamingQuery],
    *simulators: DeliverySimulator
) -> None:
    checkpoint = scratch_folder(spark, "stream-progress")
    for _ in zip(*simulators):
        start_query(checkpoint, AVAILABLE_NOW).awaitTermination()
