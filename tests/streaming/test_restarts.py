"""Checkpoint recovery tests. Each stream crashes mid-batch, after one of its tables has committed the batch."""

import os
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.plans.payments.fields import FILE_NAME
from loadwright.plans.payments.queries import read_drops_and_lines, scratch_intake
from loadwright.plans.payments.sql import WITH_DROPS
from loadwright.plans.users.sql import REJECTED_RESPONSES
from loadwright.sources.inbox import Inbox, read_parquet_stream
from loadwright.sources.replay import DeliverySimulator, restore_drops
from loadwright.sources.tables import SCHEMAS, read_dataset_table
from loadwright.streaming import (
    localities,
    payment_files,
    payment_rows,
    reconciliation,
    sql,
    users,
)
from loadwright.streaming.runtime import AVAILABLE_NOW
from tests.compare import assert_matches_sql

INVALID_DROPS = f"{WITH_DROPS} SELECT drop_id FROM files WHERE NOT is_sound"


@pytest.fixture
def replay(spark, odd_dir) -> Callable:
    """Return a function that splits an edge-case table into three deliveries and returns them with their stream."""

    def replay_table(table_name: str):
        deliveries = DeliverySimulator.of_rows(
            read_dataset_table(spark, odd_dir, table_name), 3
        )
        return deliveries, read_parquet_stream(
            spark, deliveries.inbox, SCHEMAS[table_name]
        )

    return replay_table


@pytest.fixture
def run_with_a_stop(tmp_path, stop_at_publish) -> Callable:
    def run(start_query, crash_table, *feeds) -> None:
        checkpoint = str(tmp_path / "progress")
        for delivery_index, *_ in zip(*feeds):
            if delivery_index == 1:
                stop_at_publish(crash_table, after=True)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_query(checkpoint, AVAILABLE_NOW).awaitTermination()
            start_query(checkpoint, AVAILABLE_NOW).awaitTermination()

    return run


def test_users_upsert(odd_dir, new_table, replay, run_with_a_stop):
    deliveries, responses = replay("user_responses")
    current_users = users.CurrentUsers(new_table("users"), compact_after=1)
    rejects = new_table("rejects")
    start_query = partial(
        users.upsert_users, responses, current_users, rejects, new_table("without_id")
    )
    run_with_a_stop(start_query, current_users.table, deliveries)
    assert_matches_sql(
        current_users.read().drop("record_pos"), odd_dir, sql.CURRENT_USERS
    )
    assert len(current_users.table.folders()) == 1
    expected_rejects = f"FROM ({REJECTED_RESPONSES}) WHERE feed = 'users'"
    assert_matches_sql(rejects.read().drop("body"), odd_dir, expected_rejects)


@pytest.mark.parametrize("stopping", ["indicators", "users"])
def test_indicators(odd_dir, new_table, replay, run_with_a_stop, stopping):
    deliveries, responses = replay("user_responses")
    tables = {name: new_table(name) for name in ("indicators", "users")}
    counted_users = users.CountedUsers(tables["users"])
    start_query = partial(
        users.track_indicators, responses, tables["indicators"], counted_users
    )
    run_with_a_stop(start_query, tables[stopping], deliveries)
    assert_matches_sql(
        tables["indicators"].read().drop("indicator"), odd_dir, sql.CURRENT_INDICATORS
    )


def test_locality_assembly(odd_dir, new_table, replay, run_with_a_stop):
    (state_deliveries, states), (city_deliveries, cities) = map(
        replay, ("state_responses", "city_responses")
    )
    assembled = localities.Localities(new_table("rows"))
    current_lists = localities.CurrentLists(new_table("lists"))
    start_query = partial(
        localities.assemble_localities, states, cities, assembled, current_lists
    )
    run_with_a_stop(start_query, assembled.table, state_deliveries, city_deliveries)
    assert_matches_sql(assembled.read(), odd_dir, sql.ASSEMBLED_LOCALITIES)


def test_payment_dedup(spark, odd_dir, tmp_path, new_table, replay, run_with_a_stop):
    deliveries, payment_stream = replay("payment_history")
    output = new_table("payments")
    run_with_a_stop(
        partial(payment_rows.deduplicate, payment_stream, output), output, deliveries
    )
    assert_matches_sql(output.read(), odd_dir, sql.DISTINCT_PAYMENTS)
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()
    state_df = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert {len(b"".join(row.key)) for row in state_df.collect()} == {32}


def test_payment_totals(odd_dir, new_table, replay, run_with_a_stop):
    deliveries, payment_stream = replay("payment_history")
    totals = new_table("totals")
    run_with_a_stop(
        partial(payment_rows.keep_totals, payment_stream, totals), totals, deliveries
    )
    assert_matches_sql(totals.read(), odd_dir, sql.PAYMENT_TOTALS)


def test_reconciliation_with_hot_keys(
    spark, odd_dir, new_table, replay, run_with_a_stop, touchy_skew
):
    deliveries, target_stream = replay("application_target")
    source_df = read_dataset_table(spark, odd_dir, "application_source")
    metrics = new_table("figures")
    target_ids = reconciliation.TargetIds(new_table("ids"))
    start_query = partial(
        reconciliation.follow_migration, source_df, target_stream, metrics, target_ids
    )
    run_with_a_stop(start_query, metrics, deliveries)
    assert_matches_sql(metrics.read(), odd_dir, sql.MIGRATION_PROGRESS)


def test_intake_with_out_of_order_files(spark, odd_dir, new_table, run_with_a_stop):
    arrivals = restore_drops(*read_drops_and_lines(spark, odd_dir))
    deliveries = DeliverySimulator.of_drops(spark, arrivals[:7] + arrivals[:6:-1], 3)
    intake = scratch_intake(spark)
    unreadable = new_table("unreadable")
    start_query = partial(
        payment_files.route_files,
        Inbox(spark, deliveries.inbox, FILE_NAME),
        intake,
        unreadable,
    )
    run_with_a_stop(start_query, intake.table, deliveries)
    assert_matches_sql(intake.sink_summaries(), odd_dir, sql.SINK_SUMMARIES)
    assert_matches_sql(unreadable.read().select("drop_id"), odd_dir, INVALID_DROPS)


def test_landing_with_multipart_drops_spanning_batches(
    spark, odd_dir, new_table, run_with_a_stop
):
    arrivals = restore_drops(*read_drops_and_lines(spark, odd_dir), lines_per_part=3)
    deliveries = DeliverySimulator.of_drops(spark, arrivals, 2)
    inbox = Inbox(spark, deliveries.inbox, FILE_NAME, files_per_batch=7)
    landing = new_table("landing")
    unreadable = new_table("unreadable")
    run_with_a_stop(
        partial(payment_files.land_files, inbox, landing, unreadable),
        landing,
        deliveries,
    )
    assert_matches_sql(landing.read(), odd_dir, sql.LANDED_PAYMENTS)
    assert_matches_sql(unreadable.read().select("drop_id"), odd_dir, INVALID_DROPS)


def test_polling_stream_idles_then_routes_by_modification_time(
    spark, tmp_path, new_table
):
    inbox = Inbox(spark, str(tmp_path / "in box"), FILE_NAME)
    intake = scratch_intake(spark)
    checkpoint = str(tmp_path / "progress")
    query = payment_files.route_files(
        inbox, intake, new_table("unreadable"), checkpoint, "1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "upload").mkdir()
        (tmp_path / "upload" / FILE_NAME).write_text("payment_id\n1\n")
        saturday = datetime(2024, 1, 6, tzinfo=UTC).timestamp()
        os.utime(tmp_path / "upload" / FILE_NAME, (saturday, saturday))
        (tmp_path / "upload").rename(tmp_path / "in box" / "any name")
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(intake.archive.published()) == ["pagamentos_d-1_20240106_000000.csv"]
    assert not intake.table.exists()
