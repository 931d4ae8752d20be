"""Payment job tests. The files written here are synthetic, and some are intentionally malformed."""

import csv
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from loadwright.plans.payments import queries, recovery, sql, steps
from loadwright.plans.payments.drops import RecordedDrops
from loadwright.plans.payments.fields import FILE_NAME, select_payment_fields
from loadwright.plans.payments.intake import Intake, run_intake
from loadwright.plans.payments.polling import watch_file
from loadwright.sinks.archive import Archive
from loadwright.sinks.tables import Table
from loadwright.sources.csv_files import CsvLoadError
from loadwright.sources.inbox import FileArrival
from loadwright.sources.replay import restore_drops
from loadwright.sources.tables import read_dataset_table
from loadwright.workspace import scratch_database
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.support import SimulatedCrash

FRIDAY = datetime(2024, 1, 5, 23, 59, 59)
SATURDAY = datetime(2024, 1, 6)


def test_only_valid_weekday_file_replaces_table(spark, tmp_path, new_table):
    table = new_table("payments")

    def ingest(content: str, run_time: datetime = FRIDAY):
        (tmp_path / "pay.csv").write_text(content)
        return run_intake(spark, str(tmp_path), "pay.csv", table.path, run_time)

    with pytest.raises(CsvLoadError, match="absent"):
        run_intake(spark, str(tmp_path), "pay.csv", table.path, FRIDAY)
    assert ingest("old\nx\n").outcome == "table"
    assert (
        ingest(" ID ,\tAmount ,Due Date,Note\n1,1.5,2024-01-09,007\n2,NA\n").table_rows
        == 2
    )
    for invalid_content in ("", "A, a\n1,2\n", "a\n1,2\n"):
        with pytest.raises(CsvLoadError):
            ingest(invalid_content)
    assert [
        (run.outcome, run.table_rows)
        for run in (ingest("a\n"), ingest("a\n1\n", SATURDAY))
    ] == [
        ("empty", 2),
        ("archive", 2),
    ]
    assert table.read().columns == ["id", "amount", "due date", "note"]
    assert_same_rows(
        table.read(), [(1, 1.5, "2024-01-09", "007"), (2, None, None, None)]
    )


def test_archive_is_idempotent_on_rerun_and_replaced_by_corrected_file(
    spark, tmp_path, new_table
):
    csv_path = tmp_path / "pay.csv"
    table = new_table("payments")
    csv_path.write_text('A,"B, c"\n 1.50,"say ""hi"", \\"\n')
    for _ in range(2):
        run = run_intake(spark, str(tmp_path), "pay.csv", table.path, SATURDAY)
    assert run.archive_name == "pay_20240106_000000.csv"
    (part_file,) = (tmp_path / "logs_cobranca").rglob("part-*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["a", "b, c"],
        [" 1.50", 'say "hi", \\'],
    ]
    assert not table.exists()

    csv_path.write_text("a,b\n3,4\n")
    os.utime(csv_path, (1, 1))
    run_intake(spark, str(tmp_path), "pay.csv", table.path, SATURDAY)
    assert Intake(table, str(tmp_path)).archive[run.archive_name].read().collect() == [
        ("3", "4")
    ]
    direct_read_df = spark.read.csv(
        f"{tmp_path}/logs_cobranca/{run.archive_name}", header=True
    )
    assert [row.asDict() for row in direct_read_df.collect()] == [{"a": "3", "b": "4"}]


@pytest.mark.parametrize("lines_per_part", [1, 2, 100])
def test_rejects_drop_with_stray_quotes_resembling_multiline_record(
    spark, frame, lines_per_part
):
    lines = [
        (line_no, 1, line)
        for line_no, line in enumerate(['1,"open', "2,ok", "3,ok", '4,screen 15"'])
    ]
    drops = frame("payment_drops", (1, FILE_NAME, FRIDAY, "payment_id,note"))
    intake = queries.scratch_intake(spark)
    (run,) = intake.take(
        restore_drops(drops, frame("payment_lines", *lines), lines_per_part)
    )
    assert (run.outcome, run.problem, intake.table.exists()) == (
        "failed",
        "bad_quoting",
        False,
    )


def test_large_drop_is_restored_as_part_files_of_consecutive_lines(frame):
    lines = frame("payment_lines", *((i**3, 1, str(i)) for i in range(23)))
    (arrival,) = restore_drops(
        frame("payment_drops", (1, FILE_NAME, FRIDAY, "no")), lines, lines_per_part=2
    )
    parts = [
        part_file.read_text().split()
        for part_file in sorted(Path(arrival.path).rglob("part-*"))
    ]
    assert parts == [
        ["no", *map(str, range(start, min(start + 2, 23)))] for start in range(0, 23, 2)
    ]


def test_publishes_every_pending_file_and_skips_only_old_ones(tmp_path, new_table):
    arrivals = []
    for i in range(4):
        (tmp_path / str(i)).mkdir()
        (tmp_path / f"{i}/pay.csv").write_text("a\n" + "1\n" * (i + 1))
        arrivals.append(FileArrival(FRIDAY, i, f"{tmp_path}/{i}/pay.csv"))
    intake = Intake(new_table("payments"), str(tmp_path), "pay.csv")
    intake.take(arrivals[:3])
    assert len(intake.table.unused_folders()) == 2
    assert [(run.outcome, run.table_rows) for run in intake.take(arrivals[1:])] == [
        ("superseded", 3),
        ("replayed", 3),
        ("table", 4),
    ]


def test_header_only_file_is_included_in_layout_counts(spark, medium_dir):
    assert (
        sum(
            row.drop_count
            for row in steps.normalize_headers(spark, medium_dir).collect()
        )
        == 43
    )


def test_each_version_of_overwritten_file_is_ingested_once(
    spark, tmp_path, monkeypatch
):
    table_name = f"{scratch_database(spark)}.payments"
    csv_path = tmp_path / "pay.csv"
    spark.range(9).write.saveAsTable(table_name)
    retry_time = SATURDAY + timedelta(minutes=5)

    def poll(*poll_times: datetime):
        return watch_file(spark, str(tmp_path), "pay.csv", table_name, poll_times)

    def crash(*_, **__):
        raise SimulatedCrash

    assert poll(FRIDAY).isEmpty() and not any(tmp_path.iterdir())
    csv_path.write_text("A\n1\n")
    poll(FRIDAY, FRIDAY)
    csv_path.write_text("B,C\n2,3\n4,5\n")
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Table, "append", crash)
        poll(SATURDAY)
    poll(retry_time)
    csv_path.write_text("a\n1,2\n")
    assert_same_rows(
        poll(retry_time),
        [
            (FRIDAY, "table", None, 1, ["a"], None),
            (SATURDAY, "archive", "pay_20240106_000000.csv", 2, ["b", "c"], None),
            (retry_time, "failed", None, None, None, "too_many_fields"),
        ],
    )
    assert spark.table(table_name).collect() == [(1,)]
    assert spark.read.csv(f"{tmp_path}/logs_cobranca/*.csv", header=True).count() == 2
    assert csv_path.read_text() == "a\n1,2\n"


def test_crash_before_publish_preserves_existing_table(
    spark, tmp_path, new_table, stop_at_publish
):
    intake = Intake(new_table("payments"), str(tmp_path), "pay.csv")
    intake.table.replace(spark.range(3))
    (tmp_path / "pay.csv").write_text("a\n1\n")
    stop_at_publish(intake.table)
    with pytest.raises(SimulatedCrash):
        intake.take([FileArrival(FRIDAY, 1, str(tmp_path / "pay.csv"))])
    assert intake.table.read().count() == 3


def test_reprocessing_backlog_keeps_latest_file_in_table(spark, odd_dir):
    arrivals = restore_drops(*queries.read_drops_and_lines(spark, odd_dir))
    intake = queries.scratch_intake(spark)
    for _ in range(2):
        intake.take(arrivals)
    assert_matches_sql(
        select_payment_fields(intake.table.read()), odd_dir, sql.TABLE_CONTENT
    )


def test_multipart_drops_produce_same_archives(spark, odd_dir):
    arrivals = restore_drops(
        *queries.read_drops_and_lines(spark, odd_dir), lines_per_part=4
    )
    assert any(Path(arrival.path).is_dir() for arrival in arrivals)
    intake = queries.scratch_intake(spark)
    intake.take(arrivals)
    assert_matches_sql(intake.archived_payments(), odd_dir, sql.ARCHIVE_CONTENT)


def test_bad_records_are_quarantined_with_their_raw_line(spark, odd_dir, new_table):
    table = new_table("payments")
    quarantine = new_table("quarantine")
    recovery.load_with_quarantine(
        queries.read_recorded_drops(spark, odd_dir), table, quarantine
    )
    assert table.read().select("verdict").distinct().collect() == [("ok",)]
    assert ("bad_quoting", 'a 5" pipe') in quarantine.read().select(
        "verdict", "line"
    ).collect()


def test_merge_is_idempotent_and_handles_out_of_order_drops(spark, odd_dir, new_table):
    drops, lines = queries.read_drops_and_lines(spark, odd_dir)
    history = read_dataset_table(spark, odd_dir, "payment_history")
    table = new_table("payments")
    quarantine = new_table("quarantine")
    quarantine_counts = []
    for condition in ("day(arrived_at) >= 9", "true", "day(arrived_at) < 9"):
        recovery.initialize_history_table(history, table, quarantine)
        merged_df = recovery.merge_drops(
            RecordedDrops(drops.filter(condition), lines), table, quarantine
        )
        quarantine_counts.append(quarantine.read().count())
    assert_matches_sql(merged_df, odd_dir, sql.MERGED_PAYMENTS)
    assert quarantine_counts[0] < quarantine_counts[1] == quarantine_counts[2]


def test_backfill_overwrites_only_days_in_its_input(
    spark, odd_dir, tmp_path, new_table
):
    history = read_dataset_table(spark, odd_dir, "payment_history")
    sinks = new_table("payments"), Archive(spark, str(tmp_path / "archive"))
    two_days_df = history.filter("day(received_at) IN (1, 3)")
    recovery.backfill(history.union(two_days_df.withColumn("amount", lit(5.0))), *sinks)
    assert_matches_sql(recovery.backfill(two_days_df, *sinks), odd_dir, sql.ROUTED_DAYS)


def test_approx_payers_by_period_is_within_tolerance_of_exact_counts(spark, data_dir):
    periods = {
        "day": "received_at",
        "week": "date_trunc('week', received_at)",
        "all": "NULL",
    }
    statement = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT customer_id),
                   count(DISTINCT payment_id) FROM payment_history GROUP BY 1, 2"""
        for grain, start in periods.items()
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in sql_rows(data_dir, statement)
    }
    actual = queries.approx_payers_by_period(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in actual} == expected
