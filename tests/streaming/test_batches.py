"""Tests for the file discovery and query cost of a single micro-batch, using synthetic files."""

from loadwright.plans.payments.fields import FILE_NAME
from loadwright.sources.inbox import Inbox
from loadwright.streaming.payment_files import land_files
from loadwright.streaming.reconciliation import TargetIds
from loadwright.streaming.runtime import AVAILABLE_NOW, prefilter_by_batch_keys
from tests.compare import assert_same_rows


def test_file_in_inbox_root_is_ingested(spark, tmp_path, new_table):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / FILE_NAME).write_text("payment_id\n7\n")
    inbox = Inbox(spark, str(tmp_path / "inbox"), FILE_NAME)
    landing = new_table("landing")
    land_files(
        inbox,
        landing,
        new_table("unreadable"),
        str(tmp_path / "progress"),
        AVAILABLE_NOW,
    ).awaitTermination()
    assert_same_rows(landing.read().select("payment_id"), [(7,)])


def test_stored_rows_are_prefiltered_by_batch_keys_after_many_batches(
    spark, frame, new_table, as_if_huge, capsys
):
    target_ids = TargetIds(new_table("ids"), compact_after=4)
    for batch_id in range(10):
        target_ids.add(spark.range(batch_id, 100_000, 10, 1), f"batch {batch_id}")
    assert len(target_ids.table.folders()) <= 4

    matches = prefilter_by_batch_keys(
        target_ids.changes(), frame("id bigint", [5], [70_001], [None], [100_001]), "id"
    )
    matches.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "GreaterThanOrEqual(id,5)" in plan
    )
    assert_same_rows(matches, [(5,), (70_001,)])
