"""Tests for deduplicating resent payments across micro-batches, using synthetic payments."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from loadwright.sinks.tables import Table
from loadwright.sources.inbox import read_parquet_stream
from loadwright.sources.tables import SCHEMAS
from loadwright.streaming.payment_rows import deduplicate
from tests.compare import assert_same_rows
from tests.odd_data import MONDAY


@pytest.fixture
def output(new_table) -> Table:
    return new_table("payments")


@pytest.fixture
def deliver(spark, frame, tmp_path, output) -> Callable[..., DataFrame]:
    """Return a function that runs one micro-batch of files (lists of payments) and returns the cumulative output."""
    inbox_path = str(tmp_path / "inbox")

    def run_batch(*files: list[tuple]) -> DataFrame:
        for payments in files:
            df = frame("payment_history", *((*fields, MONDAY) for fields in payments))
            df.coalesce(1).write.mode("append").parquet(inbox_path)
        payment_stream = read_parquet_stream(
            spark, inbox_path, SCHEMAS["payment_history"]
        )
        deduplicate(
            payment_stream, output, str(tmp_path / "progress")
        ).awaitTermination()
        return output.read()

    return run_batch


def make_payment(
    payment_id: int | None, amount: float = 1.0, note: str | None = None
) -> tuple:
    return payment_id, 7, amount, "card", MONDAY, note


def test_removes_only_exact_duplicates_with_non_null_id(deliver):
    null_id_rows = 2 * [make_payment(None), (None,) * 6]
    originals = [make_payment(1), make_payment(2, float("nan")), (3, *[None] * 5)]
    corrections = [make_payment(1, note=""), make_payment(1, 2.0)]

    assert deliver([]).isEmpty()
    assert_same_rows(
        deliver(originals + null_id_rows, originals + null_id_rows),
        originals + 2 * null_id_rows,
    )
    assert_same_rows(
        deliver(originals + 2 * corrections + null_id_rows),
        originals + corrections + 3 * null_id_rows,
    )
    assert_same_rows(
        deliver(originals + corrections), originals + corrections + 3 * null_id_rows
    )


def test_batch_is_scanned_once_and_partially_aggregated_before_shuffle(
    deliver, output, write_plans, as_if_huge
):
    plans = write_plans(output)
    assert_same_rows(
        deliver([make_payment(None), *[make_payment(1)] * 100]),
        [make_payment(None), make_payment(1)],
    )
    (plan,) = plans
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Join")] == [
        1,
        1,
        0,
    ]
    assert "partial_" in plan.partition("Exchange")[2]
