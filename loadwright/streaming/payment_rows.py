"""Stateful streaming queries over payment receipts, backed by Spark's state store.

Both queries deliberately omit a watermark, so that late receipts are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.fingerprints import digest
from loadwright.operators.shaping import get_latest_per_key, union_by_name
from loadwright.plans.payments.fields import PAYMENT_FIELDS
from loadwright.sinks.tables import Table
from loadwright.streaming.runtime import AVAILABLE_NOW, append_idempotent, start
from loadwright.workspace import materialize_sized

TOTALS_SCHEMA = (
    "paid_day date, channel string, row_count bigint, amount_sum double, late_count bigint, "
    "last_received_at timestamp_ntz"
)


def deduplicate(
    receipts: DataFrame,
    output: Table,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each distinct payment once, in the micro-batch where it first appears.

    A correction counts as a new row. Receipts without a payment id can't be deduplicated, so all are
    kept. The state stores a 32-byte digest per payment, regardless of the length of its note.
    """
    # Adding 0 normalizes -0 to 0, and casting to string preserves microsecond precision.
    normalized = {"amount": col("amount") + 0, "paid_at": col("paid_at").cast("string")}
    payment_json = to_json(
        struct(
            *(normalized.get(name, col(name)).alias(name) for name in PAYMENT_FIELDS)
        )
    )
    payments = receipts.select(
        *PAYMENT_FIELDS, unhex(digest(payment_json)).alias("digest")
    )
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream,
    # current_timestamp is the micro-batch timestamp, which stays the same on replay.
    known_digests = (
        payments.filter("payment_id IS NOT NULL")
        .withColumn("batch_time", current_timestamp())
        .groupBy("digest")
        .agg(expr("min(batch_time) < max(batch_time) AS is_known"))
        .filter("is_known")
    )

    def write_batch(batch: DataFrame, batch_tag: str) -> None:
        # Receipts without an id get a unique key, materialized before the shuffle, so each is its own group.
        surrogate_key = when(
            expr("payment_id IS NULL AND is_known IS NULL"),
            monotonically_increasing_id(),
        )
        batch = materialize_sized(batch.withColumn("own_no", surrogate_key))
        # The marker row for a known digest ranks above its receipts, so those duplicates are filtered out.
        new_payments = get_latest_per_key(
            batch, ["digest", "own_no"], ["is_known"]
        ).filter("is_known IS NULL")
        append_idempotent(new_payments.select(*PAYMENT_FIELDS), output, batch_tag)

    return start(
        union_by_name([payments, known_digests]),
        write_batch,
        checkpoint,
        poll,
        mode="update",
    )


def keep_totals(
    receipts: DataFrame,
    totals: Table,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain control totals per payment date and channel, upserting the groups that each micro-batch changes.

    A receipt is late if it missed the next day's file, i.e. it arrived two or more days after the payment.
    """
    running_totals = receipts.groupBy(
        col("paid_at").cast("date").alias("paid_day"), "channel"
    ).agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        expr("count_if(date(received_at) >= date(paid_at) + 2) AS late_count"),
        F.max("received_at").alias("last_received_at"),
    )

    def write_batch(batch: DataFrame, _: str) -> None:
        # A group's row count increases with every update, so using it as the version makes replays idempotent.
        versions = union_by_name([totals.read_or_empty(TOTALS_SCHEMA), batch])
        totals.replace(
            get_latest_per_key(versions, ["paid_day", "channel"], ["row_count"])
        )

    return start(running_totals, write_batch, checkpoint, poll, mode="update")
