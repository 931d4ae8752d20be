"""Recover payments that the full-refresh intake would reject, overwrite or only archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit

from loadwright.functions.dates import ARCHIVE, TABLE, is_business_day
from loadwright.operators.shaping import (
    get_latest_per_key,
    route_by_weekday,
    union_by_name,
)
from loadwright.plans.payments.drops import ARRIVAL_ORDER, RecordedDrops
from loadwright.plans.payments.fields import (
    PAYMENT_FIELDS,
    text_in_record,
    build_field_cast_exprs,
)
from loadwright.sinks.archive import Archive
from loadwright.sinks.loads import LoadCounts, append_new
from loadwright.sinks.tables import Table
from loadwright.workspace import materialize

# Sort key for deduplicating history: the row that sorts highest is the payment's current row.
_HISTORY_ORDER = ("received_at", "amount", "customer_id", "paid_at", "channel", "note")
_MERGED_COLUMNS = (*PAYMENT_FIELDS, "received_at", "drop_id", "line_id")


def load_with_quarantine(
    drops: RecordedDrops, table: Table, quarantine: Table
) -> DataFrame:
    """Load valid records from all files, including invalid files, and quarantine the remaining records.

    Returns both sets of records, each with its ``verdict`` and its ``record_no`` within the file.
    """
    has_type_mismatch = " OR ".join(
        f"{name} IS NULL AND {text_in_record(name)} IS NOT NULL"
        for name in PAYMENT_FIELDS
    )
    columns = ["line_id", "drop_id", "record_no", "verdict", *PAYMENT_FIELDS]
    validated_df = materialize(
        drops.records(numbered=True)
        .withColumn("fields", expr("if(flaw IS NULL, fields, NULL)"))
        .selectExpr("*", *build_field_cast_exprs(text_in_record))
        .withColumn(
            "verdict",
            expr(f"coalesce(flaw, if({has_type_mismatch}, 'bad_value', 'ok'))"),
        )
        .selectExpr(*columns, "if(verdict = 'ok', NULL, line) AS line")
    )
    staged_valid = table.stage(validated_df.filter("verdict = 'ok'").drop("line"))
    staged_invalid = quarantine.stage(validated_df.filter("verdict != 'ok'"))

    stored_df = union_by_name(
        [table.read(staged_valid), quarantine.read(staged_invalid).drop("line")]
    )
    LoadCounts(drops.records().count(), stored_df.count()).verify(table.path)
    quarantine.publish(staged_invalid)
    table.publish(staged_valid)
    return stored_df


def initialize_history_table(
    history: DataFrame, table: Table, quarantine: Table
) -> None:
    """Create the table with the latest ``history`` row per payment, unless it already exists."""
    history_df = history.selectExpr(
        "*", "bigint(NULL) AS drop_id", "bigint(NULL) AS line_id"
    )
    quarantine.create_if_absent(
        history_df.filter("payment_id IS NULL").selectExpr(*_MERGED_COLUMNS)
    )
    latest_df = get_latest_per_key(
        history_df.filter("payment_id IS NOT NULL"), ["payment_id"], _HISTORY_ORDER
    )
    table.create_if_absent(
        latest_df.selectExpr(*_MERGED_COLUMNS, "'history' AS origin")
    )


def merge_drops(drops: RecordedDrops, table: Table, quarantine: Table) -> DataFrame:
    """Upsert valid files into the table created by ``initialize_history_table``, and return its rows.

    Each row tracks its source line, so merges are idempotent and files may be merged out of order.
    ``origin`` shows whether a payment is in the history ('history'), the files ('inserted') or
    both ('updated').
    """
    incoming_df = materialize(
        drops.payments()
        .withColumnRenamed("arrived_at", "received_at")
        .selectExpr(*_MERGED_COLUMNS)
    )
    append_new(incoming_df.filter("payment_id IS NULL"), quarantine, ["line_id"])
    combined_df = union_by_name(
        [table.read(), incoming_df.filter("payment_id IS NOT NULL")]
    )
    merged_df = get_latest_per_key(
        combined_df.withColumn("from_file", expr("line_id IS NOT NULL")),
        ["payment_id"],
        ["from_file", "received_at", "drop_id", "line_id"],
        in_history=expr("count_if(origin != 'inserted') > 0"),
    )
    origin_expr = "CASE WHEN NOT from_file THEN 'history' WHEN in_history THEN 'updated' ELSE 'inserted' END"
    table.replace(merged_df.selectExpr(*_MERGED_COLUMNS, f"{origin_expr} AS origin"))
    return table.read().drop("drop_id", "line_id")


def catch_up(drops: RecordedDrops, table: Table) -> DataFrame:
    """Write the latest record of each payment that appears only in weekend files."""
    latest_df = get_latest_per_key(
        drops.payments().filter("payment_id IS NOT NULL"),
        ["payment_id"],
        ARRIVAL_ORDER,
        copies=count("*"),
        was_loaded=bool_or(is_business_day("arrived_at")),
    )
    table.replace(
        latest_df.filter("NOT was_loaded").selectExpr(
            *PAYMENT_FIELDS, "drop_id", "copies"
        )
    )
    return table.read()


def backfill(history: DataFrame, table: Table, archive: Archive) -> DataFrame:
    """Route each row by the weekday it was received, overwriting only the days present in ``history``.

    Returns control totals per day, read back from both sinks.
    """
    routed_df = route_by_weekday(history, "received_at").withColumn(
        "received_day", col("received_at").cast("date")
    )
    weekday_df, weekend_df = (
        routed_df.filter(col("route") == name).drop("route")
        for name in (TABLE, ARCHIVE)
    )
    table.replace_partitions(weekday_df, "received_day")
    archive.replace_each(weekend_df, col("received_day"))
    sink_dfs = [
        table.read().withColumn("route", lit(TABLE)),
        archive.read_all(weekend_df.schema).withColumn("route", lit(ARCHIVE)),
    ]
    return (
        union_by_name(sink_dfs)
        .groupBy("received_day", "route")
        .agg(
            count("*").alias("row_count"),
            count_distinct("payment_id").alias("payment_count"),
            F.sum("amount").alias("amount_sum"),
        )
    )
