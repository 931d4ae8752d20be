"""Individual steps of the payments ingestion, each run in isolation so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from loadwright.functions import dates
from loadwright.functions.scalars import total
from loadwright.operators import shaping
from loadwright.plans.payments.fields import FILE_NAME, PAYMENT_FIELDS
from loadwright.plans.payments.queries import (
    read_drops_and_lines,
    read_recorded_drops,
    scratch_intake,
)
from loadwright.sinks.loads import validate_and_load, replace_unless_empty
from loadwright.sinks.tables import Table
from loadwright.sources.csv_files import CsvBatch
from loadwright.sources.replay import restore_drops
from loadwright.sources.tables import read_dataset_table
from loadwright.workspace import create_local_df


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the readable restored files, with normalized column names and inferred types."""
    drops, lines = read_drops_and_lines(spark, data_dir)
    restored_files = restore_drops(drops.filter(col("file_name") == FILE_NAME), lines)
    batch = CsvBatch(spark, [restored_file.path for restored_file in restored_files])
    file_schemas = create_local_df(
        spark,
        [
            (
                file.number,
                restored_files[file.number].drop_id,
                file.names,
                list(file.types.values()),
            )
            for file in batch.inspected
            if not file.problem
        ],
        "file_no int, drop_id bigint, column_names array<string>, column_types array<string>",
    )
    return batch.records.join(file_schemas, "file_no").select(
        "drop_id", "column_names", "column_types", "fields"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable files and their records for each distinct normalized header."""
    drops = read_recorded_drops(spark, data_dir)
    return (
        drops.files.filter("is_usable")
        .join(drops.records().groupBy("drop_id").count(), "drop_id", "left")
        .groupBy(col("names").alias("column_names"))
        .agg(count("*").alias("drop_count"), total("count").alias("record_count"))
    )


def is_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which payments were received, with a business day flag."""
    days = (
        _read_payment_history(spark, data_dir)
        .selectExpr("date(received_at) AS received_day")
        .distinct()
    )
    return days.withColumn("is_business_day", dates.is_business_day("received_day"))


def route_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to a sink based on the day of the week it was received."""
    payments = _read_payment_history(spark, data_dir).select(
        "payment_id", "received_at"
    )
    return shaping.route_by_weekday(payments, "received_at")


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an archive file name from each payment's ``received_at`` timestamp."""
    name = dates.archive_name(lit(FILE_NAME), col("received_at"))
    return _read_payment_history(spark, data_dir).select(
        "payment_id", name.alias("archive_name")
    )


def archive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full payment history to a CSV archive and read it back."""
    archive = scratch_intake(spark).archive["history.csv"]
    archive.replace(_read_payment_history(spark, data_dir))
    return archive.read()


def replace_table_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the payment history with the ingested payments, which have a different schema."""
    table = Table.scratch(spark, "payments")
    table.replace(_read_payment_history(spark, data_dir))
    validate_and_load(read_recorded_drops(spark, data_dir).payments(), table)
    return table.read()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the payment history with the latest weekday file, unless it yields no payments."""
    table = Table.scratch(spark, "payments")
    table.replace(_read_payment_history(spark, data_dir).select(*PAYMENT_FIELDS))
    drops = read_recorded_drops(spark, data_dir)
    weekday_files = drops.files.filter(dates.is_business_day("arrived_at"))
    latest_drop_id = weekday_files.agg(
        expr("max_by(drop_id, struct(arrived_at, drop_id))")
    ).scalar()
    replace_unless_empty(
        drops.payments()
        .filter(col("drop_id") == latest_drop_id)
        .select(*PAYMENT_FIELDS),
        table,
    )
    return table.read()


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment history and return the source and target row counts."""
    counts = validate_and_load(
        _read_payment_history(spark, data_dir), Table.scratch(spark, "payments")
    )
    report = [(counts.rows_read, counts.rows_stored)]
    return create_local_df(spark, report, "rows_read bigint, rows_stored bigint")


def _read_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, "payment_history")
