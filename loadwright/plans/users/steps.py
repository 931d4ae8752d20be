"""Individual steps of the users load, each runnable in isolation so its output can be inspected."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import shaping
from loadwright.operators.constraints import (
    ConstraintError,
    Constraints,
    find_duplicate_keys,
)
from loadwright.plans.users.fetch import PAGE_KEYS, build_page_requests
from loadwright.plans.users.load import PREVIEW_ROWS
from loadwright.plans.users.records import (
    USER_FIELDS,
    USER_SCHEMA,
    user_records,
    build_users_feed,
)
from loadwright.sinks import loads
from loadwright.sinks.tables import Table
from loadwright.sources.http import fetch
from loadwright.sources.replay import RecordedService
from loadwright.sources.tables import read_dataset_table, scan_table

log = logging.getLogger(__name__)


def http_get_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to a single GET request for each recorded page, without retries."""
    recorded_df = read_dataset_table(spark, data_dir, "user_responses")
    responses_df = fetch(
        build_page_requests(recorded_df), RecordedService(recorded_df, PAGE_KEYS)
    )
    return responses_df.select("pull_id", "url", "status", "body")


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page responses that the load accepts."""
    pages_df = build_users_feed(["id"]).good(
        read_dataset_table(spark, data_dir, "user_responses")
    )
    return pages_df.select("response_id", *PAGE_KEYS)


def json_envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's response ID, position in the page's array, and user ID."""
    records_df = user_records(
        read_dataset_table(spark, data_dir, "user_responses"), ["id"]
    )
    return records_df.select("response_id", "record_pos", "id")


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested records into the columns of the users table."""
    return user_records(
        read_dataset_table(spark, data_dir, "user_responses")
    ).selectExpr(*USER_FIELDS)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that are duplicated within a pull."""
    records_df = user_records(
        read_dataset_table(spark, data_dir, "user_responses"), ["id"]
    )
    return find_duplicate_keys(records_df, ["pull_id", "id"])


def replace_table_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored users with all fetched records, using the declared schema."""
    table = Table.scratch(spark, "users")
    table.replace(read_dataset_table(spark, data_dir, "stored_users"))
    records_df = user_records(read_dataset_table(spark, data_dir, "user_responses"))
    loads.validate_and_load(records_df, table, USER_SCHEMA)
    return table.read()


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored users, keeping the old rows on any primary key violation."""
    table = Table.scratch(spark, "users")
    table.replace(read_dataset_table(spark, data_dir, "stored_users"))
    records_df = user_records(read_dataset_table(spark, data_dir, "user_responses"))
    try:
        loads.validate_and_load(
            records_df, table, USER_SCHEMA, Constraints.primary_key("id")
        )
    except ConstraintError as error:
        log.warning("the users table is kept: %s", error)
    return table.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored users by path, using their existing schema."""
    return scan_table(spark, f"{data_dir}/stored_users.parquet")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stored users with the lowest IDs."""
    return shaping.preview(
        read_dataset_table(spark, data_dir, "stored_users"), PREVIEW_ROWS, ["id"]
    )
