"""Run the users jobs against a dataset directory, writing any output to scratch tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from loadwright.functions.scalars import folded
from loadwright.operators.components import cluster_by_shared_values
from loadwright.operators.profiling import profile_columns, find_frequent_values
from loadwright.plans.localities.places import CITIES_FEED, STATES_FEED
from loadwright.plans.users import crawl, fetch, history, load, quality
from loadwright.plans.users.records import USER_SCHEMA, build_users_feed
from loadwright.sinks.tables import Folder, Table
from loadwright.sources.replay import RecordedService
from loadwright.sources.responses import quarantine_rejects
from loadwright.sources.tables import read_dataset_table

CRAWL_RUNS = 4


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table after running each pull as an atomic full refresh."""
    users = Folder.scratch(spark, "users")
    rejects = Table.scratch(spark, "rejects")
    load.load_users(
        read_dataset_table(spark, data_dir, "user_responses"), users, rejects
    )
    return users.read_or_empty(USER_SCHEMA)


def users_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's input counts, load outcome and resulting table row count."""
    return load.audit_pulls(read_dataset_table(spark, data_dir, "user_responses"))


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pulls into a copy of the stored users, so failed pages never cause deletions."""
    users = Table.scratch(spark, "users")
    quarantine = Table.scratch(spark, "without-id")
    users.replace(read_dataset_table(spark, data_dir, "stored_users"))
    return load.upsert_users(
        read_dataset_table(spark, data_dir, "user_responses"), users, quarantine
    )


def user_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user records, flattened and with lineage, including those from rejected pulls."""
    records = Table.scratch(spark, "user-records")
    return load.store_records(
        read_dataset_table(spark, data_dir, "user_responses"), records
    )


def users_pull_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added, removed or changed in each pull, with the changed fields."""
    return history.diff_consecutive_pulls(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def users_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user history by backfilling earlier pulls, then applying the latest incrementally."""
    responses = read_dataset_table(spark, data_dir, "user_responses")
    history_table = Table.scratch(spark, "user-history")
    (latest_pull_id,) = responses.agg(F.max("pull_id")).first()
    history.update_user_history(
        responses.filter(col("pull_id") < lit(latest_pull_id)), history_table
    )
    return history.update_user_history(responses, history_table)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid responses from the users, states and cities feeds."""
    quarantine = Table.scratch(spark, "rejects")
    quarantine_rejects(
        quarantine,
        build_users_feed(["id"]).assess(
            read_dataset_table(spark, data_dir, "user_responses")
        ),
        STATES_FEED.assess(read_dataset_table(spark, data_dir, "state_responses")),
        CITIES_FEED.assess(read_dataset_table(spark, data_dir, "city_responses")),
    )
    return quarantine.read().drop("body")


def envelope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid page's reported total alongside its actual record count."""
    return quality.summarize_envelopes(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids that cause a pull to be rejected, distinguishing exact copies from conflicts."""
    return quality.find_key_violations(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def user_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's JSON paths and types to reveal new fields, renames and type changes."""
    return quality.detect_schema_drift(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests needed to complete each pull."""
    return fetch.find_missing_pages(
        read_dataset_table(spark, data_dir, "user_responses")
    )


def http_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch every recorded page, with retries, by replaying the recorded responses."""
    recorded = read_dataset_table(spark, data_dir, "user_responses")
    policy = replace(fetch.PAGE_POLICY, backoff_s=0)
    service = RecordedService(recorded, fetch.PAGE_KEYS, calls=policy.retries + 1)
    responses = fetch.fetch_pages(
        recorded, service, Table.scratch(spark, "pages"), policy
    )
    return responses.selectExpr(
        *fetch.PAGE_KEYS,
        "url",
        "calls",
        "status",
        "if(status = 200, body, NULL) AS body"
    )


def users_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the recorded directories from their endpoints alone over four runs, and return every request."""
    recorded = read_dataset_table(spark, data_dir, "user_responses")
    landing_table = Table.scratch(spark, "crawl")
    service = RecordedService(recorded, crawl.PAGE_KEY_COLUMNS, calls=CRAWL_RUNS)
    for run_no in range(1, CRAWL_RUNS + 1):
        crawl.crawl_users(recorded, service, run_no, landing_table)
    return landing_table.read().select(
        "run_no", *crawl.PAGE_KEY_COLUMNS, "status", "is_good", "record_count"
    )


def users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored users' columns: nulls, blanks, case and whitespace variants, and most frequent value."""
    return profile_columns(read_dataset_table(spark, data_dir, "stored_users"))


def approx_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, universities, companies and emails shared by at least 1% of users."""
    users = read_dataset_table(spark, data_dir, "stored_users")
    frequent_values = find_frequent_values(
        users, ["city", "university", "company", "email"]
    )
    return frequent_values.withColumnsRenamed(
        {"value": "group_value", "row_count": "user_count"}
    )


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by a shared email or username, which likely belong to the same person."""
    match_keys = {name: nullif(folded(name), lit("")) for name in ("email", "username")}
    return cluster_by_shared_values(
        read_dataset_table(spark, data_dir, "stored_users"), "id", match_keys
    )
