"""Table readers and the schemas of the ten tables in a dataset."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.sinks.tables import open_table

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, status int, body string"
_APPLICATION_SCHEMA = (
    "id bigint, code_gender string, amt_income_total double, name_education_type string, "
    "days_birth bigint, flag_work_phone {flag_type}, name_income_type string, "
    "occupation_type string, days_employed bigint, cnt_children bigint"
)

SCHEMAS = {
    "user_responses": (
        "response_id bigint, pull_id bigint, endpoint string, page_skip int, page_limit int, "
        + _RESPONSE_SCHEMA
    ),
    "stored_users": (
        "id bigint, first_name string, last_name string, age bigint, email string, "
        "username string, city string, state string, state_code string, country string, "
        "university string, company string, department string, job_title string, "
        "company_state string, card_type string, currency string, crypto_coin string, "
        "crypto_network string"
    ),
    "state_responses": f"response_id bigint, country string, {_RESPONSE_SCHEMA}",
    "city_responses": f"response_id bigint, country string, state string, {_RESPONSE_SCHEMA}",
    "localities": "id bigint, city string, state string, state_code string, country string",
    "payment_drops": "drop_id bigint, file_name string, arrived_at timestamp_ntz, header string",
    "payment_lines": "line_id bigint, drop_id bigint, line string",
    "payment_history": (
        "payment_id bigint, customer_id bigint, amount double, channel string, "
        "paid_at timestamp_ntz, note string, received_at timestamp_ntz"
    ),
    "application_source": _APPLICATION_SCHEMA.format(flag_type="bigint"),
    "application_target": _APPLICATION_SCHEMA.format(flag_type="double"),
}


def read_dataset_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read any catalog table or view by name, or a published table or plain Parquet by path."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return open_table(spark, name_or_path).read()
