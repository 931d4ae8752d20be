"""Parse users API pages into flattened user records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType, StructType

from loadwright.functions.json_values import integer, build_schema_from_paths
from loadwright.operators.shaping import (
    explode_with_position,
    flatten,
    get_latest_per_key,
)
from loadwright.sources.responses import FeedSpec
from loadwright.sources.tables import SCHEMAS

# Maps each column of the users table to its JSON path in an API record.
USER_PATHS = {
    "id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "age": "age",
    "email": "email",
    "username": "username",
    "city": "address.city",
    "state": "address.state",
    "state_code": "address.stateCode",
    "country": "address.country",
    "university": "university",
    "company": "company.name",
    "department": "company.department",
    "job_title": "company.title",
    "company_state": "company.address.state",
    "card_type": "bank.cardType",
    "currency": "bank.currency",
    "crypto_coin": "crypto.coin",
    "crypto_network": "crypto.network",
}
USER_FIELDS = tuple(USER_PATHS)
INTEGER_FIELDS = ("id", "age")
USER_SCHEMA = SCHEMAS["stored_users"]

# Sort key for deduplication: a user's latest record has the highest value.
RECENCY_COLUMNS = ("fetched_at", "response_id", "record_pos")


def build_users_feed(fields: Sequence[str] = USER_FIELDS) -> FeedSpec:
    """Build the feed spec for the users API, with the record schema pruned to ``fields``."""
    record_schema = build_schema_from_paths(USER_PATHS[name] for name in fields)
    envelope_schema = (
        StructType().add("users", ArrayType(record_schema)).add("total", StringType())
    )
    return FeedSpec("users", "status = 200", envelope_schema, payload="users")


def extract_user_records(
    pages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return one flattened row per user record in validated pages, skipping rejected pages.

    The output has ``pull_id``, the ``RECENCY_COLUMNS`` and ``fields``. Array elements that are not
    JSON objects are dropped but still count toward ``record_pos``.
    """
    valid_pages = pages.filter("reason IS NULL").select(
        "pull_id", "fetched_at", "response_id", "envelope.users"
    )
    nested = explode_with_position(valid_pages, "users", "record_pos", "record").filter(
        "record IS NOT NULL"
    )
    return _flatten_user_records(nested, fields)


def explode_pages(
    responses: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Explode pages into one row per array element, keeping a single row for pages with no elements.

    ``is_record`` flags the rows that carry ``fields``. Rejected pages retain their ``reason`` and ``body``.
    """
    pages = (
        build_users_feed(fields)
        .assess(responses)
        .selectExpr(
            "pull_id",
            "response_id",
            "feed",
            "status",
            "reason",
            "if(reason IS NULL, NULL, body) AS body",
            "if(reason IS NULL, envelope.users, NULL) AS users",
        )
    )
    nested = pages.selectExpr(
        "* EXCEPT (users)", "posexplode_outer(users) AS (place, record)"
    ).selectExpr(
        "* EXCEPT (place)",
        "coalesce(place, 0) + 1 AS record_pos",
        "record IS NOT NULL AS is_record",
    )
    return _flatten_user_records(nested, fields)


def user_records(
    responses: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Validate raw responses and flatten their records with ``extract_user_records``."""
    return extract_user_records(build_users_feed(fields).good(responses), fields)


def get_latest_per_pull(records: DataFrame) -> DataFrame:
    """Return the latest record for each user in each pull, excluding null ids."""
    # Group by id first so a downstream window over each user's pulls can reuse the sort order.
    return get_latest_per_key(
        records.filter("id IS NOT NULL"), ["id", "pull_id"], RECENCY_COLUMNS
    ).drop(*RECENCY_COLUMNS)


def _flatten_user_records(nested: DataFrame, fields: Sequence[str]) -> DataFrame:
    return flatten(
        nested, "record", {name: USER_PATHS[name] for name in fields}
    ).withColumns(
        {name: integer(col(name)) for name in INTEGER_FIELDS if name in fields}
    )
