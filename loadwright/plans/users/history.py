"""Track changes to users across pulls, which the full-refresh load does not retain.

Records are first deduplicated to one per user and pull, so a user's window partition is bounded
by the number of pulls.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lag, lead

from loadwright.operators.shaping import union_by_name
from loadwright.operators.skew import HotKeys, per_key
from loadwright.plans.users.records import (
    USER_FIELDS,
    USER_SCHEMA,
    get_latest_per_pull,
    extract_user_records,
    user_records,
    build_users_feed,
)
from loadwright.sinks.tables import Table
from loadwright.workspace import create_local_df, materialize, materialize_sized

HISTORY_SCHEMA = f"{USER_SCHEMA}, from_pull bigint, to_pull bigint"

_USER_STRUCT_EXPR = f"struct({', '.join(USER_FIELDS)}) AS person"


def diff_consecutive_pulls(responses: DataFrame) -> DataFrame:
    """Return the users added, removed or changed in each pull since the previous pull with a valid page."""
    pages = materialize(build_users_feed().good(responses).drop("body"))
    pull_ids = sorted(
        row.pull_id for row in pages.select("pull_id").distinct().collect()
    )
    adjacent_pulls = create_local_df(
        responses.sparkSession,
        zip(pull_ids, [None, *pull_ids], [*pull_ids[1:], None]),
        "pull_id bigint, previous_pull bigint, next_pull bigint",
    )
    user_window = Window.partitionBy("id").orderBy("pull_id")
    changed_fields_sql = ", ".join(
        f"if(person.{name} <=> before.{name}, NULL, '{name}')"
        for name in sorted(USER_FIELDS)
    )
    # A record can emit 'added' or 'changed' for its own pull, and 'removed' for the next if the user is absent there.
    return (
        get_latest_per_pull(extract_user_records(pages))
        .selectExpr("pull_id", "id", _USER_STRUCT_EXPR)
        .select(
            "*",
            lag("person").over(user_window).alias("before"),
            lag("pull_id").over(user_window).alias("last_seen"),
            lead("pull_id").over(user_window).alias("next_seen"),
        )
        .join(adjacent_pulls, "pull_id")
        .selectExpr(
            "id",
            f"""stack(3,
                NOT last_seen <=> previous_pull, pull_id, previous_pull, 'added',
                    CAST(array() AS array<string>),
                NOT next_seen <=> next_pull, next_pull, pull_id, 'removed',
                    CAST(array() AS array<string>),
                last_seen = previous_pull AND person != before, pull_id, previous_pull, 'changed',
                    array({changed_fields_sql})
            ) AS (applies, pull_id, previous_pull_id, change_kind, changed_fields)""",
        )
        .filter("applies")
        .withColumn("changed_fields", array_compact("changed_fields"))
        .select("pull_id", "id", "previous_pull_id", "change_kind", "changed_fields")
    )


def update_user_history(responses: DataFrame, history: Table) -> DataFrame:
    """Merge pulls newer than the last applied pull into the SCD Type 2 history table, and return it.

    A version is valid from ``from_pull`` until ``to_pull``, which is null for the current version.
    Each pull is applied only once, so wait until all its pages have been ingested.
    """
    last_applied_pull_id = history.tag()
    if last_applied_pull_id is not None:
        responses = responses.filter(col("pull_id") > last_applied_pull_id)
    (latest_pull_id,) = responses.agg(F.max("pull_id")).first()
    existing = history.read_or_empty(HISTORY_SCHEMA)
    if latest_pull_id is None:
        return existing

    records = user_records(responses)
    hot_keys = HotKeys.find_within(
        ["id"],
        responses,
        lambda pages: user_records(pages, ["id"]).filter("id IS NOT NULL"),
    )
    if hot_keys:
        # Hot keys are read separately from other ids, so materialize to avoid parsing every body twice.
        records = materialize_sized(records)
    # Treat each current version as a record from the pull that created it.
    current = existing.filter("to_pull IS NULL").selectExpr(
        "from_pull AS pull_id", *USER_FIELDS
    )
    versions = per_key(union_by_name([records, current]), hot_keys, _versions)
    history.replace(
        existing.filter("to_pull IS NOT NULL").unionByName(versions), tag=latest_pull_id
    )
    return history.read()


def _versions(records: DataFrame) -> DataFrame:
    """Return each user's first record and every subsequent change, with its validity range in pulls."""
    user_window = Window.partitionBy("id").orderBy("from_pull")
    return (
        get_latest_per_pull(records)
        .selectExpr("id", "pull_id AS from_pull", _USER_STRUCT_EXPR)
        .withColumn("before", lag("person").over(user_window))
        .filter("NOT person <=> before")
        .select(
            "person.*",
            "from_pull",
            lead("from_pull").over(user_window).alias("to_pull"),
        )
    )
