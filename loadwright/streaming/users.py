"""Streaming updates of users and their indicators that handle late, duplicate and out-of-order pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.shaping import get_latest_per_key, union_by_name
from loadwright.plans.indicators.build import (
    apply_indicator_deltas,
    count_users,
    indicators_from,
)
from loadwright.plans.indicators.definitions import INDICATOR_FIELDS
from loadwright.plans.users.records import (
    RECENCY_COLUMNS,
    USER_SCHEMA,
    extract_user_records,
    user_records,
    build_users_feed,
)
from loadwright.sinks.tables import Table
from loadwright.sources.responses import rejects_among
from loadwright.streaming.runtime import (
    AVAILABLE_NOW,
    MergeOnReadTable,
    append_idempotent,
    prefilter_by_batch_keys,
    start,
)
from loadwright.workspace import materialize_sized

_LINEAGE_SCHEMA = "fetched_at timestamp_ntz, response_id bigint, record_pos int"


class CurrentUsers(MergeOnReadTable):
    """The latest record for each user, with the user's total record count in ``sightings``."""

    schema = f"{USER_SCHEMA}, {_LINEAGE_SCHEMA}, sightings bigint"

    @staticmethod
    def fold(changes: DataFrame) -> DataFrame:
        return get_latest_per_key(
            changes, ["id"], RECENCY_COLUMNS, sightings=F.sum("sightings")
        )


class CountedUsers(MergeOnReadTable):
    """The attribute values that each user currently contributes to the indicators."""

    schema = (
        "id bigint, age bigint, card_type string, currency string, state string, "
        f"university string, {_LINEAGE_SCHEMA}"
    )

    @staticmethod
    def fold(changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, ["id"], RECENCY_COLUMNS)


def upsert_users(
    responses: DataFrame,
    users: CurrentUsers,
    rejects: Table,
    without_id: Table,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert users from a stream of responses, quarantining invalid responses and records without an id."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        pages = build_users_feed().parse_once(batch_df)
        records = extract_user_records(pages)
        append_idempotent(rejects_among(pages), rejects, tag)
        append_idempotent(records.filter("id IS NULL"), without_id, tag)
        users.add(
            users.fold(
                records.filter("id IS NOT NULL").withColumn("sightings", lit(1))
            ),
            tag,
        )

    return start(responses, process_batch, checkpoint, poll)


def track_indicators(
    responses: DataFrame,
    indicators: Table,
    users: CountedUsers,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the indicators after each batch by retracting its users' old values and adding their new ones."""
    if not indicators.exists():
        indicators.replace(indicators_from(count_users(users.read())))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        records = (
            user_records(batch_df, INDICATOR_FIELDS)
            .filter("id IS NOT NULL")
            .drop("pull_id")
        )
        updates_df = materialize_sized(users.fold(records))
        # Write the indicators first: they depend on the state of the user table before this batch.
        if indicators.tag() != tag:
            before_df = users.fold(
                prefilter_by_batch_keys(users.changes(), updates_df, "id").join(
                    updates_df, "id", "left_semi"
                )
            )
            after_df = users.fold(union_by_name([before_df, updates_df]))
            delta_df = union_by_name(
                [
                    before_df.withColumn("sign", lit(-1)),
                    after_df.withColumn("sign", lit(1)),
                ]
            )
            indicators.replace(
                apply_indicator_deltas(
                    indicators.read(), count_users(delta_df, col("sign"))
                ),
                tag,
            )
        users.add(updates_df, tag)

    return start(responses, process_batch, checkpoint, poll)
