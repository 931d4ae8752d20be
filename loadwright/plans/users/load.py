"""Load users from ingested API pages as a full refresh, an upsert or raw records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, last, lit

from loadwright.operators.numbering import add_row_numbers
from loadwright.operators.shaping import (
    conform_to_schema,
    get_latest_per_key,
    union_by_name,
)
from loadwright.plans.users.records import (
    RECENCY_COLUMNS,
    USER_FIELDS,
    USER_SCHEMA,
    explode_pages,
    user_records,
)
from loadwright.sinks.loads import LoadCounts, append_new, log_preview, run_concurrently
from loadwright.sinks.tables import Table, Version
from loadwright.sources.responses import quarantine_rejects
from loadwright.workspace import (
    intermediates_scope,
    create_local_df,
    materialize,
    materialize_sized,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


@dataclass(frozen=True)
class UsersLoadReport:
    """Summary of a users load. ``pulls`` holds per-pull audit rows (see ``audit_pulls``) in pull order."""

    pulls: Sequence[Row]
    published_pull: int | None = None
    rows_inserted: int = 0
    preview: DataFrame | None = None


def load_users(
    responses: DataFrame,
    table: Table,
    rejects: Table,
    pulls: Sequence[int] | None = None,
) -> UsersLoadReport:
    """Load ``pulls`` (all by default) in order, atomically overwriting the table with each one.

    Pulls with no valid page or with duplicate ids are not loaded. Each body is parsed once, into files
    partitioned by pull. Accepted pulls are staged concurrently and published sequentially.
    """
    if pulls is not None:
        responses = responses.filter(col("pull_id").isin(list(pulls)))
    with intermediates_scope(table.spark):
        exploded_pages = materialize_sized(
            explode_pages(responses), partition_by=["pull_id"]
        )
        quarantine_rejects(rejects, exploded_pages)

        audit = sorted(_count_by_pull(exploded_pages).collect())
        for pull in audit:
            if pull.outcome != "loaded":
                log.warning("pull %d is not loaded: %s", pull.pull_id, pull.asDict())
        accepted = [pull for pull in audit if pull.outcome == "loaded"]
        records = exploded_pages.filter("is_record").filter(
            col("pull_id").isin([pull.pull_id for pull in accepted])
        )
        if any(pull.without_id for pull in accepted):
            records = _assign_missing_ids(records, accepted)

        def stage_pull(pull: Row) -> Version:
            staged = table.stage(
                conform_to_schema(
                    records.filter(col("pull_id") == pull.pull_id), USER_SCHEMA
                )
            )
            LoadCounts(pull.record_count, table.read(staged).count()).verify(table.path)
            return staged

        for staged in run_concurrently(table.spark, stage_pull, zip(accepted)):
            table.publish(staged)
    if not accepted:
        return UsersLoadReport(audit)
    last_pull = accepted[-1]
    return UsersLoadReport(
        audit,
        last_pull.pull_id,
        last_pull.record_count,
        log_preview(table, PREVIEW_ROWS, ["id"]),
    )


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Return each pull's input counts, load outcome and resulting table row count."""
    # The unpartitioned window is safe because there is only one row per pull.
    running_window = Window.orderBy("pull_id")
    last_loaded_count = last(
        expr("if(outcome = 'loaded', record_count, NULL)"), ignorenulls=True
    )
    return (
        _count_by_pull(explode_pages(responses, ["id"]))
        .drop("highest_id")
        .withColumn(
            "table_rows", coalesce(last_loaded_count.over(running_window), lit(0))
        )
    )


def upsert_users(responses: DataFrame, table: Table, quarantine: Table) -> DataFrame:
    """Upsert the latest record for each user. Existing users are never deleted.

    ``merge_result`` reports this run's effect on each row. The table also stores each row's
    source record lineage, so a late-arriving older page cannot overwrite newer data.
    """
    records = materialize(user_records(responses))
    append_new(records.filter("id IS NULL"), quarantine, ["response_id", "record_pos"])

    existing = table.read_or_empty(USER_SCHEMA).drop("merge_result")
    candidates = union_by_name([existing, records.filter("id IS NOT NULL")])
    user_struct = f"struct({', '.join(USER_FIELDS)})"
    merged = get_latest_per_key(
        candidates,
        ["id"],
        RECENCY_COLUMNS,
        before=expr(f"first({user_struct}) FILTER (WHERE pull_id IS NULL)"),
        sightings=count("pull_id"),
    )
    table.replace(
        merged.selectExpr(
            *USER_FIELDS,
            f"""CASE WHEN before IS NULL THEN 'inserted' WHEN sightings = 0 THEN 'unseen'
                     WHEN before = {user_struct} THEN 'unchanged' ELSE 'updated' END AS merge_result""",
            *RECENCY_COLUMNS,
        )
    )
    return table.read().drop(*RECENCY_COLUMNS)


def store_records(responses: DataFrame, table: Table) -> DataFrame:
    """Store all records with their lineage, partitioned by pull. Only the input pulls are overwritten."""
    pull_ids = [row.pull_id for row in responses.select("pull_id").distinct().collect()]
    records = user_records(responses).selectExpr(
        "response_id", "record_pos", "pull_id", *USER_FIELDS
    )
    table.replace_partitions(records, "pull_id", clear=pull_ids)
    return table.read()


def _count_by_pull(exploded_pages: DataFrame) -> DataFrame:
    """Count pages, records and ids per pull in one pass. Each page is counted on its first exploded row."""
    return (
        exploded_pages.groupBy("pull_id", "id")
        .agg(
            expr("count_if(record_pos = 1) AS pages"),
            expr("count_if(record_pos = 1 AND reason IS NULL) AS good_pages"),
            expr("count_if(is_record) AS copies"),
        )
        .groupBy("pull_id")
        .agg(
            F.sum("pages").alias("response_count"),
            F.sum("good_pages").alias("good_count"),
            F.sum("copies").alias("record_count"),
            expr("sum(if(id IS NULL, copies, 0)) AS without_id"),
            expr("count_if(id IS NOT NULL AND copies > 1) AS repeated_ids"),
            F.max("id").alias("highest_id"),
        )
        .selectExpr(
            "*",
            """CASE WHEN good_count = 0 THEN 'no_data' WHEN repeated_ids > 0 THEN 'rejected'
                    ELSE 'loaded' END AS outcome""",
        )
    )


def _assign_missing_ids(records: DataFrame, pulls: Sequence[Row]) -> DataFrame:
    """Fill null ids with sequential values in ingestion order, starting after each pull's maximum id."""
    max_ids = [(pull.pull_id, pull.highest_id or 0) for pull in pulls]
    numbered = (
        add_row_numbers(
            records.filter("id IS NULL"),
            ["response_id", "record_pos"],
            "id",
            within=["pull_id"],
        )
        .join(
            create_local_df(
                records.sparkSession, max_ids, "pull_id bigint, highest_id bigint"
            ),
            "pull_id",
        )
        .withColumn("id", expr("highest_id + id"))
    )
    return records.filter("id IS NOT NULL").unionByName(numbered.drop("highest_id"))
