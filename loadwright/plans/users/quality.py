"""Data quality reports for users API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    from_json,
    get,
    inline,
    lit,
    size,
)

from loadwright.functions.json_values import integer, json_type, members, json_skeleton
from loadwright.operators.shaping import union_by_name
from loadwright.plans.users.records import USER_FIELDS, user_records, build_users_feed
from loadwright.workspace import materialize


def summarize_envelopes(responses: DataFrame) -> DataFrame:
    """Return each valid page's reported total, record count, and first record's id and username."""
    pages = build_users_feed(["id", "username"]).good(responses)
    records = col("records")
    first_record = get(records, 0)
    return pages.withColumn("records", array_compact("envelope.users")).select(
        "response_id",
        "pull_id",
        coalesce(integer(col("envelope.total")), lit(0)).alias("declared_total"),
        size(records).cast("bigint").alias("record_count"),
        integer(first_record["id"]).alias("first_id"),
        first_record["username"].alias("first_username"),
    )


def find_key_violations(responses: DataFrame) -> DataFrame:
    """Return the ids duplicated within a pull. A ``versions`` count of 1 indicates exact duplicates."""
    # Group by a hash instead of the full record to reduce shuffle size.
    row_hash_expr = (
        f"unhex(sha2(to_json(struct({', '.join(USER_FIELDS)})), 256)) AS version"
    )
    return (
        user_records(responses)
        .filter("id IS NOT NULL")
        .groupBy("pull_id", "id", expr(row_hash_expr))
        .agg(
            count("*").alias("copies"),
            F.min("response_id").alias("first"),
            F.max("response_id").alias("last"),
        )
        .groupBy("pull_id", "id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("first_response_id"),
            F.max("last").alias("last_response_id"),
        )
        .filter("copies > 1")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records by pull, JSON path and type, and flag the pull where each path and type first appears.

    Records are first reduced to their JSON skeletons (structure only) and counted. Only the few
    distinct skeletons are then traversed, one nesting level at a time, to any depth.
    """
    records = from_json(json_skeleton("body"), "users array<string>")["users"]
    skeletons = materialize(
        build_users_feed(["id"])
        .good(responses)
        .select("pull_id", explode_outer(records).alias("value"))
        .filter("startswith(value, '{')")
        .groupBy("pull_id", "value")
        .agg(count("*").alias("records"))
    )
    skeleton_columns = ["pull_id", "outline_id", "records"]
    objects = skeletons.selectExpr(
        "*", "sha2(value, 256) AS outline_id", "string(NULL) AS json_path"
    )
    levels = []
    while not levels or not objects.isEmpty():
        level = objects.select(
            *skeleton_columns, "json_path", inline(members("value"))
        ).select(
            *skeleton_columns,
            concat_ws(".", "json_path", "key").alias("json_path"),
            json_type("value").alias("json_type"),
            "value",
        )
        levels.append(materialize(level))
        objects = levels[-1].filter("json_type = 'object'")

    pull_sizes = skeletons.groupBy("pull_id").agg(
        F.sum("records").alias("pull_records")
    )
    first_pull = F.min("pull_id").over(Window.partitionBy("json_path", "json_type"))
    return (
        union_by_name(levels)
        .select(*skeleton_columns, "json_path", "json_type")
        .distinct()  # A key containing a dot can collide with a nested path.
        .groupBy("pull_id", "json_path", "json_type")
        .agg(F.sum("records").alias("record_count"))
        .join(pull_sizes, "pull_id")
        .withColumn("share", expr("record_count / pull_records"))
        .withColumn("is_new", col("pull_id") == first_pull)
        .drop("pull_records")
    )
