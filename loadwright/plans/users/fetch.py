"""Fetch pages from the users API and identify missing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from loadwright.functions.json_values import integer
from loadwright.operators.skew import repeat_rows
from loadwright.plans.users.records import build_users_feed
from loadwright.sinks.tables import Table
from loadwright.sources.http import CallPolicy, Service, fetch_and_store
from loadwright.workspace import materialize

PAGE_KEYS = ("pull_id", "endpoint", "page_skip", "page_limit")
PAGE_URL = "concat(endpoint, '?limit=', page_limit, '&skip=', page_skip) AS url"
PAGE_POLICY = CallPolicy(retries=3)


def build_page_requests(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and add the ``url`` for each GET request."""
    return (
        pages.selectExpr("pull_id", "endpoint", "int(page_skip)", "int(page_limit)")
        .distinct()
        .selectExpr("*", PAGE_URL)
    )


def fetch_pages(
    pages: DataFrame,
    service: Service,
    table: Table,
    policy: CallPolicy = PAGE_POLICY,
    run_no: int = 1,
) -> DataFrame:
    """Store one response per page in the schema the users load expects, and return this run's responses."""
    return fetch_and_store(
        build_page_requests(pages), PAGE_KEYS, service, table, policy, run_no
    )


def find_missing_pages(responses: DataFrame) -> DataFrame:
    """Return each pull's pages that have no valid response, up to each directory's reported total."""
    directory_keys = ["pull_id", "endpoint"]
    is_valid = col("reason").isNull()
    attempts = materialize(
        build_users_feed(["id"])
        .assess(responses)
        .groupBy(*directory_keys, col("page_skip").cast("bigint").alias("page_skip"))
        .agg(
            count("*").alias("calls"),
            bool_or(is_valid).alias("received"),
            F.max("page_limit").alias("widest"),
            F.max(when(is_valid, integer(col("envelope.total")))).alias("size"),
        )
    )
    page_counts = (
        attempts.groupBy(*directory_keys)
        .agg(
            expr("greatest(max(widest), 1) AS page_limit"), F.max("size").alias("size")
        )
        .selectExpr(
            *directory_keys,
            "page_limit",
            "(greatest(size, 1) - 1) DIV page_limit + 1 AS pages"
        )
    )
    return (
        repeat_rows(page_counts, "pages", "page_no")
        .withColumn("page_skip", expr("page_no * page_limit"))
        .join(attempts, [*directory_keys, "page_skip"], "left")
        .filter("received IS NOT true")
        .selectExpr(*PAGE_KEYS, "coalesce(calls, 0) AS failed_calls")
    )
