"""Crawl complete user directories from their endpoints, resuming across runs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, bool_or, col, count, expr, size, when

from loadwright.functions.json_values import integer
from loadwright.operators.skew import repeat_rows
from loadwright.plans.users.fetch import PAGE_URL
from loadwright.plans.users.records import build_users_feed
from loadwright.sinks.tables import Table
from loadwright.sources.http import CallPolicy, Service, fetch_and_store

log = logging.getLogger(__name__)

DIRECTORY_KEY_COLUMNS = ["pull_id", "endpoint"]
PAGE_KEY_COLUMNS = [*DIRECTORY_KEY_COLUMNS, "page_skip"]

_PROGRESS_SCHEMA = "run_no int, pull_id bigint, endpoint string, page_skip bigint, is_good boolean, total bigint"


def crawl_users(
    directories: DataFrame,
    service: Service,
    run_no: int,
    table: Table,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Fetch every page that has no valid response yet, and return the directories still incomplete.

    ``directories`` has ``pull_id``, ``endpoint`` and the ``page_limit`` to request. Each directory's first
    page is fetched first, as its reported total determines the remaining pages. Every response is stored
    in ``table`` with ``is_good``, ``total`` and ``record_count``, so later runs never reparse a body.
    To resume an interrupted run, pass the same ``run_no``.
    """
    page_limits = directories.groupBy(*DIRECTORY_KEY_COLUMNS).agg(
        expr("int(greatest(max(page_limit), 1)) AS page_limit")
    )

    def get_pending_pages() -> DataFrame:
        return _find_pending_pages(
            page_limits,
            table.read_or_empty(_PROGRESS_SCHEMA).filter(col("run_no") <= run_no),
        )

    for page_filter in ("page_skip = 0", "page_skip > 0"):
        fetch_and_store(
            get_pending_pages().filter(page_filter),
            PAGE_KEY_COLUMNS,
            service,
            table,
            policy,
            run_no,
            _summarize_responses,
        )

    incomplete = (
        get_pending_pages()
        .groupBy(*DIRECTORY_KEY_COLUMNS)
        .agg(count("*").alias("pages_needed"))
    )
    log.info("run %d leaves %d directories incomplete", run_no, incomplete.count())
    return incomplete


def _find_pending_pages(directories: DataFrame, responses: DataFrame) -> DataFrame:
    attempts = responses.groupBy(*PAGE_KEY_COLUMNS).agg(
        count("*").alias("calls"), bool_or("is_good").alias("received")
    )
    totals = responses.filter("page_skip = 0 AND is_good").select(
        *DIRECTORY_KEY_COLUMNS, "total"
    )
    page_counts = directories.join(totals, DIRECTORY_KEY_COLUMNS, "left").selectExpr(
        *directories.columns, "(greatest(total, 1) - 1) DIV page_limit + 1 AS pages"
    )
    return (
        repeat_rows(page_counts, "pages", "page_no")
        .withColumn("page_skip", expr("page_no * page_limit"))
        .join(attempts, PAGE_KEY_COLUMNS, "left")
        .filter("received IS NOT true")
        .selectExpr(
            *PAGE_KEY_COLUMNS,
            "page_limit",
            PAGE_URL,
            "coalesce(calls, 0) AS earlier_calls",
        )
    )


def _summarize_responses(answers: DataFrame) -> DataFrame:
    is_valid = col("reason").isNull()
    return (
        build_users_feed(["id"])
        .assess(answers)
        .select(
            *answers.columns,
            is_valid.alias("is_good"),
            when(is_valid, integer(col("envelope.total"))).alias("total"),
            when(is_valid, size(array_compact("envelope.users")).cast("bigint")).alias(
                "record_count"
            ),
        )
    )
