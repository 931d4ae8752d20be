"""Table loads with schema enforcement, constraint validation and row count reconciliation."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from loadwright.operators.constraints import Constraints
from loadwright.operators.shaping import conform_to_schema, preview
from loadwright.sinks.tables import Table, Version

log = logging.getLogger(__name__)

CONCURRENT_WRITES = 8


class RowCountError(Exception):
    """Raised when a sink's stored row count does not match the input row count."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a write's input and its output files."""

    rows_read: int
    rows_stored: int

    def verify(self, sink: str) -> None:
        if self.rows_read != self.rows_stored:
            raise RowCountError(
                f"{sink}: read {self.rows_read} rows, stored {self.rows_stored}"
            )
        log.info(
            "%s: %d rows read, %d rows stored", sink, self.rows_read, self.rows_stored
        )


def run_concurrently(
    spark: SparkSession, stage_fn: Callable[..., Version], job_args: Iterable[tuple]
) -> list[Version]:
    """Call ``stage_fn`` with each argument tuple in a thread pool and return the results in order."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage_fn), *args)
            for args in job_args
        ]
    return [future.result() for future in futures]


def stage_and_validate(
    df: DataFrame, table: Table, constraints: Constraints = Constraints()
) -> tuple[Version, LoadCounts]:
    """Stage ``df`` and validate the staged files, so the input is evaluated only once."""
    observation = Observation()
    staged = table.stage(df.observe(observation, count("*").alias("rows")))
    staged_df = table.read(staged)
    constraints.enforce(staged_df)
    counts = LoadCounts(observation.get["rows"], staged_df.count())
    counts.verify(table.path)
    return staged, counts


def validate_and_load(
    df: DataFrame,
    table: Table,
    schema: StructType | str | None = None,
    constraints: Constraints = Constraints(),
) -> LoadCounts:
    """Atomically overwrite the table with ``df``, or raise and leave it unchanged.

    If ``schema`` is omitted, the schema of ``df`` replaces the table's existing schema.
    """
    conformed_df = df if schema is None else conform_to_schema(df, schema)
    staged, counts = stage_and_validate(conformed_df, table, constraints)
    table.publish(staged)
    return counts


def replace_unless_empty(df: DataFrame, table: Table) -> bool:
    """Overwrite the table only if ``df`` has rows, so an empty batch cannot truncate it."""
    if df.isEmpty():
        return False
    table.replace(df)
    return True


def append_new(df: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Append rows whose key is not already in the table. Reruns are idempotent for non-null keys."""
    if table.exists():
        df = df.join(table.read(), list(keys), "left_anti").select(*df.columns)
    table.append(df)


def log_preview(table: Table, num_rows: int, order_by: Sequence[str]) -> DataFrame:
    """Return the table's first rows, and log them if INFO logging is enabled."""
    preview_df = preview(table.read(), num_rows, order_by)
    if log.isEnabledFor(logging.INFO):
        for row in preview_df.collect():
            log.info("%s: %s", table.path, row.asDict())
    return preview_df
