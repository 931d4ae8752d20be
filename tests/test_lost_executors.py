"""Simulate executor loss by repeatedly discarding all shuffle output while a query runs."""

import random
import threading
from collections.abc import Iterator

import pytest

from loadwright.plans.localities import queries as localities
from loadwright.plans.localities.sql import MERGED_LOCALITIES
from loadwright.plans.migration import queries as migration
from loadwright.plans.migration.sql import (
    GENDER_MATCHES,
    MISSING_RANGES,
    REPAIRED_TARGET,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def losing_shuffle_output(spark) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def discard_shuffle_output() -> None:
        while not stop_event.wait(random.uniform(0.3, 3)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=discard_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "query, statement",
    [
        (localities.localities_merge, MERGED_LOCALITIES),
        (migration.recon_missing_ranges, MISSING_RANGES),
        (migration.recon_repair_target, REPAIRED_TARGET),
        (migration.recon_recode_match, GENDER_MATCHES),
    ],
    ids=["numbering", "running_totals", "salted_lookup", "tiled_join"],
)
def test_recomputed_stages_produce_same_rows(
    spark, odd_dir, as_if_huge, touchy_skew, losing_shuffle_output, query, statement
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
