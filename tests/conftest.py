import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import skew
from loadwright.session import get_session
from loadwright.sinks.tables import Table
from loadwright.sources.tables import SCHEMAS
from loadwright.workspace import create_local_df, session_settings
from tests.odd_data import generate_edge_case_tables, write_dataset
from tests.support import SimulatedCrash


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "6g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def data_dirs(medium_dir, odd_dir, empty_dir) -> list[str]:
    return [medium_dir, odd_dir, empty_dir]


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, synthetic edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def new_table(spark, tmp_path) -> Callable[[str], Table]:
    """Build a Table with the given name in the test's temporary folder."""
    return lambda name: Table(spark, str(tmp_path / name))


@pytest.fixture
def touchy_skew(monkeypatch) -> None:
    """Treat keys with four or more rows as hot, so that small tables exercise the skew handling."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)


@pytest.fixture
def stop_at_publish(monkeypatch) -> Callable[..., None]:
    """Simulate a single crash just before or just after a table's next publish."""

    def inject_crash(table: Table, after: bool = False) -> None:
        original_publish = table.publish

        def crashing_publish(*args, **kwargs) -> None:
            monkeypatch.setattr(table, "publish", original_publish)
            if after:
                original_publish(*args, **kwargs)
            raise SimulatedCrash("stopped by the test")

        monkeypatch.setattr(table, "publish", crashing_publish)

    return inject_crash


@pytest.fixture
def write_plans(monkeypatch, capsys) -> Callable[[Table], list[str]]:
    """Capture the physical plan of each subsequent write to a table in a list."""

    def capture_plans(table: Table) -> list[str]:
        original_stage, plans = table.stage, []

        def explain_and_stage(df: DataFrame, *args):
            df.explain()
            plans.append(capsys.readouterr().out)
            return original_stage(df, *args)

        monkeypatch.setattr(table, "stage", explain_and_stage)
        return plans

    return capture_plans


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to get the plans of large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
