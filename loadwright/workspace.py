"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.files import FileSystemClient

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="loadwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_database(spark: SparkSession) -> str:
    """Create an empty catalog database in the shared folder and return its name."""
    name = f"loadwright_{uuid.uuid4().hex}"
    location = f"{shared_folder(spark)}/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION :location", {"location": location})
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that repeated reads do not recompute them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_sized(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    Unlike a checkpoint, this gives the planner accurate size statistics, so it broadcasts the rows
    in a join only if they are small. Filters on ``partition_by`` benefit from partition pruning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write_to_scratch(rows, partition_by)
    )


def materialize_partitions(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Write ``rows`` partitioned by ``column`` in one job and return a DataFrame per value, without that column.

    Each has its own size statistics, so small ones are still broadcast. Values must not need path escaping.
    """
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    folder = _write_to_scratch(rows, [column])
    fs = FileSystemClient(spark, folder)

    def read_partition(path: str) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(path)
            if fs.exists(path)
            else create_local_df(spark, [], schema)
        )

    return {value: read_partition(f"{folder}/{column}={value}") for value in values}


def _write_to_scratch(rows: DataFrame, partition_by: Sequence[str]) -> str:
    folder = f"{_scope_folder.get() or shared_folder(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    return folder


@contextmanager
def intermediates_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize_sized`` wrote within the block."""
    parent = shared_folder(spark)
    with FileSystemClient(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each job's shuffle files as soon as it ends. Use for blocks where every step writes to files."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of metadata rows, whose exact size is known to the planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
