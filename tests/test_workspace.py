from types import SimpleNamespace

import pytest

from loadwright.files import FileSystemClient
from loadwright.workspace import (
    intermediates_scope,
    materialize,
    materialize_partitions,
    materialize_sized,
    session_settings,
    shared_folder,
)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub, since tests cannot start a cluster."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_cluster_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/scratch/"}
    )
    assert shared_folder(session) == "hdfs://shared/scratch"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_materialized_rows_are_not_recomputed(spark):
    df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.select("*").collect()


def test_small_partition_is_broadcast_regardless_of_other_partition_sizes(
    spark, capsys
):
    df = spark.range(50_000).selectExpr("id", "if(id < 2, 'small', 'large') AS term")
    partitions = materialize_partitions(df, "term", ["small", "large", "absent"])
    assert [partition_df.count() for partition_df in partitions.values()] == [
        2,
        49_998,
        0,
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for name in ("small", "large"):
            df.join(partitions[name], "id", "left").explain()
            assert ("Broadcast" in capsys.readouterr().out) == (name == "small")


def test_scope_removes_only_its_own_intermediates(spark):
    unscoped_df = materialize_sized(spark.range(3))
    with intermediates_scope(spark):
        scoped_path, *_ = materialize_sized(spark.range(3)).inputFiles()
    assert not FileSystemClient(spark, scoped_path).exists(scoped_path)
    assert unscoped_df.count() == 3
