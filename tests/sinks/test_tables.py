from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from loadwright.files import FileSystemClient
from loadwright.operators.constraints import ConstraintError, Constraints
from loadwright.sinks.archive import CsvFolder
from loadwright.sinks.loads import (
    LoadCounts,
    append_new,
    validate_and_load,
    replace_unless_empty,
)
from loadwright.sinks.tables import MAX_FOLDERS, Folder, NamedTable, Table, open_table
from loadwright.sources.tables import scan_table
from loadwright.workspace import scratch_database
from tests.compare import assert_same_rows
from tests.support import SimulatedCrash


def test_table_can_be_replaced_from_itself_with_new_schema(spark, new_table):
    table = new_table("odd [name] *")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("string(id * 2) AS `write`"))
    assert sorted(table.read().collect()) == [("0",), ("2",), ("4",)]
    assert snapshot_df.count() == 3
    assert len(table.unused_folders()) == 1


def test_latest_published_version_is_current(spark, new_table):
    table = new_table("numbers")
    staged = table.stage(spark.range(3))
    for version in range(20):
        table.publish(staged, tag=version)
        assert table.tag() == version


def test_failed_write_preserves_existing_rows(spark, new_table):
    table = new_table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(99).filter(assert_true(col("id") < 98).isNull()))
    assert table.read().count() == 3


def test_existing_table_is_not_recreated(spark, new_table):
    table = new_table("numbers")
    assert table.create_if_absent(spark.range(3))
    assert not table.create_if_absent(spark.range(5))
    assert not replace_unless_empty(spark.range(0), table)
    assert table.read().count() == 3


@pytest.mark.parametrize("kind", [Table, Folder, CsvFolder])
def test_replaces_only_given_partitions(spark, frame, tmp_path, kind):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    table = kind(spark, str(tmp_path))
    schema = "day date, a int, b string"
    table.replace_partitions(
        frame(schema, (day1, 1, ""), (day2, 2, "x"), (day3, 3, "y")), "day"
    )
    table.replace_partitions(frame(schema, (day2, 4, None)), "day", clear=[day3])
    assert_same_rows(table.read(), [(day1, 1, ""), (day2, 4, None)])


def test_constraint_violation_preserves_existing_table(frame, new_table):
    table = new_table("cities")
    schema = "city string, code string"
    constraints = Constraints(not_null=["city"], unique=[["city", "code"]])
    valid_rows = [("Ash", "N"), ("Ash", "S"), ("", None), ("", None)]
    assert validate_and_load(
        frame(schema, *valid_rows), table, schema, constraints
    ) == LoadCounts(4, 4)
    with pytest.raises(
        ConstraintError, match=r"null city: 1; repeated \(city, code\): 1"
    ):
        validate_and_load(
            frame(schema, ("Ash", "N"), ("Ash", "N"), (None, "N")),
            table,
            schema,
            constraints,
        )
    assert_same_rows(table.read(), valid_rows)


def test_append_new_skips_existing_keys(spark, new_table):
    table = new_table("numbers")
    for df in (spark.range(3), spark.range(5), spark.range(5)):
        append_new(df, table, ["id"])
    assert_same_rows(table.read(), spark.range(5))


def test_named_table_exposes_only_published_data_to_sql(spark):
    table_name = f"spark_catalog.{scratch_database(spark)}.Numbers"
    table = NamedTable(spark, table_name)
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    staged = table.stage(spark.range(1).selectExpr("'new' AS `a, b`"))
    assert_same_rows(spark.sql(f"SELECT id FROM {table_name}"), spark.range(3))
    table.publish(staged)
    assert scan_table(spark, table_name).first().asDict() == {"a, b": "new"}


def test_named_table_survives_loss_of_catalog_entry(spark):
    table_name = f"{scratch_database(spark)}.numbers"
    NamedTable(spark, table_name).replace(spark.range(2))
    spark.sql(f"DROP VIEW {table_name}")
    assert scan_table(spark, table_name).count() == 2


def test_table_from_another_tool_is_replaced_atomically_and_backed_up(spark):
    database = scratch_database(spark)
    table_name = f"{database}.theirs"
    spark.range(2).write.saveAsTable(table_name)
    table = open_table(spark, table_name)
    assert not table.create_if_absent(spark.range(5))
    with pytest.raises(ConstraintError):
        validate_and_load(
            spark.range(5).selectExpr("0 AS id"),
            table,
            constraints=Constraints.primary_key("id"),
        )
    assert_same_rows(spark.table(table_name), [(0,), (1,)])

    table.replace(table.read().selectExpr("id + 7 AS id"))
    assert_same_rows(spark.table(table_name), [(7,), (8,)])
    (backup_name,) = (
        entry.name for entry in spark.catalog.listTables(database, "theirs_before_*")
    )
    assert_same_rows(spark.table(f"{database}.{backup_name}"), [(0,), (1,)])


def test_table_recreated_by_another_tool_takes_precedence(spark):
    table_name = f"{scratch_database(spark)}.numbers"
    NamedTable(spark, table_name).replace(spark.range(2))
    spark.sql(f"DROP VIEW {table_name}")
    spark.range(5, 6).write.saveAsTable(table_name)
    assert_same_rows(NamedTable(spark, table_name).read(), [(5,)])
    NamedTable(spark, table_name).append(spark.range(1))
    assert_same_rows(spark.table(table_name), [(0,), (5,)])


def test_plain_parquet_folder_counts_as_existing_and_keeps_its_layout(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(2).write.parquet(path)
    assert not Table(spark, path).create_if_absent(spark.range(5))
    assert not open_table(spark, path).create_if_absent(spark.range(5))
    with pytest.raises(ValueError, match="plain files"):
        Table(spark, path).replace(spark.range(5))
    open_table(spark, path, in_parts=True).append(spark.range(4, 5))
    assert_same_rows(spark.read.parquet(path), [(0,), (1,), (4,)])


def test_direct_parquet_read_excludes_staged_and_superseded_rows(spark, tmp_path):
    folder = open_table(spark, str(tmp_path / "folder"))
    table = Table(spark, str(tmp_path / "table"))
    for sink in (folder, table):
        sink.replace(spark.range(3))
        sink.replace(spark.range(7, 8))
        sink.stage(spark.range(9))
    assert [row.asDict() for row in spark.read.parquet(folder.path).collect()] == [
        {"id": 7}
    ]
    assert spark.read.schema("id bigint").parquet(table.path).isEmpty()


def test_interrupted_folder_swap_is_completed(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path / "numbers"))
    original_move = FileSystemClient.move
    folder.replace(spark.range(3))

    def failing_move(fs: FileSystemClient, source: str, destination: str) -> None:
        if destination == folder.path:
            raise SimulatedCrash
        original_move(fs, source, destination)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(FileSystemClient, "move", failing_move)
        folder.replace(spark.range(1))
    assert_same_rows(open_table(spark, folder.path).read(), [(0,)])


def test_csv_archive_round_trips_special_characters(spark, frame, tmp_path):
    archive = CsvFolder(spark, str(tmp_path / "notes.csv"))
    rows = [(1, 'x\0"y'), (2, ""), (3, None), (4, " a\r\nb\r")]
    archive.replace(frame("No int, Note string", *rows))
    assert archive.read().columns == ["No", "Note"]
    assert_same_rows(archive.read(), rows)


def test_repeated_appends_are_compacted(frame, new_table):
    table = new_table("numbers")
    for i in range(MAX_FOLDERS + 3):
        table.append(frame("id int", [i]))
    assert len(table.folders()) < MAX_FOLDERS
    assert_same_rows(table.read(), zip(range(MAX_FOLDERS + 3)))
