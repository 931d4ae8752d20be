"""CSV reader tests. All files are synthetic, and many are intentionally malformed."""

import csv
import random
from collections.abc import Iterator

import pytest
from pyspark.errors import PySparkException

from loadwright.sources.csv_files import CsvLoadError, CsvBatch, read_csv
from loadwright.workspace import session_settings
from tests.compare import assert_same_rows


@pytest.fixture(params=["whole", "in_blocks"])
def any_size(request, spark) -> Iterator[None]:
    """Run the test with files read whole, then split into blocks of a few lines to simulate large files."""
    settings = {}
    if request.param == "in_blocks":
        settings = {
            "spark.sql.files.maxPartitionBytes": "101",
            "spark.sql.files.openCostInBytes": "0",
        }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("ending, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_reads_multiline_records_across_block_boundaries(
    spark, tmp_path, any_size, ending, encoding
):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"]
    rows = [
        (i, "x" + "".join(rng.choices(tokens, k=rng.randrange(9)))) for i in range(200)
    ]
    rows.append((200, "a line of one long note\n" * 40))
    with open(tmp_path / "my notes[1].csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=ending).writerows(
            [(" No", "Long\nNote"), *rows]
        )
    df = read_csv(spark, file.name)
    assert df.columns == ["no", "long\nnote"]
    assert_same_rows(df, rows)


def test_each_file_in_batch_is_validated_independently(spark, tmp_path, any_size):
    cases = [
        (b'a,b\n1,"x\ny"\n\n2', None),
        (b"a,b\n", None),
        (b"", "no_header"),
        (b"\n1\n", "bad_header"),
        (b"A, a\n1,2\n", "bad_header"),
        (b'a,b\n1,"open\n2,3\n', "bad_quoting"),
        (b'a,b\n1,"open\n2,3\n4,"open too\n', "bad_quoting"),
        (b'a,b\n5" pipe,1\n6" pipe,2\n', "bad_quoting"),
        (b"a,b\n1,2,3\n", "too_many_fields"),
        (b"a,b\n1,caf\xe9\n", "not_utf8"),
    ]
    for i, (content, _) in enumerate(cases):
        (tmp_path / f"{i}.csv").write_bytes(content)
    batch = CsvBatch(spark, [f"{tmp_path}/{i}.csv" for i in range(len(cases) + 1)])
    assert [file.problem for file in batch.inspected] == [
        *(problem for _, problem in cases),
        "absent",
    ]
    assert [file.record_count for file in batch.inspected[:2]] == [2, 0]
    assert_same_rows(batch.read(batch.inspected[0]), [("1", "x\ny"), ("2", None)])


def test_types_are_inferred_from_all_records(spark, tmp_path):
    path = tmp_path / "typed.csv"
    path.write_text("a,b,c,d,e\n" + "1,1,1,NA\n" * 3_000 + f'"-2",1.5,x,,{"9" * 19}\n')
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        *("bigint", "double", "string", "string", "double")
    ]


def test_column_names_are_not_interpreted_as_sql(spark, tmp_path):
    column_names = ["${spark.master}", "a`b", "c.d", "*"]
    (tmp_path / "names.csv").write_text(",".join(column_names) + "\n1\n")
    assert read_csv(spark, str(tmp_path)).columns == column_names


def test_part_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "0.csv").write_text("a,b\n1,2\n")
    (tmp_path / "1.csv").write_text("A,B\n3,4\n")
    assert_same_rows(read_csv(spark, str(tmp_path)), [(1, 2), (3, 4)])
    (tmp_path / "2.csv").write_text("b,a\n5,6\n")
    with pytest.raises(CsvLoadError, match="bad_header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("record", ["1.5,x", "x,x", "1"])
def test_record_violating_declared_schema_raises(spark, tmp_path, record):
    path = tmp_path / "export.csv"
    path.write_text(f"A,B\n1,x\n{record}\n")
    with pytest.raises(PySparkException, match=f"in {record}"):
        read_csv(spark, str(path), "a bigint, b string").collect()
