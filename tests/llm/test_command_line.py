from loadwright.llm.__main__ import main
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document


def test_cli_runs_operator_by_name_and_writes_parquet(spark, frame, tmp_path):
    docs = frame(
        DOCUMENT_SCHEMA,
        make_document(1, "Released under the MIT License."),
        make_document(2, None),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    main(["license_findings", str(tmp_path), str(tmp_path / "found")])
    output_df = spark.read.parquet(str(tmp_path / "found"))
    assert_same_rows(output_df.select("doc_id", "licenses"), [(1, ["MIT"]), (2, [])])
