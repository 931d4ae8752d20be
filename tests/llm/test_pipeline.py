"""Tests for the corpus pipeline. The documents and the password are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from loadwright.llm.bpe import Vocabulary
from loadwright.workspace import materialize_sized
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, make_document, prose


def test_output_reflects_every_stage_and_rerun_skips_completed_stages(
    spark, frame, tmp_path, monkeypatch
):
    clean_docs = [
        make_document(seed, prose(seed), source="ab"[seed % 2]) for seed in range(40)
    ]
    text_with_secret = prose(50) + " password=made-up-for-the-test"
    dirty_docs = [
        (50, text_with_secret),
        (51, prose(51, 400).upper()),
        (52, "too short"),
        (53, prose(0).replace(" ", "  ")),
    ]
    docs = frame(
        DOCUMENT_SCHEMA,
        *clean_docs,
        *(make_document(doc_id, text, source="a") for doc_id, text in dirty_docs)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages")).collect()
    copies = Counter(row.doc_id for row in rows)
    assert all(copies[doc_id] == 2 for doc_id in (*range(0, 40, 2), 50))
    assert (
        not copies.keys() & {51, 52, 53}
        and max(copies[doc_id] for doc_id in range(1, 40, 2)) == 1
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )
    redacted = Vocabulary.load().decode(
        pa.array([row.token_ids for row in rows if row.doc_id == 50])
    )
    assert redacted.to_pylist() == [prose(50) + " password=[SECRET]"] * 2

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages")), rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_documents_and_empty_input(
    spark, documents, frame, name, stage
):
    result = materialize_sized(stage(spark, documents(*EDGE_CASE_DOCUMENTS), "unused"))
    assert {row.doc_id for row in result.collect()} >= {7, 11}
    assert name == "bpe_encoding" or result.dtypes == frame(DOCUMENT_SCHEMA).dtypes
    assert stage(spark, documents(), "unused").isEmpty()


def test_redaction_changes_only_rows_containing_secrets(spark, documents):
    expected = [
        make_document(12, "[SECRET]") if row[0] == 12 else row
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        corpus_pipeline.redact_secrets(
            spark, documents(*EDGE_CASE_DOCUMENTS), "unused"
        ),
        expected,
    )
