"""Turn raw documents into token ids: filter, deduplicate, redact, mix and encode.

Each stage reads the full output of the previous stage. Run it with
``python corpus_pipeline.py DATA_DIR OUTPUT``, or under ``spark-submit``. An interrupted run resumes
after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loadwright.llm import bpe, mixing, quality_rules, simhash
from loadwright.llm.secret_model import starter_model
from loadwright.llm.secret_scan import scan_secrets
from loadwright.llm.tables import TABLE_COLUMNS, read_corpus_table
from loadwright.llm.texts import sanitize_text
from loadwright.session import get_session
from loadwright.sinks.tables import Folder
from loadwright.workspace import intermediates_scope, scratch_folder

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Thresholds are inclusive. A document with a null language is checked against the rules for ordinary
    prose. Nulls in other columns have no effect, and duplicate rows are all kept or all dropped.
    """
    return (
        quality_rules.assess(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per cluster of near-duplicates, including exact duplicates.

    The row with the lowest id is kept. Null ids sort last, and a content hash breaks ties. Null
    and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        simhash.SHINGLE_SIZE,
        simhash.MAX_HAMMING_DISTANCE,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, merging overlapping secrets, and update ``n_chars``.

    No rows are dropped. Rows without secrets, such as null and empty texts, are unchanged.
    """
    scanned_df = scan_secrets(docs.select(*DOCUMENT_COLUMNS), starter_model())
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    has_secrets = size("spans") > 0
    return scanned_df.withColumns(
        {
            name: when(has_secrets, value).otherwise(col(name))
            for name, value in updates.items()
        }
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ``doc_id``.

    A null source is treated like any other source. A null or empty text gets only the integer part of
    its source's sampling rate, and duplicate rows are sampled independently.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_documents(docs, mixing.assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text.

    A null or empty text has no tokens. Nulls in other columns pass through, and duplicates are preserved.
    """
    return bpe.round_trip(docs.select(*DOCUMENT_COLUMNS), bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` and return the output of the last stage.

    Each stage's output is written atomically as Parquet to ``<folder>/<stage>`` and read back. Stages
    whose output exists are skipped. ``folder`` defaults to a new scratch folder in the shared folder.

    Every stage reads texts of any length without truncation, drops columns outside the document schema,
    and returns an empty table for empty input.
    """
    folder = folder or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = Folder(spark, f"{folder}/{name}")
        if not stage_output.exists():
            with intermediates_scope(spark):
                stage_output.replace(stage(spark, docs, sf_dir))
        docs = stage_output.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for each stage's result; the token ids go to bpe_encoding",
    )
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
