"""Queries that run each corpus operator with its production parameters on the full tables in a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, concat_ws, lower, lpad, sha2, size

from loadwright.llm import bpe, mixing, perplexity, pii, quality_rules, simhash
from loadwright.llm.embedding_dedup import find_near_duplicate_vectors
from loadwright.llm.kneser_ney import train_ngram_model
from loadwright.llm.language_id import identify_languages
from loadwright.llm.language_profiles import train_profiles
from loadwright.llm.licenses import scan_licenses
from loadwright.llm.secret_model import starter_model
from loadwright.llm.spans import format_spans
from loadwright.llm.tables import read_corpus_table


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component among vectors with the same label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using language profiles trained on all documents."""
    profiles = train_profiles(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), profiles)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and its ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_ngram_model(
        perplexity.select_trusted_documents(
            docs, read_corpus_table(spark, data_dir, "labels")
        )
    )
    return perplexity.flag_by_quantile(perplexity.score_perplexity(docs, model))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words allocated from each document to a data mix whose source weights cycle through 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language's reference and ``kept`` flag."""
    return quality_rules.assess(
        read_corpus_table(spark, data_dir, "documents"), with_text=False
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the sentences that declare them."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_use", "license_sentences")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plain-text and obfuscated PII spans in each document."""
    return _build_span_report(
        pii.scan_pii(read_corpus_table(spark, data_dir, "documents")), pii.PII_TYPES
    )


def _build_span_report(scanned: DataFrame, span_types: Sequence[str]) -> DataFrame:
    """Return per-type counts and a hash of the plain-text spans, plus a list of all spans.

    The report never includes the matched text.
    """
    base_spans = F.filter("spans", lambda span: span["is_base"])
    counts = {
        span_type: size(base_spans) - size(array_remove(base_spans["kind"], span_type))
        for span_type in span_types
    }
    return scanned.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{span_type}")
            for span_type, count in counts.items()
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
