"""Tests for the quality rules. All text is synthetic, and some is deliberately corrupted."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from loadwright.llm import queries
from loadwright.llm.quality_rules import (
    assess,
    common_words,
    jensen_shannon_distance,
    apply_quality_rules,
    measure,
    compute_reference_distributions,
)
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, prose, split_words

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_query_matches_reference_metrics_and_agrees_with_labels(spark, medium_dir):
    results = queries.quality_verdicts(spark, medium_dir)
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assert_same_rows(
        results.select(*METRIC_COLUMNS), (reference_metrics(*doc) for doc in docs)
    )

    labelled = results.where("n_words >= 50").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_metrics_and_rules_use_no_python_udfs(documents, capsys):
    metrics = measure(documents(*EDGE_CASE_DOCUMENTS), common_words(documents()))
    apply_quality_rules(
        metrics, compute_reference_distributions(metrics.limit(0))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_documents_and_empty_input(documents):
    boundary_text = " ".join(
        ["a", "b", "c", "d", "e"] * 5 + [f"w{i}" for i in range(25)]
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(20, "a a a"),
        make_document(21, "a a a a <b>"),
        make_document(22, boundary_text),
    ]
    rows += [make_document(30, prose(seed)) for seed in range(30, 40)]
    results = assess(documents(*rows))
    assert_same_rows(
        results.select(*METRIC_COLUMNS), (reference_metrics(*row) for row in rows)
    )
    passing_docs = results.where(
        "kept AND reference = 'theirs' AND vocabulary = 'theirs'"
    )
    assert_same_rows(
        passing_docs.select("doc_id"), zip([6, 7, 8, 8, 8, -9, None, 11, *[30] * 10])
    )
    assert_same_rows(
        passing_docs.where("word_distance IS NULL").select("doc_id"), [(6,)]
    )
    assert assess(documents()).isEmpty()


def test_rejects_low_quality_text_even_when_its_duplicates_dominate_the_corpus(
    documents,
):
    clean_docs = [
        make_document(seed, prose(seed, 60 + 10 * seed)) for seed in range(40)
    ]
    text = prose(99, 600)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        prose(1, 600, "de"),
        " ".join(map(str, range(300))),
    ]
    low_quality_texts += [text.replace(" ", "### ")] * 90
    docs = documents(
        *clean_docs, *(make_document(-1, bad_text) for bad_text in low_quality_texts)
    )
    assert_same_rows(assess(docs).where("kept").select("doc_id"), zip(range(40)))


@pytest.mark.parametrize(
    "shares, expected",
    [
        ([1.0, 0.0], 0),
        ([0.0, 1.0], 1),
        ([0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, shares, expected):
    distance = jensen_shannon_distance(lit(shares), lit([1.0, 0.0]))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(expected)
