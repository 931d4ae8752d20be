import math
import random
from collections import Counter, defaultdict

import pytest

from loadwright import workspace
from loadwright.llm import kneser_ney, perplexity, queries
from loadwright.llm.kneser_ney import FALLBACK_DISCOUNTS, train_ngram_model
from loadwright.llm.perplexity import (
    flag_by_quantile,
    score_perplexity,
    select_trusted_documents,
)
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, prose, split_words


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            level_counts = {
                ngram: count for ngram, count in counts.items() if len(ngram) == length
            }
            counts.update(ngram[1:] for ngram in level_counts)
            for ngram, count in level_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(level_counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[k] else 0
                for k in (1, 2, 3)
            ]
            is_valid = all(
                0 < discount < k for k, discount in enumerate(estimates, start=1)
            )
            self.discounts[length] = [
                0,
                *(estimates if is_valid else FALLBACK_DISCOUNTS),
            ]
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text: str) -> list[tuple]:
        tokens = ["<s>", *split_words(text), "</s>"]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([prose(seed) for seed in range(20)], 3)
    vocabulary = [*model.followers[()], "unknown"]
    assert sum(
        model.probability(("of", "the", word)) for word in vocabulary
    ) == pytest.approx(1)


@pytest.mark.parametrize("order, frequent_grams", [(3, 0), (3, 200), (2, 10**6)])
def test_perplexity_matches_reference_for_any_frequent_ngram_limit(
    documents, order, frequent_grams
):
    texts = {
        "en": [*(prose(seed) for seed in range(20)), "", "One"],
        "de": [prose(0, 12, "de")],
    }
    trusted = documents(
        *(make_document(0, text, lang) for lang in texts for text in texts[lang])
    )
    reference = {lang: ReferenceKneserNey(texts[lang], order) for lang in texts}
    docs = [*EDGE_CASE_DOCUMENTS, make_document(20, prose(1, 40, "de"), "de")]

    scores = score_perplexity(
        documents(*docs), train_ngram_model(trusted, order), frequent_grams
    ).collect()
    expected = [
        (
            doc_id,
            len(split_words(text)),
            (
                reference[lang].perplexity(text)
                if lang in texts and split_words(text)
                else 0
            ),
        )
        for doc_id, text, lang, *_ in docs
    ]
    actual = [(row.doc_id, row.n_words, row.perplexity or 0) for row in scores]
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row == (
            *expected_row[:2],
            pytest.approx(expected_row[2], rel=1e-4),
        )


def test_handles_empty_training_set_and_empty_input(documents):
    model = train_ngram_model(documents())
    flagged = flag_by_quantile(
        score_perplexity(documents(make_document(1, "some text")), model)
    )
    assert_same_rows(flagged.select("perplexity", "kept"), [(None, False)])
    assert flag_by_quantile(score_perplexity(documents(), model)).isEmpty()


def test_quantile_cutoff_is_per_language_and_does_not_split_ties(frame):
    cases = [
        ("a", 1.0, True),
        ("a", 2.0, True),
        ("a", 2.0, True),
        ("a", 3.0, False),
        ("a", None, False),
    ]
    cases += [("b", 800.0, True), ("b", 900.0, False)]
    scores = frame("lang string, perplexity double", *(case[:2] for case in cases))
    assert_same_rows(flag_by_quantile(scores, 0.5).drop("quantile"), cases)


def test_trusts_only_documents_whose_labels_all_pass(documents, frame):
    docs = documents(
        *(make_document(doc_id, str(doc_id)) for doc_id in (1, 1, 2, 3, 4, 5, 6))
    )
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    labels = frame("doc_id bigint, quality int, toxic int", *labels)
    assert_same_rows(
        select_trusted_documents(docs, labels, None), [("en", "1"), ("en", "2")]
    )
    assert select_trusted_documents(docs, labels, per_language=1).count() == 1


def test_held_out_low_quality_documents_have_higher_perplexity(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = flag_by_quantile(score_perplexity(docs, model)).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        held_out.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.5


def test_query_trains_on_every_trusted_document(spark, documents, frame, tmp_path):
    texts = [f"the word{i}" for i in range(1_200)]
    docs = documents(
        *(make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )
    labels = frame(
        "doc_id bigint, quality int, toxic int",
        *((doc_id, 1, 0) for doc_id in range(len(texts))),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    actual = [
        row.perplexity
        for row in queries.perplexity_quality(spark, str(tmp_path)).collect()
    ]
    assert actual == pytest.approx(
        [ReferenceKneserNey(texts, 3).perplexity(texts[0])] * len(texts), rel=1e-4
    )


def test_query_scores_every_document(spark, small_dir):
    scores = queries.perplexity_quality(spark, small_dir)
    assert (
        scores.filter("perplexity > 1").count()
        == read_corpus_table(spark, small_dir, "documents").count()
    )


@pytest.fixture
def in_passes(monkeypatch) -> None:
    """Force training and scoring to run in three passes, even on tiny inputs."""
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_PASS", 1)
    monkeypatch.setattr(perplexity, "TEXT_BYTES_PER_PASS", 1)
    for module in (kneser_ney, perplexity):
        monkeypatch.setattr(module, "MAX_PASSES", 3)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_multi_pass_does_not_drop_or_duplicate_data(documents, in_passes, order):
    texts = [*(prose(seed) for seed in range(20)), "", "", "One", "One", "One two"]
    docs = [
        make_document(doc_id, text)
        for doc_id, text in enumerate(
            [texts[0], texts[0], "One two", prose(50), prose(51)]
        )
    ]
    model = train_ngram_model(
        documents(*(make_document(0, text) for text in texts)), order
    )

    actual = [
        row.perplexity
        for row in score_perplexity(documents(*docs), model, 50)
        .orderBy("doc_id")
        .collect()
    ]
    reference = ReferenceKneserNey(texts, order)
    assert actual == pytest.approx(
        [reference.perplexity(text) for _, text, *_ in docs], rel=1e-5
    )


@pytest.mark.parametrize("frequent_grams", [0, 50])
def test_single_byte_counts_do_not_overflow_when_summed_across_passes(
    documents, in_passes, frequent_grams
):
    texts = [f"the word{i} ends" for i in range(450)]
    model = train_ngram_model(documents(*(make_document(0, text) for text in texts)))
    actual = (
        score_perplexity(documents(make_document(0, texts[0])), model, frequent_grams)
        .first()
        .perplexity
    )
    assert actual == pytest.approx(
        ReferenceKneserNey(texts, 3).perplexity(texts[0]), rel=1e-5
    )


def test_model_and_scores_have_bounded_disk_usage_per_word(
    spark, documents, tmp_path, monkeypatch
):
    # Synthetic texts with almost no repeated bigrams, the worst case for model size.
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(5_000)}" for _ in range(1_000)) for _ in range(200)
    ]
    docs = documents(
        *(make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))

    assert score_perplexity(docs, train_ngram_model(docs), 0).filter(
        "perplexity > 1"
    ).count() == len(texts)
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) / 200_000
        < 16
    )
