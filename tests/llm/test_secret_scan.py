"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import strategies as st

from loadwright.llm import char_network, queries
from loadwright.llm.char_network import CharCNN
from loadwright.llm.secret_examples import generate_synthetic_findings
from loadwright.llm.secret_model import starter_model, train_secret_model

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
PIECES = st.sampled_from(
    [*" :=\"'\n😀", "TOKEN", "api_key", "ſecret", "AKIA", "0123456", "abcdef", "XYZ"]
)


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_model_has_high_recall_and_is_calibrated_on_held_out_findings():
    examples, labels = zip(*generate_synthetic_findings(4_000, seed=1))
    probabilities = starter_model().probabilities(examples)
    labels = np.array(labels)
    predictions = probabilities >= starter_model().threshold
    assert predictions[labels].mean() >= 0.97 and predictions[~labels].mean() <= 0.02
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_lowers_threshold_to_meet_min_recall(frame):
    # One in five secrets is indistinguishable from the negative examples.
    rows = [(f"key=x{i}", 4, 8, True) for i in range(1_000, 1_400)]
    rows += [(f"id={i:b}", 3, 14, i % 5 == 0) for i in range(1_400, 1_900)]
    findings = frame(
        "text string, start int, end int, is_secret boolean", *rows, (None, 0, 1, True)
    )
    assert train_secret_model(findings, min_recall=0.99).threshold < 0.5
    with pytest.raises(ValueError, match="of each label"):
        train_secret_model(findings, max_findings=10)


def test_gradients_match_finite_differences():
    examples, labels = zip(*generate_synthetic_findings(6, seed=2))
    labels, rng = np.array(labels), np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.2, array.shape)
        for array in vars(starter_model().network).values()
    ]
    perturbations = [rng.normal(0, 1e-7, array.shape) for array in weights]

    def compute_loss(sign: int) -> float:
        scores = CharCNN(
            *(array + sign * delta for array, delta in zip(weights, perturbations))
        ).scores(examples)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    gradients = CharCNN(*weights).gradients(examples, labels)
    directional_derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, perturbations)
    )
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(
        directional_derivative, rel=1e-3
    )


def test_scores_are_independent_of_batching_and_chunk_size(monkeypatch):
    network = starter_model().network
    examples = [example for example, _ in generate_synthetic_findings(20, seed=3)]
    unbatched_scores = [network.scores([example])[0] for example in examples]
    monkeypatch.setattr(char_network, "CHARS_PER_PIECE", 37)
    assert network.scores(examples) == pytest.approx(unbatched_scores, abs=1e-3)
