"""Secret candidate classifier: a character-level CNN with Platt scaling and a decision threshold."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, length, lit, substring, xxhash64

from loadwright.llm.char_network import Example, CharCNN, sigmoid
from loadwright.llm.secret_examples import generate_synthetic_findings

CHARS_BEFORE = 28
CHARS_AFTER = 8

MIN_RECALL = 0.98
MAX_FINDINGS = 50_000
MIN_FINDINGS_PER_LABEL = 20


@dataclass(frozen=True)
class SecretModel:
    """Classifies a candidate as a secret if its calibrated probability is at least ``threshold``."""

    network: CharCNN
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: Iterable[tuple[Example, bool]],
        min_recall: float = MIN_RECALL,
        seed: int = 0,
    ) -> Self:
        """Train on a stratified 75% split, then calibrate the scores and set the threshold on the holdout set.

        The threshold is 0.5, or lower if needed to reach an expected recall of ``min_recall``
        on new secrets from the same distribution as the holdout set.
        """
        labelled = [(_truncate_context(example), label) for example, label in findings]
        positives, negatives = (
            [example for example, label in labelled if label == target]
            for target in (True, False)
        )
        if min(len(positives), len(negatives)) < MIN_FINDINGS_PER_LABEL:
            raise ValueError(
                f"training needs {MIN_FINDINGS_PER_LABEL} findings of each label"
            )

        def get_split(is_holdout: bool) -> tuple[list[Example], np.ndarray]:
            pos, neg = (
                [
                    example
                    for i, example in enumerate(group)
                    if (i % 4 == 0) == is_holdout
                ]
                for group in (positives, negatives)
            )
            return pos + neg, np.repeat([True, False], [len(pos), len(neg)])

        network = CharCNN.fit(*get_split(False), seed=seed)
        holdout, labels = get_split(True)
        scores = network.scores(holdout).astype(np.float64)
        slope, intercept = _fit_platt_scaling(scores, labels)

        # A new secret scores below the k-th lowest of n holdout secrets with probability k / (n + 1).
        sorted_probs = np.sort(sigmoid(slope * scores[labels] + intercept))
        rank = min(
            math.floor((1 - min_recall) * (len(sorted_probs) + 1)), len(sorted_probs)
        )
        return cls(
            network, slope, intercept, min(0.5, sorted_probs[rank - 1]) if rank else 0.0
        )

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        scores = self.network.scores(list(map(_truncate_context, examples)))
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)


def train_secret_model(
    findings_df: DataFrame,
    max_findings: int = MAX_FINDINGS,
    min_recall: float = MIN_RECALL,
    seed: int = 0,
) -> SecretModel:
    """Fit a model to triaged findings with columns ``text``, ``start``, ``end`` and ``is_secret``.

    At most ``max_findings`` distinct findings, sampled by hash, are collected to the driver, each
    trimmed to its span and context window. Findings with a null field or an empty span are dropped.
    """
    start, end = col("start"), col("end")
    before_length = least(start, lit(CHARS_BEFORE))
    examples_df = findings_df.dropna(
        subset=["text", "start", "end", "is_secret"]
    ).select(
        substring("text", start - before_length + 1, before_length).alias("before"),
        substring("text", start + 1, end - start).alias("candidate"),
        substring("text", end + 1, CHARS_AFTER).alias("after"),
        col("is_secret").cast("boolean"),
    )
    distinct_df = examples_df.filter(length("candidate") > 0).distinct()
    sample = distinct_df.orderBy(xxhash64(lit(seed), *examples_df.columns)).take(
        max_findings
    )
    return SecretModel.fit(
        ((Example(*row[:3]), row.is_secret) for row in sample), min_recall, seed
    )


@cache
def starter_model() -> SecretModel:
    """Return the baseline model, trained on ``generate_synthetic_findings`` once per process."""
    return SecretModel.fit(generate_synthetic_findings())


def _truncate_context(example: Example) -> Example:
    return Example(
        example.before[-CHARS_BEFORE:], example.candidate, example.after[:CHARS_AFTER]
    )


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic slope and intercept by Newton's method, using the smoothed labels of Platt (1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    features = np.column_stack([scores, np.ones_like(scores)])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
