"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams of words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.llm.batches import chunk_texts, to_utf8_buffers
from loadwright.llm.texts import sanitize_text

# The model is collected to the driver and broadcast; together these limits cap it at 64 MB.
FEATURE_BITS = 16
MAX_LANGUAGES = 256

# Smoothing weight: the fraction of a text that may be in any language, such as names and quotations.
FOREIGN_SHARE = 0.02

_NUM_FEATURES = 2**FEATURE_BITS
_SPACE_BYTE = ord(" ")
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes weights: ``log_shares`` has one row per entry in ``languages`` (sorted) and one column per feature."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log-likelihoods per text, up to a constant. Texts without letters get all zeros."""
        features, offsets = _extract_trigram_features(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        has_letters = np.diff(offsets) > 0
        if has_letters.any():
            for language_scores, weights in zip(scores.T, self.log_shares):
                language_scores[has_letters] = np.add.reduceat(
                    weights[features], offsets[:-1][has_letters], dtype=float
                )
        # Each byte appears in three overlapping trigrams, so divide to avoid triple-counting it.
        return scores / 3


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train profiles from trigram counts over the full ``text`` of every row with a non-null ``lang``."""
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    if not languages:
        return LanguageProfiles((), np.zeros((0, _NUM_FEATURES), np.float32))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_FEATURES), np.int64)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in chunk_texts(texts):
                    features, _ = _extract_trigram_features(texts[chunk])
                    counts[languages.index(lang.as_py())] += np.bincount(
                        features, minlength=_NUM_FEATURES
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts.ravel()[nonzero_indices]], ["cell", "count"]
        )

    sparse_counts = (
        labelled_docs.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Normalize by the mixture of all languages, so a trigram unseen in training favours no language.
    mixture = frequencies.mean(axis=0) + 1e-9
    return LanguageProfiles(
        tuple(languages),
        np.log((1 - FOREIGN_SHARE) * frequencies / mixture + FOREIGN_SHARE),
    )


def _extract_trigram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and the offsets that delimit the texts."""
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    letters = _LETTER_BYTES[data]
    letter_positions = np.flatnonzero(letters != _SPACE_BYTE)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
        letter_positions - 1
    ]
    # Fibonacci hashing.
    return trigrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS), np.searchsorted(
        letter_positions, offsets
    )
