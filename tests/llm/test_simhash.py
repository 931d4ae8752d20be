import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from loadwright.llm import queries, simhash
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, split_words
from tests.llm.graphs import lowest_reachable_ids


def plain_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    ids: list, fingerprints: list[int], max_distance: int = 3
) -> list[tuple]:
    bits = np.array(fingerprints, np.uint64)
    components = lowest_reachable_ids(
        np.bitwise_count(bits[:, None] ^ bits) <= max_distance, ids
    )
    return list(zip(ids, bits.view(np.int64).tolist(), components))


def test_query_matches_brute_force(spark, medium_dir):
    ids, texts = zip(
        *read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_groups(ids, list(map(plain_fingerprint, texts)))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(
        queries.simhash_near_duplicates(spark, medium_dir),
        [
            (doc_id, f"{bits % 2**64:016x}", component)
            for doc_id, bits, component in expected
        ],
    )


def test_handles_edge_case_documents_and_empty_input(documents):
    ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    expected = reference_groups(ids, list(map(plain_fingerprint, texts)))
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(*EDGE_CASE_DOCUMENTS)), expected
    )
    assert simhash.find_near_duplicate_groups(documents()).isEmpty()


@pytest.mark.parametrize("max_distance", [3, 7])
def test_preserves_components_with_transitive_chains_and_skewed_shards(
    documents, monkeypatch, max_distance
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    expected = reference_groups(
        list(range(len(fingerprints))), fingerprints, max_distance
    )

    # Each document's text is its fingerprint in decimal, so replace hashing with a cast.
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    docs = documents(
        *(make_document(doc_id, str(bits)) for doc_id, bits, _ in expected)
    )
    assert_same_rows(
        simhash.find_near_duplicate_groups(
            docs, max_distance=max_distance, block_size=3
        ),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(documents):
    docs = documents(
        *EDGE_CASE_DOCUMENTS, *[make_document(20, "twice the very same row")] * 2
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), zip([1, 4, 5, 6, 7, -9, 8, None, 11, 12, 13, 20])
    )
    assert deduplicated.filter(col("key") != "theirs").isEmpty()
