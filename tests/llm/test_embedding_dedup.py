import math

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.embedding_dedup import find_near_duplicate_vectors
from loadwright.llm.stable_hashing import LSHTables, l2_normalize
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.graphs import lowest_reachable_ids

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, *_ in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    groups = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and any(vector)
            and np.isfinite(vector).all()
        ):
            groups.setdefault((label, len(vector)), []).append(index)
    for indices in groups.values():
        unit_vectors = np.array(
            [
                np.divide(rows[index][1], math.hypot(*rows[index][1]))
                for index in indices
            ]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= 0.93
    np.fill_diagonal(adjacency, False)
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), lowest_reachable_ids(adjacency, ids)
    )
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in results
    ]


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_brute_force(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "embeddings").collect()
    assert_same_rows(
        queries.embedding_near_duplicates(spark, small_dir), brute_force_dedup(rows)
    )


def test_matches_brute_force_on_tight_loose_and_borderline_clusters(frame):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((40, 32)))
    neighbour = make_vectors_at_cosine(centres[:1], 0.93, rng)
    vectors = [
        centres,
        make_vectors_at_cosine(centres, 0.9301, rng),
        make_vectors_at_cosine(centres, 0.9299, rng),
        make_vectors_at_cosine(centres[[0] * 150], 0.9997, rng),
        make_vectors_at_cosine(neighbour[[0] * 60], 0.9997, rng),
        make_vectors_at_cosine(centres[[1] * 120], 0.965, rng),
        3 * centres[[2] * 50],
    ]
    rows = [
        (vec_id, vector, int(vec_id % 17 == 0))
        for vec_id, vector in enumerate(np.vstack(vectors).tolist())
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            frame(SCHEMA, *rows), recall=1 - 1e-7, block_size=16
        ),
        brute_force_dedup(rows),
    )


def test_handles_edge_case_vectors_and_empty_input(frame, with_clashes):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (1, [0.0, 1.0], 1),
        (None, [2.0, 0.1], 1),
        (None, [-1.0, 0.0], 1),
    ]
    rows += [
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0, 0.0], 1),
        (-5, [1e200, 1e190], 1),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(with_clashes(frame(SCHEMA, *rows))),
        brute_force_dedup(rows),
    )
    assert find_near_duplicate_vectors(frame(SCHEMA)).isEmpty()


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**9])
def test_lsh_tables_keep_high_recall_and_low_collision_rate_at_any_scale(vectors):
    rng = np.random.default_rng(1)
    lsh = LSHTables.sized_for(vectors, 0.93, 0.999, 256)
    unit_vectors = l2_normalize(rng.standard_normal((2_000, 64)))
    buckets = lsh.buckets(unit_vectors)
    assert (
        buckets == lsh.buckets(make_vectors_at_cosine(unit_vectors, 0.93, rng))
    ).any(axis=1).mean() >= 0.995
    assert (buckets[1:] == buckets[:-1]).mean() <= 2 * 256 / vectors + 1e-5
