import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from loadwright.llm.packed import (
    HashIndex,
    PackedRun,
    distinct,
    pack,
    shard_by_hash,
    sum_by_key,
    unpack,
)


@given(
    arrays(np.uint64, st.tuples(st.integers(1, 4), st.integers(0, 20))), st.booleans()
)
def test_pack_unpack_round_trip(table, presort):
    table = np.sort(table) if presort else table
    assert np.array_equal(unpack(pack(table)), table)


@given(arrays(np.uint64, st.integers(0, 50)))
def test_distinct_sorts_keys_that_differ_only_in_low_bits(keys):
    keys = np.concatenate([keys, keys ^ 1])
    for actual, expected in zip(
        distinct(keys), np.unique(keys, return_inverse=True), strict=True
    ):
        assert np.array_equal(actual, expected)


@given(
    arrays(
        st.sampled_from(["u1", "u2", "u4", "u8"]),
        st.tuples(st.integers(1, 4), st.integers(0, 20)),
    )
)
def test_packed_run_reads_selected_rows_for_any_integer_width(table):
    rows = np.arange(0, table.shape[1], 3)
    for stored in (table, np.sort(table)):
        run = PackedRun(pack(stored))
        assert [
            run.column(index, rows).tolist() for index in range(len(stored))
        ] == stored[:, rows].tolist()


@given(arrays(np.uint64, st.integers(0, 50)), arrays(np.uint64, st.integers(0, 50)))
def test_hash_index_returns_exact_matches_for_clustered_hashes(hashes, other_hashes):
    indexed_keys = np.unique(
        np.concatenate([hashes, hashes ^ 2, hashes ^ 4, hashes ^ 8])
    )
    probe_keys = np.concatenate([other_hashes, indexed_keys[::-1], indexed_keys ^ 1])
    probe_positions, index_positions = HashIndex(indexed_keys).matches(probe_keys)
    assert probe_positions.tolist() == [
        position for position, key in enumerate(probe_keys) if key in indexed_keys
    ]
    assert np.array_equal(indexed_keys[index_positions], probe_keys[probe_positions])


@given(arrays(np.uint64, st.integers(0, 50)))
def test_sum_by_key_aggregates_all_duplicate_keys(keys):
    keys = np.concatenate([keys, keys ^ 1, keys[::2]])
    amounts = np.arange(len(keys), dtype=np.uint64)
    unique_keys, (passthrough, sums) = sum_by_key(keys, np.stack([keys, amounts]), 1)
    assert unique_keys.tolist() == passthrough.tolist() == sorted(set(keys.tolist()))
    assert sums.tolist() == [amounts[keys == key].sum() for key in unique_keys]


@given(st.integers(1, 40))
def test_assigns_boundary_hashes_to_correct_shard(n_shards):
    boundaries = [
        shard * 2**32 // n_shards + offset << 32
        for shard in range(n_shards)
        for offset in (0, 1)
    ]
    hashes = np.array(
        sorted(
            {
                (boundary + offset) % 2**64
                for boundary in boundaries
                for offset in (-1, 0)
            }
        ),
        np.uint64,
    )
    runs = shard_by_hash(hashes, hashes, n_shards).to_pylist()
    actual = [
        (key, row["shard"]) for row in runs for key in unpack(row["run"])[0].tolist()
    ]
    assert actual == [(key, (key >> 32) * n_shards >> 32) for key in hashes.tolist()]
