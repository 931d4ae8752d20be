from pathlib import Path

import pytest

from loadwright.operators.membership import summarize_ids, find_definitely_absent_keys


@pytest.mark.parametrize(
    "key, bytes_per_id",
    [("id - 50000", 0.25), ("xxhash64(id)", 2.5), ("if(id < 50000, id, id * 1000)", 2)],
    ids=["serial", "scattered", "mixed"],
)
def test_compact_summary_detects_absent_ids_with_high_recall(
    spark, new_table, key, bytes_per_id
):
    source_df = spark.range(100_000).selectExpr(
        f"{key} AS key", "hash(id) % 10 = 0 AS is_lost"
    )
    summary_table = new_table("summary")
    summary_table.replace(summarize_ids(source_df.filter("NOT is_lost"), "key"))

    missing_keys = {row.key for row in source_df.filter("is_lost").collect()}
    reported = dict(
        find_definitely_absent_keys(
            source_df.union(source_df), "key", summary_table.read()
        ).collect()
    )
    assert reported.keys() <= missing_keys and len(reported) >= 0.99 * len(missing_keys)
    assert set(reported.values()) == {2}
    size_bytes = sum(
        part_file.stat().st_size
        for part_file in Path(summary_table.path).rglob("*.parquet")
    )
    assert size_bytes < bytes_per_id * 100_000


def test_empty_summary_reports_all_non_null_keys_as_absent(frame):
    summary_df = summarize_ids(frame("key bigint", [None]), "key")
    source_df = frame("key bigint", [-(2**63)], [2**63 - 1], [None])
    assert sorted(
        find_definitely_absent_keys(source_df, "key", summary_df).collect()
    ) == [(-(2**63), 1), (2**63 - 1, 1)]
