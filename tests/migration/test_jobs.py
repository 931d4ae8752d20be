import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array

from loadwright.operators.distributions import compute_block_fingerprints
from loadwright.plans.migration import queries, sql
from loadwright.plans.migration.repair import publish_if_valid, repair_target
from loadwright.plans.migration.report import build_report_for_tables
from loadwright.plans.migration.transfer import Export, import_exports
from loadwright.sinks.tables import NamedTable
from loadwright.workspace import scratch_database
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows


def test_builds_report_for_catalog_tables(spark, frame):
    database = scratch_database(spark)
    schema = "id int, amt_income_total int, name_education_type string, days_birth int, flag_work_phone int"
    source_rows = [
        (1, 10, "A", -100, 1),
        (2, 20, "B", -200, 0),
        (3, 0, None, -300, None),
    ]
    source_rows += [(4, 40, "C", -400, 1), (5, 50, "A", -500, 1)]
    target_rows = [
        (1, 1000, "A", 100, 1),
        (2, 2000, "X", 205, None),
        (2, 2000, "B", 200, None),
    ]
    target_rows += [(3, 7, None, 295, 1), (5, 50, "A", -500, 1), (9, 90, "Z", 900, 1)]
    NamedTable(spark, f"{database}.source").replace(frame(schema, *source_rows))
    frame(schema, *target_rows).withColumnRenamed("id", " ID").write.saveAsTable(
        f"{database}.target"
    )

    report_df = build_report_for_tables(
        spark, f"{database}.source", f"spark_catalog.{database}.target"
    )
    assert_same_rows(
        report_df.filter("finding IS NOT NULL AND advice IS NOT NULL").drop(
            "finding", "advice"
        ),
        [
            ("missing", None, None, 1),
            *(("income_factor", None, factor, None) for factor in (100.0, 1.0, None)),
            *(("education", category, None, None) for category in ("B", "C", None)),
            ("birth_sign", None, None, 0),
            ("work_phone", None, None, 4),
        ],
    )


def test_one_malformed_record_blocks_publishing_both_imports(
    spark, tmp_path, new_table
):
    (tmp_path / "good.csv").write_text("ID\n1\n")
    (tmp_path / "bad.csv").write_text("ID\n1\none\n")
    tables = {name: new_table(name) for name in ("good", "bad")}
    exports = [
        Export(f"{tmp_path}/{name}.csv", "id bigint", tables[name].path)
        for name in tables
    ]
    with pytest.raises(PySparkException, match="no bigint for id in one"):
        import_exports(spark, exports)
    assert not any(table.exists() for table in tables.values())


def test_target_repair_is_idempotent(spark, odd_dir, new_table):
    source_df, target_df = queries.applications(spark, odd_dir)
    target_table = new_table("target")
    review_table = new_table("review")
    target_table.replace(target_df)
    first_df, second_df = (
        repair_target(source_df, target_table, review_table) for _ in range(2)
    )
    assert_same_rows(second_df, first_df.withColumn("fixes", array()))
    review_sql = """FROM application_source s
                   QUALIFY id IS NULL OR count(DISTINCT s) OVER (PARTITION BY id) > 1"""
    assert_matches_sql(review_table.read(), odd_dir, review_sql)


def test_publishes_matching_target_and_rejects_single_changed_value(frame, new_table):
    published_table = new_table("published")
    results_table = new_table("results")
    source_df = frame("id bigint, flag bigint", (1, 1), (2, None))
    matching_df = frame("id bigint, flag double", (1, 1.0), (2, None))
    passed_df = publish_if_valid(source_df, matching_df, published_table, results_table)
    assert {row[1:] for row in passed_df.collect()} == {(0, True, 2)}
    failed_df = publish_if_valid(
        source_df, matching_df.fillna(0.0), published_table, results_table
    )
    assert failed_df.filter("violations > 0").collect() == [
        ("changed_pair", 1, False, 2)
    ]
    assert_same_rows(published_table.read(), matching_df)


def test_fingerprints_match_if_and_only_if_blocks_are_equal(spark, data_dir):
    blocks_df = queries.recon_block_fingerprints(spark, data_dir)
    assert_matches_sql(
        blocks_df.select(blocks_df.columns[:4]), data_dir, sql.BLOCK_AGREEMENT
    )
    for block in blocks_df.collect():
        assert len(block.source_fingerprint or "") == (64 if block.source_rows else 0)
        assert (block.source_fingerprint == block.target_fingerprint) == block.is_same


def test_fingerprint_detects_duplicates_nulls_and_column_boundaries_but_ignores_row_order(
    frame,
):
    def compute_fingerprint(*value_pairs: tuple) -> str:
        df = frame(
            "id bigint, a string, b string", *((1, *pair) for pair in value_pairs)
        )
        return compute_block_fingerprints(df, "id", ["a", "b"], 100).first().fingerprint

    ab = ("ab", "")
    a_b = ("a", "b")
    empty = ("", None)
    null = (None, "")
    assert compute_fingerprint(ab, a_b, null) == compute_fingerprint(null, a_b, ab)
    variants = [(ab,), (a_b,), (empty,), (null,), (ab, ab), (a_b, a_b), (ab, ab, ab)]
    assert len({compute_fingerprint(*rows) for rows in variants}) == len(variants)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = queries.approx_distinct_compare(spark, data_dir).collect()
    assert len(estimates) == 10
    for column, *approx_counts in estimates:
        count_exprs = (
            f"count(DISTINCT {column}) FILTER (side <> '{excluded}')"
            for excluded in ("target", "source", "")
        )
        (exact_counts,) = sql_rows(
            data_dir,
            f"SELECT {', '.join(count_exprs)} FROM ({sql.SOURCE_TARGET_UNION})",
        )
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_column_values_within_rank_tolerance(spark, data_dir):
    quantiles = queries.approx_quantile_compare(spark, data_dir).collect()
    assert len(quantiles) == 25
    for column, percentile, *estimates in quantiles:
        for side, estimate in zip(("source", "target"), estimates):
            statement = f"SELECT {column}::DOUBLE FROM application_{side} WHERE {column} NOTNULL ORDER BY 1"
            values = [value for (value,) in sql_rows(data_dir, statement)]
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            rank_errors = [abs(rank - percentile * len(values) / 100) for rank in ranks]
            assert (
                min(rank_errors) <= len(values) / 1_000 + 1
                if values
                else estimate is None
            )


def test_approx_missing_ids_has_no_false_positives_and_high_recall(spark, data_dir):
    statement = (
        f"SELECT id, count(*) FROM ({sql.MISSING_ROWS}) WHERE id NOTNULL GROUP BY id"
    )
    missing = set(sql_rows(data_dir, statement))
    reported = set(map(tuple, queries.approx_missing_ids(spark, data_dir).collect()))
    assert reported <= missing and len(missing - reported) <= max(
        3, 0.02 * len(missing)
    )
