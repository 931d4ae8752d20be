"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import explode, lit, sequence

from loadwright.cli import discover_queries
from loadwright.operators.pairing import Pairing
from loadwright.operators.reconcile import column_summary
from loadwright.plans.migration.columns import BIRTH
from loadwright.plans.migration.differences import unexplained_cells
from loadwright.plans.migration.queries import applications
from loadwright.plans.migration.report import build_report


@pytest.fixture
def plan_of(spark, small_dir, as_if_huge, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_scans_and_shuffles_each_table_once_and_prunes_columns(plan_of):
    plan = plan_of("reconciliation_report")
    assert [
        extract_operators(plan).count(name)
        for name in ("Scan", "Exchange", "SortMergeJoin")
    ] == [2, 3, 1]
    assert "occupation_type" not in plan


@pytest.mark.parametrize(
    "check", [build_report, unexplained_cells, partial(column_summary, columns=[BIRTH])]
)
def test_skewed_key_adds_no_input_scans(
    spark, small_dir, tmp_path, as_if_huge, capsys, check
):
    input_dfs = []
    for name, df in zip(("left_input", "right_input"), applications(spark, small_dir)):
        skewed_df = df.select("*", explode(sequence(lit(1), lit(5)))).withColumn(
            "id", lit(7)
        )
        df.union(skewed_df.drop("col")).write.parquet(str(tmp_path / name))
        input_dfs.append(spark.read.parquet(str(tmp_path / name)))
    pairing = Pairing(*input_dfs)
    assert pairing.split()[1] is not None
    check(pairing).explain("formatted")
    plan = capsys.readouterr().out
    assert [plan.count(name) for name in ("left_input", "right_input")] == [1, 1]


@pytest.mark.parametrize("null_ids", [0, 5_000])
def test_target_keys_are_not_broadcast_despite_small_size_estimate(
    spark, capsys, null_ids
):
    source_df = spark.range(-null_ids, 100).selectExpr("if(id < 0, NULL, id) AS id")
    pairing = Pairing(source_df, spark.range(90))
    assert bool(pairing.busy[0]) == bool(null_ids)
    for missing_df in (pairing.missing(), pairing.marked([]).where("is_missing")):
        assert len(missing_df.collect()) == null_ids + 10
        missing_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_flatten_parses_json_once_without_shuffle(plan_of):
    plan = plan_of("flatten_nested")
    assert "Exchange" not in extract_operators(plan)
    assert "EqualTo(status,200)" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_key_census_uses_one_shuffle_and_no_join(plan_of):
    operators = extract_operators(plan_of("recon_key_census"))
    assert operators.count("Exchange") == 1 and not any(
        "Join" in name for name in operators
    )


@pytest.mark.parametrize(
    "name",
    [
        "city_spelling_match",
        "indicators_by_segment",
        "learn_state_for_ambiguous_city",
        "payments_by_user_state",
        "recon_relink_lost_ids",
        "recon_unexplained_cells",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast_or_python_udfs(plan_of, name):
    operators = " ".join(extract_operators(plan_of(name)))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", operators
    )
