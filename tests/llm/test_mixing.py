import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadwright.llm import queries
from loadwright.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_from_capped_sources(documents):
    sizes = {"B": 10, "a": 60, "é": 100, "😀": 0, None: 230}
    docs = documents(
        *(
            make_document(1, "w " * size, source=source)
            for source, size in sizes.items()
        )
    )
    weights = assign_cyclic_weights(docs)
    assert_same_rows(weights, zip(sizes, [5.0, 2.0, 1.0, 5.0, 2.0]))
    assert_same_rows(
        plan_mix(docs, weights).select("source", "source_size", "target"),
        zip(sizes, sizes.values(), [20.0, 120.0, 460 / 3, 0.0, 920 / 3]),
    )


def test_query_meets_every_source_target_within_tolerance(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir)
    assert plan.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    expected_size = F.sum(expr("size * expected_copies")).alias("expected")
    sources = (
        plan.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), expected_size)
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    for row in sources:
        assert row.expected == pytest.approx(row.target)
        assert row.taken == pytest.approx(row.target, rel=0.1)


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark, frame):
    # Thousands of identical rows in each of three sizes, plus one document large enough to always be sampled.
    size_expr = "if(id = 0, 1000, 1 + id % 3)"
    docs = spark.range(6_001).selectExpr(
        "1L AS doc_id", f"repeat('w ', {size_expr}) AS text", "'web' AS source"
    )
    plan = plan_mix(
        docs, frame(WEIGHTS_SCHEMA, ("web", 1.0)), budget_share=6_600 / 13_000
    )
    copies_by_size = dict(plan.groupBy("size").sum("copies").collect())
    assert sum(copies_by_size.values()) == 2_401 and copies_by_size.pop(1_000) == 1
    assert copies_by_size == pytest.approx({1: 400, 2: 800, 3: 1_200}, abs=60)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(documents):
    docs = documents(*EDGE_CASE_DOCUMENTS)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).collect()
    assert_same_rows(
        (row[:2] for row in plan),
        ((row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS),
    )

    mixed = mix_documents(docs.repartition(3), assign_cyclic_weights(docs))
    assert mixed.columns == docs.columns
    assert_same_rows(
        ((row.doc_id, len(split_words(row.text))) for row in mixed.collect()),
        (row[:2] for row in plan for _ in range(row.copies)),
    )


def test_handles_missing_source_weight_and_empty_input(documents, frame):
    docs = documents(
        make_document(1, "a b", source="listed"),
        make_document(2, "c", source="unlisted"),
    )
    plan = plan_mix(docs, frame(WEIGHTS_SCHEMA, ("listed", 1.0))).select(
        "doc_id", "target", "taken"
    )
    assert_same_rows(plan, [(1, 4.0, 4), (2, 0.0, 0)])
    assert mix_documents(documents(), assign_cyclic_weights(documents())).isEmpty()
