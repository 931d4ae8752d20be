"""Repair a migrated table and gate publishing on data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, expr, lit, when

from loadwright.functions.scalars import all_matching_labels, total
from loadwright.operators.pairing import Pairing
from loadwright.operators.reconcile import compute_key_stats
from loadwright.operators.shaping import get_latest_per_key, union_by_name
from loadwright.operators.skew import salted_lookup_join, per_key
from loadwright.plans.migration.columns import (
    BIRTH,
    INCOME,
    KEY,
    PHONE,
    VALUE_COLUMNS,
    is_negated,
    is_scaled,
)
from loadwright.sinks.tables import Table
from loadwright.workspace import create_local_df, materialize, materialize_sized

_QUALITY_GATE_SCHEMA = (
    "rule_name string, violations bigint, published boolean, visible_rows bigint"
)


def repair_target(source: DataFrame, target: Table, review_table: Table) -> DataFrame:
    """Insert missing rows and correct known defects, listing each row's changes in ``fixes``.

    An id is trusted only if all its source rows are identical. Source rows with a null or
    conflicting id are written to ``review_table``. Target rows are never deleted, and rerunning
    the repair leaves the data values unchanged.
    """
    pairing = Pairing(source, target.read().select(KEY, *VALUE_COLUMNS), [KEY])
    source_hot_keys, target_hot_keys = pairing.busy
    tagged_source = pairing.source.withColumn("from_source", lit(True))
    tagged_target = pairing.target.selectExpr(KEY, "false AS from_source")
    id_summary = materialize(
        per_key(
            union_by_name([tagged_source, tagged_target]),
            source_hot_keys | target_hot_keys,
            _summarize_source_versions,
        )
    )
    trusted_rows = id_summary.filter(pairing.has_key() & (col("versions") == 1))
    conflicting_ids = materialize_sized(id_summary.filter("versions > 1").select(KEY))
    conflicting_rows = salted_lookup_join(
        source, conflicting_ids, [KEY], "left_semi", source_hot_keys
    )
    review_table.replace(
        union_by_name([source.filter(~pairing.has_key()), conflicting_rows])
    )

    expected = {column: col(f"right_{column}") for column in (INCOME, BIRTH, PHONE)}
    income, birth, phone = map(col, expected)
    fix_conditions = {
        "income": (income != expected[INCOME]) & is_scaled(expected[INCOME], income),
        "birth": (birth != expected[BIRTH]) & is_negated(expected[BIRTH], birth),
        "phone": phone.isNull() & expected[PHONE].isNotNull(),
    }
    corrected_columns = {
        column: when(needs_fix, expected[column]).otherwise(col(column))
        for column, needs_fix in zip(expected, fix_conditions.values())
    }
    source_lookup = trusted_rows.select(
        KEY, *(col(column).alias(f"right_{column}") for column in expected)
    )
    repaired_rows = (
        salted_lookup_join(
            pairing.target, source_lookup, [KEY], "left", target_hot_keys
        )
        .withColumns(
            {**corrected_columns, "fixes": all_matching_labels(fix_conditions)}
        )
        .select(KEY, *VALUE_COLUMNS, "fixes")
    )
    missing_rows = trusted_rows.filter("NOT arrived").select(
        KEY, *VALUE_COLUMNS, lit(["inserted"]).alias("fixes")
    )
    target.replace(union_by_name([repaired_rows, missing_rows]))
    return target.read()


def _summarize_source_versions(sightings: DataFrame) -> DataFrame:
    """Return one row per id, preferring a source row.

    ``versions`` counts the id's distinct source rows, and ``arrived`` is true if the target has the id.
    """
    return get_latest_per_key(
        sightings.distinct(),
        [KEY],
        ["from_source"],
        versions=count_if("from_source"),
        arrived=~bool_and("from_source"),
    )


def publish_if_valid(
    source: DataFrame,
    candidate: DataFrame,
    published_table: Table,
    results_table: Table,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Publish the candidate only if it matches the source and its keys are unique and non-null.

    The checks run on the staged files, so readers of ``published_table`` get exactly the rows that
    were validated. One row per rule is written to ``results_table`` and returned.
    """
    staged_version = published_table.stage(candidate)
    pairing = Pairing(source, published_table.read(staged_version), keys)
    has_key = pairing.has_key()
    source_rows = col("source_rows")
    target_rows = col("target_rows")
    rules = {
        "null_id": when(~has_key, target_rows),
        "repeated_id": when(has_key & (target_rows > 1), 1),
        "missing_row": when(col("pair_count") == 0, source_rows),
        "extra_row": when(has_key & (source_rows == 0), target_rows),
        "changed_pair": expr("pair_count - equal_pairs"),
    }
    key_stats = compute_key_stats(
        pairing, [name for name in source.columns if name not in keys]
    )
    violation_counts = key_stats.agg(*map(total, rules.values())).first()
    passed = not any(violation_counts)
    if passed:
        published_table.publish(staged_version)
    visible_rows = published_table.read_or_empty(candidate.schema).count()
    result_rows = [
        (rule, count, passed, visible_rows)
        for rule, count in zip(rules, violation_counts)
    ]
    results_table.replace(
        create_local_df(
            source.sparkSession, result_rows, _QUALITY_GATE_SCHEMA
        ).coalesce(1)
    )
    return results_table.read()
