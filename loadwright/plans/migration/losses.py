"""Find source rows that are missing from the target and analyse what they have in common."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    rint,
    struct,
    transform,
)

from loadwright.functions.scalars import (
    WIDE_INTEGER_TYPE,
    first_matching_label,
    is_finite,
    total,
)
from loadwright.operators.numbering import running_totals
from loadwright.operators.pairing import Pairing
from loadwright.operators.reconcile import compute_key_stats
from loadwright.operators.skew import salted_lookup_join, tiled_join
from loadwright.plans.migration.columns import (
    BIRTH,
    EDUCATION,
    EMPLOYED,
    INCOME,
    INCOME_FACTOR,
    INCOME_TOLERANCE,
    KEY,
)
from loadwright.sinks.tables import Table
from loadwright.workspace import create_local_df, materialize

_RULE_SCHEMA = (
    "round_no int, column_name string, rule_value string, row_count bigint, "
    "missing_count bigint, missing_left bigint"
)


def extract_missing_rows(pairing: Pairing, upload_table: Table) -> DataFrame:
    """Store the missing source rows, in the source schema, for re-upload."""
    upload_table.replace(pairing.missing().select(*pairing.source.columns))
    return upload_table.read()


def find_irregular_keys(pairing: Pairing, columns: Sequence[str]) -> DataFrame:
    """Return every key that does not occur exactly once in each table, with its ``key_status``."""
    status = first_matching_label(
        {
            "null_id": ~pairing.has_key(),
            "source_only": col("target_rows") == 0,
            "target_only": col("source_rows") == 0,
        },
        otherwise="repeated",
    )
    key_stats = compute_key_stats(pairing, columns).drop("equal_pairs")
    return key_stats.filter("pair_count != 1").withColumn("key_status", status)


def find_missing_id_ranges(pairing: Pairing) -> DataFrame:
    """Return the contiguous ranges of missing ids. Only a migrated source id ends a range.

    Uses gaps and islands: missing ids in the same range share a running count of migrated ids.
    """
    (key,) = pairing.keys
    source_ids = compute_key_stats(pairing, []).filter(
        pairing.has_key() & (col("source_rows") > 0)
    )
    with_run_no = running_totals(
        source_ids.select(key, "source_rows", expr("int(target_rows > 0) AS arrived")),
        order=[key],
        amounts={"run_no": col("arrived")},
    )
    return (
        with_run_no.filter("arrived = 0")
        .groupBy("run_no")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            count("*").alias("id_count"),
            F.sum("source_rows").alias("row_count"),
        )
        .drop("run_no")
    )


def learn_loss_rules(
    pairing: Pairing, columns: Sequence[str], max_rules: int = 5
) -> DataFrame:
    """Greedily select (column, value) rules with the most missing rows above the expected count.

    The tables are scanned once and aggregated into counts per combination of column values. Each
    iteration then runs on those counts, excluding the rows covered by earlier rules.
    """
    remaining_df = materialize(
        pairing.marked(columns)
        .groupBy(*columns)
        .agg(count("*").alias("rows"), count_if("is_missing").alias("lost"))
    )
    rows_left, missing_left = remaining_df.agg(total("rows"), total("lost")).first()
    rules = []
    while len(rules) < max_rules and 0 < missing_left < rows_left:
        # Scale the excess by the remaining row count to keep it an integer, so that ties are exact.
        row_count, missing_count = (
            col(name).cast(WIDE_INTEGER_TYPE) for name in ("rows", "lost")
        )
        excess = missing_count * rows_left - row_count * missing_left
        best_rule = (
            remaining_df.unpivot(
                ["rows", "lost"], list(columns), "column_name", "value"
            )
            .groupBy("column_name", "value")
            .agg(F.sum("rows").alias("rows"), F.sum("lost").alias("lost"))
            .filter(excess > 0)
            .orderBy(excess.desc(), "column_name", "value")
            .first()
        )
        if best_rule is None:
            break
        rows_left = rows_left - best_rule.rows
        missing_left = missing_left - best_rule.lost
        rules.append((len(rules) + 1, *best_rule, missing_left))
        remaining_df = remaining_df.filter(
            ~col(best_rule.column_name).eqNullSafe(best_rule.value)
        )
    return create_local_df(pairing.source.sparkSession, rules, _RULE_SCHEMA)


def relink_missing_ids(pairing: Pairing) -> DataFrame:
    """Match missing source rows by value to target rows whose id is null or unknown.

    Education, days employed and the absolute days since birth must be equal, and income must be
    within tolerance, with or without ``INCOME_FACTOR``. Rows that share all four values are matched
    as one profile, and ids are only joined back at the end. A match is safe if it is one-to-one.
    """
    missing_df = _select_match_fields(
        pairing.missing().filter(pairing.has_key()), "source"
    )
    orphans_df = _select_match_fields(pairing.swapped().missing(), "target")

    # Buckets are four times the tolerance wide, so an income's matches span at most two buckets.
    def bucketize(income: Column) -> Column:
        return rint(income / (4 * INCOME_TOLERANCE))

    source_income = col("source_income")
    target_income = col("target_income")
    nearby_buckets = array(
        bucketize(source_income - 1.5 * INCOME_TOLERANCE),
        bucketize(source_income + 1.5 * INCOME_TOLERANCE),
    )
    missing_profiles = (
        missing_df.groupBy("traits", "source_income")
        .agg(count("*").alias("lost_rows"))
        .withColumn(
            "band",
            explode(array_distinct(transform(nearby_buckets, lambda x: x + 0.0))),
        )
    )
    orphan_profiles = (
        orphans_df.groupBy("traits", "target_income")
        .agg(count("*").alias("orphans"))
        .withColumn(
            "reading", explode(array(target_income, target_income / INCOME_FACTOR))
        )
        .withColumn("band", bucketize(col("reading")))
    )
    matches = (
        missing_profiles.join(orphan_profiles, ["traits", "band"])
        .filter(F.abs(col("reading") - source_income) <= INCOME_TOLERANCE)
        .drop("band", "reading")
        .distinct()
        .select(
            "traits",
            "source_income",
            "target_income",
            F.sum("orphans")
            .over(Window.partitionBy("traits", source_income))
            .alias("source_matches"),
            F.sum("lost_rows")
            .over(Window.partitionBy("traits", target_income))
            .alias("target_matches"),
        )
    )
    with_source_ids = materialize(
        salted_lookup_join(missing_df, matches, ["traits", "source_income"], "inner")
    )
    return tiled_join(
        with_source_ids, orphans_df, ["traits", "target_income"]
    ).selectExpr(
        "source_id",
        "target_id",
        "source_matches",
        "target_matches",
        "source_matches = 1 AND target_matches = 1 AS is_safe",
    )


def _select_match_fields(df: DataFrame, side: str) -> DataFrame:
    """Select the id and match fields of each distinct row that has all of those fields."""
    complete_df = df.dropna(subset=[EDUCATION, EMPLOYED, BIRTH]).filter(
        is_finite(col(INCOME))
    )
    match_key = struct(
        EDUCATION, EMPLOYED, F.abs(col(BIRTH).cast(WIDE_INTEGER_TYPE)).alias("age")
    )
    return materialize(
        complete_df.distinct().select(
            col(KEY).alias(f"{side}_id"),
            match_key.alias("traits"),
            col(INCOME).alias(f"{side}_income"),
        )
    )
