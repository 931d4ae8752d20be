"""Reconciliation report: five checks on a migrated table, with a recommendation per finding."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from loadwright.functions.scalars import (
    WIDE_INTEGER_TYPE,
    to_indicator,
    sign_flip_residual,
    label,
    differs_or_null,
    format_plain_number,
)
from loadwright.operators.pairing import Pairing, source_and_target_values
from loadwright.operators.reconcile import (
    find_category_mismatches,
    factor,
    missing_count,
    null_count,
)
from loadwright.operators.shaping import normalize_headers, explode_cases, union_by_name
from loadwright.operators.signs import compute_sign_residual
from loadwright.plans.migration.columns import BIRTH, EDUCATION, INCOME, KEY, PHONE
from loadwright.sources.tables import scan_table
from loadwright.workspace import create_local_df

RECOMMENDATIONS = {
    "missing": "Upload the missing rows again.",
    "income_factor": "Find the step that scaled the values, and divide by its factor.",
    "education": "Upload the missing rows first, then correct the values that still differ.",
    "birth_sign": "Turn the sign back; a residual other than 0 points to further changes.",
    "work_phone": "Check the conversion from integer to float, and refill the flags.",
}


@dataclass(frozen=True)
class CheckedColumns:
    """The column that each check validates."""

    scaled: str = INCOME
    category: str = EDUCATION
    signed: str = BIRTH
    nullable: str = PHONE


def build_report_for_tables(
    spark: SparkSession, source_table: str, target_table: str
) -> DataFrame:
    """Build the report for two tables given by qualified name or path. Neither is modified.

    Column names are normalized, since imports by other tools often add padding or change case.
    """
    source, target = (
        normalize_headers(scan_table(spark, name))
        for name in (source_table, target_table)
    )
    return build_report(Pairing(source, target, [KEY]))


def build_report(
    pairing: Pairing, columns: CheckedColumns = CheckedColumns()
) -> DataFrame:
    """Return one row per finding, labeled by ``check_name``.

    - missing: ``figure`` counts the source rows missing from the target.
    - income_factor: each distinct scale ``factor`` between paired values.
    - education: each source ``category`` with a missing row, a mismatch or a null on either side.
    - birth_sign: ``figure`` sums source and target where they differ; 0 suggests a sign flip.
    - work_phone: ``figure`` counts the pairs and missing rows with a null on either side.

    All five checks share one join. Skewed keys go through the standalone checks instead, which
    work on aggregated counts.
    """
    unskewed, skewed = pairing.split()
    default_findings = create_local_df(
        pairing.source.sparkSession,
        [("missing", 0), ("birth_sign", None), ("work_phone", None)],
        "check_name string, figure bigint",
    )
    finding_dfs = [_findings_from_pairs(unskewed, columns), default_findings]
    if skewed:
        finding_dfs.append(_findings_from_separate_checks(skewed, columns))
    return (
        union_by_name(finding_dfs)
        .groupBy("check_name", "category", "factor")
        .agg(F.sum("figure").cast("bigint").alias("figure"))
        .withColumn("finding", _value_for_check(_finding_messages(columns)))
        .withColumn("advice", _value_for_check(RECOMMENDATIONS))
    )


def _findings_from_pairs(pairing: Pairing, columns: CheckedColumns) -> DataFrame:
    def build_finding(
        condition: Column, category=None, scale=None, per_pair=None
    ) -> dict[str, Column]:
        return {
            "applies": condition,
            "category": lit(category).cast("string"),
            "factor": lit(scale).cast("double"),
            "figure": lit(per_pair).cast(WIDE_INTEGER_TYPE) * col("pair_count"),
        }

    is_paired = col("is_paired")
    categories = source_and_target_values(columns.category)
    flags = source_and_target_values(columns.nullable)
    signed_values = [
        value.cast(WIDE_INTEGER_TYPE)
        for value in source_and_target_values(columns.signed)
    ]
    checks = {
        "missing": build_finding(~is_paired, per_pair=1),
        "income_factor": build_finding(is_paired, scale=factor(columns.scaled)),
        "education": build_finding(
            differs_or_null(*categories), category=categories[0]
        ),
        "birth_sign": build_finding(
            signed_values[0] != signed_values[1],
            per_pair=sign_flip_residual(*signed_values),
        ),
        "work_phone": build_finding(
            lit(True), per_pair=to_indicator(flags[0].isNull() | flags[1].isNull())
        ),
    }
    pairs = pairing.pairs(
        list(dict.fromkeys(vars(columns).values())), keep_missing=True
    )
    return (
        pairs.select(explode_cases("check_name", checks))
        .filter("applies")
        .drop("applies")
    )


def _findings_from_separate_checks(
    pairing: Pairing, columns: CheckedColumns
) -> DataFrame:
    results = {
        "missing": missing_count(pairing).selectExpr("missing_rows AS figure"),
        "income_factor": pairing.pairs([columns.scaled]).select(
            factor(columns.scaled).alias("factor")
        ),
        "education": find_category_mismatches(pairing, columns.category),
        "birth_sign": compute_sign_residual(pairing, columns.signed).selectExpr(
            "residual_sum AS figure"
        ),
        "work_phone": null_count(pairing, columns.nullable).selectExpr(
            "null_count AS figure"
        ),
    }
    return union_by_name(
        df.withColumn("check_name", lit(name)) for name, df in results.items()
    )


def _finding_messages(columns: CheckedColumns) -> dict[str, Column]:
    figure = col("figure")
    return {
        "missing": label(figure, " source rows are not in the target"),
        "income_factor": coalesce(
            label(
                f"{columns.scaled} is multiplied by ",
                format_plain_number(col("factor")),
            ),
            lit(
                f"{columns.scaled} has pairs without a factor, for a null or a zero source"
            ),
        ),
        "education": label(
            f"{columns.category} ",
            coalesce(label('"', col("category"), '"'), lit("null")),
            " is missing or not confirmed in the target",
        ),
        "birth_sign": coalesce(
            label(
                f"{columns.signed} leaves a residual of ",
                figure,
                " with its sign turned back",
            ),
            lit(f"{columns.signed} differs nowhere"),
        ),
        "work_phone": coalesce(
            label(
                f"{columns.nullable} is null on one side or both in ", figure, " cases"
            ),
            lit(f"{columns.nullable} has no rows to check"),
        ),
    }


def _value_for_check(values: dict[str, Column] | dict[str, str]) -> Column:
    return coalesce(*(when(col("check_name") == name, values[name]) for name in values))
