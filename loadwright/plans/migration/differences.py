"""Row-level and cell-level detail for the reconciliation report's findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from loadwright.operators.pairing import Pairing, source_and_target_values
from loadwright.operators.reconcile import (
    filter_mismatches,
    explode_pairs,
    recode_join,
    relation,
)
from loadwright.plans.migration.columns import (
    GENDER,
    INCOME,
    KNOWN_DEFECTS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)


def find_mismatched_rows(pairing: Pairing, column: str) -> DataFrame:
    """Return each pair or missing row whose values are not known to be equal, with a ``cause``."""
    source, target = source_and_target_values(column)
    mismatches = filter_mismatches(
        pairing.pairs([column], keep_missing=True), column
    ).select(
        *pairing.keys,
        source.alias("source_value"),
        target.alias("target_value"),
        relation(column).alias("cause"),
        "pair_count",
    )
    cause_mapping = {"missing_rows": "row_missing", "different_count": "changed"}
    return explode_pairs(mismatches.replace(cause_mapping, subset="cause"))


def find_gender_matches(pairing: Pairing) -> DataFrame:
    """Return pairs whose gender matches after recoding 'male' (any case) to 'M', others to 'F'."""
    return recode_join(pairing, GENDER, {"male": "M"}, "F", carry=[INCOME]).selectExpr(
        *pairing.keys,
        f"source_{GENDER} AS source_gender",
        f"target_{GENDER} AS target_gender",
        f"source_{INCOME} AS source_income",
        f"target_{INCOME} AS target_income",
    )


def unexplained_cells(pairing: Pairing) -> DataFrame:
    """Return one row per pair and column with a mismatch that no known defect explains."""

    def compare_column(column: str) -> dict[str, Column]:
        values = source_and_target_values(column)
        is_mismatch = ~values[0].eqNullSafe(values[1])
        if column in KNOWN_DEFECTS:
            is_mismatch &= ~KNOWN_DEFECTS[column](*values)
        nulls = (lit(None), lit(None))
        text_values, numeric_values = (
            (values, nulls) if column in TEXT_COLUMNS else (nulls, values)
        )
        return {
            "differs": is_mismatch,
            "source_text": text_values[0].cast("string"),
            "target_text": text_values[1].cast("string"),
            "source_number": numeric_values[0].cast("double"),
            "target_number": numeric_values[1].cast("double"),
        }

    comparisons = pairing.pairs_by_column(
        {column: compare_column(column) for column in VALUE_COLUMNS}
    )
    return explode_pairs(comparisons.filter("differs").drop("differs", "is_paired"))
