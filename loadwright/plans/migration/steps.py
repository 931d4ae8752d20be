"""The reconciliation report's joins and checks, exposed as standalone queries for inspection."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.scalars import sign_flip_residual, safe_divide
from loadwright.operators import reconcile, shaping
from loadwright.operators.pairing import source_and_target_values
from loadwright.operators.signs import compute_sign_residual
from loadwright.plans.migration.columns import (
    BIRTH,
    EDUCATION,
    GENDER,
    INCOME,
    INCOME_TYPE,
    KEY,
    PHONE,
)
from loadwright.plans.migration.queries import applications, paired_applications

REPORT_COLUMNS = (INCOME, EDUCATION, BIRTH, PHONE)


def align_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the source to the target on id; unmatched rows have null target columns."""
    return reconcile.left_join_pairs(
        paired_applications(spark, data_dir), REPORT_COLUMNS
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that have no matching target row."""
    return paired_applications(spark, data_dir).missing()


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the source to the target on id, returning one row per matching pair."""
    return reconcile.inner_join_pairs(
        paired_applications(spark, data_dir), REPORT_COLUMNS
    )


def mismatch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs and missing rows where ``days_birth`` differs or is null on either side."""
    pairs = paired_applications(spark, data_dir).pairs([BIRTH], keep_missing=True)
    return reconcile.filter_mismatches(pairs, BIRTH)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of education and income type in the target."""
    return shaping.distinct_rows(
        applications(spark, data_dir)[1], [EDUCATION, INCOME_TYPE]
    )


def ratio_and_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded income ratio and the ``days_birth`` residual for each distinct pair."""
    pairs = paired_applications(spark, data_dir).pairs([INCOME, BIRTH])
    source_income, target_income = source_and_target_values(INCOME)
    return pairs.select(
        KEY,
        safe_divide(target_income, source_income).alias("income_ratio"),
        sign_flip_residual(*source_and_target_values(BIRTH)).alias("birth_residual"),
        "pair_count",
    )


def recode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source gender code and target gender label of each pair that matches after recoding."""
    pairing = paired_applications(spark, data_dir)
    return reconcile.recode_join(pairing, GENDER, {"male": "M"}, "F")


def recon_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows missing from the target."""
    return reconcile.missing_count(paired_applications(spark, data_dir))


def recon_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source education values that have at least one missing or mismatched row."""
    return reconcile.find_category_mismatches(
        paired_applications(spark, data_dir), EDUCATION
    )


def recon_sign_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the sign-flip residuals of the pairs whose ``days_birth`` differs, and count those pairs."""
    return compute_sign_residual(paired_applications(spark, data_dir), BIRTH)


def recon_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and missing rows with a null work-phone flag on either side."""
    return reconcile.null_count(paired_applications(spark, data_dir), PHONE)
