"""Migration jobs that run on a dataset directory. Persisted output goes to scratch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators import distributions, membership, reconcile, validation
from loadwright.operators.line_fit import fit_lines
from loadwright.operators.pairing import Pairing
from loadwright.operators.shaping import union_by_name
from loadwright.operators.signs import summarize_sign_patterns
from loadwright.plans.migration import differences, losses, repair, transfer
from loadwright.plans.migration.columns import (
    BIRTH,
    EDUCATION,
    INCOME,
    KEY,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UNCHANGED_COLUMNS,
    VALUE_COLUMNS,
)
from loadwright.plans.migration.linkage import link_records
from loadwright.plans.migration.loss_risk import score_loss_risk
from loadwright.plans.migration.report import build_report
from loadwright.sinks.tables import Folder, Table
from loadwright.sources.tables import read_dataset_table, scan_table
from loadwright.workspace import scratch_database, scratch_folder

IDS_PER_BLOCK = 100
PERCENTILES = (1, 25, 50, 75, 99)


def applications(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source (pre-migration) and target (post-migration) credit application tables."""
    return (
        read_dataset_table(spark, data_dir, "application_source"),
        read_dataset_table(spark, data_dir, "application_target"),
    )


def paired_applications(spark: SparkSession, data_dir: str) -> Pairing:
    return Pairing(*applications(spark, data_dir), [KEY])


def migration_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables to CSV, import them as named tables and return their union tagged by ``side``."""
    export_dir = scratch_folder(spark, "exports")
    database = scratch_database(spark)
    exports = {}
    for side, df in zip(distributions.SIDES, applications(spark, data_dir)):
        exports[side] = transfer.Export(
            f"{export_dir}/{side}.csv", df.schema, f"{database}.{side}"
        )
        transfer.export_table(df, exports[side].path)
    transfer.import_exports(spark, list(exports.values()))
    return union_by_name(
        scan_table(spark, export.table).select(lit(side).alias("side"), "*")
        for side, export in exports.items()
    )


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five reconciliation checks and return each finding with a recommendation."""
    return build_report(paired_applications(spark, data_dir))


def recon_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the source rows missing from the target for re-upload, and return them."""
    upload_folder = Folder.scratch(spark, "missing-rows")
    return losses.extract_missing_rows(
        paired_applications(spark, data_dir), upload_folder
    )


def recon_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, unmatched and duplicate ids, which distort the report's counts."""
    return losses.find_irregular_keys(
        paired_applications(spark, data_dir), VALUE_COLUMNS
    )


def recon_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of missing ids, which indicate failed upload chunks."""
    return losses.find_missing_id_ranges(paired_applications(spark, data_dir))


def recon_loss_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five category values that explain the missing rows."""
    return losses.learn_loss_rules(paired_applications(spark, data_dir), TEXT_COLUMNS)


def recon_relink_lost_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that only appear missing because they were migrated with a null or incorrect id."""
    return losses.relink_missing_ids(paired_applications(spark, data_dir))


def recon_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the education check, each with its cause."""
    return differences.find_mismatched_rows(
        paired_applications(spark, data_dir), EDUCATION
    )


def recon_recode_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose gender also matches after mapping the target's labels to letter codes."""
    return differences.find_gender_matches(paired_applications(spark, data_dir))


def recon_unexplained_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level differences that the known defects do not explain."""
    return differences.unexplained_cells(paired_applications(spark, data_dir))


def recon_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing rows, nulls by side, and equal and different values for each column."""
    return reconcile.column_summary(paired_applications(spark, data_dir), VALUE_COLUMNS)


def recon_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pairs per income scale factor, to distinguish unit errors from isolated edits."""
    return reconcile.compute_scale_factors(paired_applications(spark, data_dir), INCOME)


def recon_sign_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ``days_birth`` differences by sign pattern, with absolute residuals that cannot cancel out."""
    return summarize_sign_patterns(paired_applications(spark, data_dir), BIRTH)


def recon_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed mapping from source categories to target values."""
    return reconcile.compute_category_mapping(
        paired_applications(spark, data_dir), TEXT_COLUMNS
    )


def recon_repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the report's recommendations to a copy of the target and return the result."""
    source, target = applications(spark, data_dir)
    target_copy = Table.scratch(spark, "applications")
    target_copy.replace(target)
    return repair.repair_target(
        source, target_copy, Table.scratch(spark, "untrusted-rows")
    )


def recon_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the source, then replace it with the target if that passes the quality gate."""
    source, target = applications(spark, data_dir)
    published = Folder.scratch(spark, "applications")
    published.replace(source)
    return repair.publish_if_valid(
        source, target, published, Table.scratch(spark, "gate-results")
    )


def recon_block_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare id blocks using fingerprints that are computed and stored separately for each side."""
    fingerprint_dfs = []
    for df in applications(spark, data_dir):
        fingerprint_table = Table.scratch(spark, "fingerprints")
        fingerprint_table.replace(
            distributions.compute_block_fingerprints(
                df, KEY, UNCHANGED_COLUMNS, IDS_PER_BLOCK
            )
        )
        fingerprint_dfs.append(fingerprint_table.read())
    return distributions.compare_fingerprints(*fingerprint_dfs)


def recon_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max and sums for both tables, as an initial check that needs no join key."""
    return distributions.compute_control_totals(
        *applications(spark, data_dir), NUMERIC_COLUMNS
    )


def recon_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between source and target per numeric column."""
    return distributions.compute_ks_distance(
        *applications(spark, data_dir), NUMERIC_COLUMNS
    )


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate distinct counts per column to detect changes in cardinality."""
    return distributions.compare_distinct_counts(*applications(spark, data_dir))


def approx_quantile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate percentiles to detect scaling or sign flips."""
    return distributions.compare_quantiles(
        *applications(spark, data_dir), NUMERIC_COLUMNS, PERCENTILES
    )


def approx_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing ids using a stored summary of the target's ids instead of the full target."""
    source, target = applications(spark, data_dir)
    summary_table = Table.scratch(spark, "id-summary")
    summary_table.replace(membership.summarize_ids(target, KEY))
    missing_ids = membership.find_definitely_absent_keys(
        source, KEY, summary_table.read()
    )
    return missing_ids.withColumnRenamed("row_count", "source_rows")


def learn_column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the source-to-target linear transform that explains most rows of each numeric column."""
    return fit_lines(paired_applications(spark, data_dir), NUMERIC_COLUMNS)


def learn_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source row that has a key with its predicted probability of being missing."""
    model_table = Table.scratch(spark, "loss-models")
    importance_table = Table.scratch(spark, "loss-terms")
    return score_loss_risk(
        paired_applications(spark, data_dir), model_table, importance_table
    )


def learn_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each target row without a usable id to its most likely source row."""
    return link_records(paired_applications(spark, data_dir))


def learn_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer validation rules from the source, check the target, and persist rows violating failed rules."""
    source, target = applications(spark, data_dir)
    rules = validation.learn_rules(source, [KEY])
    report = validation.check_rules(rules, source, target, [KEY])
    failed_rules = {row.rule for row in report.filter("is_broken").collect()}
    violations = validation.violating_rows(
        [rule for rule in rules if rule.text in failed_rules], target
    )
    Table.scratch(spark, "violating-rows").replace(violations)
    return report
