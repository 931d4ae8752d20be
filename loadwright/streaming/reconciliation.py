"""Streaming reconciliation of a running migration: compare incoming target rows with the static source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.pairing import Pairing
from loadwright.operators.shaping import union_by_name
from loadwright.operators.skew import HotKeys, salted_lookup_join
from loadwright.plans.migration.columns import BIRTH, EDUCATION, INCOME, KEY, PHONE
from loadwright.sinks.tables import Table
from loadwright.streaming.runtime import (
    AVAILABLE_NOW,
    MergeOnReadTable,
    prefilter_by_batch_keys,
    start,
)
from loadwright.workspace import materialize, materialize_sized

_COMPARED_COLUMNS = (INCOME, EDUCATION, BIRTH, PHONE)
# A source-target pair matches on a measure if its SQL expression returns the same non-null string for both rows.
# Adding 0 normalizes -0 to 0.
_MATCH_EXPRESSIONS = {
    "paired": "''",
    "same_income": f"string({{side}}{INCOME} + 0)",
    "same_education": f"{{side}}{EDUCATION}",
    "same_birth": f"string({{side}}{BIRTH})",
    "phones_known": f"if({{side}}{PHONE} IS NULL, NULL, '')",
}
# Formulas that derive each stored metric from the measure counts. All metrics are additive across batches.
_METRIC_FORMULAS = {
    "source_rows": "source_rows",
    "missing_rows": "source_rows - arrived",
    "pair_count": "paired",
    "income_mismatches": "paired - same_income",
    "education_mismatches": "paired - same_education",
    "birth_mismatches": "paired - same_birth",
    "phone_nulls": "paired - phones_known",
}


class TargetIds(MergeOnReadTable):
    """The ids seen in the target so far. Each id is added only once."""

    schema = f"{KEY} bigint"

    @staticmethod
    def fold(changes: DataFrame) -> DataFrame:
        return changes


def follow_migration(
    source: DataFrame,
    target_rows: DataFrame,
    figures: Table,
    arrived: TargetIds,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain running counts of missing rows and mismatched pairs per source education ``category``.

    Each batch is joined only to the source rows that share its ids.
    """
    source = source.select(KEY, *_COMPARED_COLUMNS, col(EDUCATION).alias("category"))
    (hot_keys,) = HotKeys.find([KEY], source)
    figures.create_if_absent(_compute_metrics(_count_rows(source, "source_rows")))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df)
        known_ids = prefilter_by_batch_keys(
            arrived.changes(), batch_df, KEY
        ).withColumn("is_known", lit(True))
        ids = materialize_sized(
            batch_df.select(KEY).distinct().join(known_ids, KEY, "left")
        )
        # Write the metrics first: they depend on the state of the id table before this batch.
        if figures.tag() != tag:
            matched_df = materialize(
                salted_lookup_join(
                    prefilter_by_batch_keys(source, ids, KEY),
                    ids,
                    [KEY],
                    "inner",
                    hot_keys,
                )
            )
            arrival_counts = _count_rows(
                matched_df.filter("is_known IS NULL"), "arrived"
            )
            delta_df = _compute_metrics(
                union_by_name(
                    [_count_pairs(Pairing(matched_df, batch_df, [KEY])), arrival_counts]
                )
            )
            sums = (F.sum(name).alias(name) for name in _METRIC_FORMULAS)
            figures.replace(
                union_by_name([figures.read(), delta_df])
                .groupBy("category")
                .agg(*sums),
                tag,
            )
        arrived.add(ids.filter("is_known IS NULL"), tag)

    keyed_df = target_rows.filter(col(KEY).isNotNull()).select(KEY, *_COMPARED_COLUMNS)
    return start(keyed_df, process_batch, checkpoint, poll)


def _compute_metrics(counts: DataFrame) -> DataFrame:
    measures = ("source_rows", "arrived", *_MATCH_EXPRESSIONS)
    return (
        counts.groupBy("category")
        .agg(
            *(
                expr(f"sum(if(measure = '{name}', amount, 0)) AS {name}")
                for name in measures
            )
        )
        .selectExpr(
            "category",
            *(f"{formula} AS {name}" for name, formula in _METRIC_FORMULAS.items()),
        )
    )


def _count_rows(source_df: DataFrame, measure: str) -> DataFrame:
    counts = source_df.groupBy("category").agg(count("*").alias("amount"))
    return counts.withColumn("measure", lit(measure))


def _count_pairs(pairing: Pairing) -> DataFrame:
    """Count matching pairs per measure. For skewed ids, multiply the per-value counts of the two sides."""
    regular, skewed = pairing.split()
    stack_args = ", ".join(
        f"'{measure}', {template.format(side='source_')} = {template.format(side='target_')}"
        for measure, template in _MATCH_EXPRESSIONS.items()
    )
    count_dfs = [
        regular.pairs(_COMPARED_COLUMNS)
        .selectExpr(
            f"source_{EDUCATION} AS category",
            f"stack({len(_MATCH_EXPRESSIONS)}, {stack_args}) AS (measure, agrees)",
            "pair_count AS amount",
        )
        .filter("agrees")
    ]
    if skewed:
        count_dfs.append(
            _count_match_values(skewed.source, "in_source", "category")
            .join(
                _count_match_values(skewed.target, "in_target"),
                [KEY, "measure", "value"],
            )
            .selectExpr("category", "measure", "in_source * in_target AS amount")
        )
    return union_by_name(count_dfs)


def _count_match_values(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{measure}', {template.format(side='')}"
        for measure, template in _MATCH_EXPRESSIONS.items()
    )
    unpivoted_df = df.selectExpr(
        KEY,
        *group_cols,
        f"stack({len(_MATCH_EXPRESSIONS)}, {stack_args}) AS (measure, value)",
    )
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy(*unpivoted_df.columns)
        .agg(count("*").alias(count_col))
    )
