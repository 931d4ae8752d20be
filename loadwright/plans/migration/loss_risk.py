"""Estimate each source row's risk of loss, using an additive log-odds model scored out of fold.

The model is a table of effects, one per fold, term and level. It is fitted in stages, each a single
aggregation over the residuals of the earlier ones: the overall rate, each column's main effect, a
calibration for effects that the columns double-count or miss, and the segments formed by the
interaction of education, income type and occupation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log2,
    pmod,
    rint,
    signum,
    struct,
    to_json,
)

from loadwright.operators.pairing import Pairing
from loadwright.operators.shaping import union_by_name
from loadwright.plans.migration.columns import (
    EDUCATION,
    INCOME_TYPE,
    KEY,
    NUMERIC_COLUMNS,
    OCCUPATION,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)
from loadwright.sinks.tables import Table
from loadwright.workspace import materialize, materialize_partitions, materialize_sized

NUM_FOLDS = 5
OVERALL = "overall"
CALIBRATION = "calibration"
SEGMENT = "segment"
# Squared z-score thresholds below which a level's effect is treated as noise.
COLUMN_NOISE, SEGMENT_NOISE = 4.0, 2.0
# Smoothing pseudo-count added to each level, at the rate predicted by the earlier stages.
PRIOR_ROWS = 5
_LOGIT_LIMIT = 25


def score_loss_risk(
    pairing: Pairing, model_table: Table, importance_table: Table
) -> DataFrame:
    """Fit and store the models, and return each keyed source row with ``is_missing`` and ``risk``.

    A row's fold is its id modulo ``NUM_FOLDS``. Its model is trained only on the other folds.
    """
    labelled_df = materialize(pairing.marked(VALUE_COLUMNS).filter(pairing.has_key()))
    model_table.replace(fit_models(labelled_df))
    importance_table.replace(compute_feature_importance(model_table.read()))
    return predict_risk(labelled_df, model_table.read())


def fit_models(labelled_df: DataFrame) -> DataFrame:
    """Fit the model that scores each ``fold``, with an ``effect`` per ``term`` and ``level``."""
    levels = _feature_levels()
    profiles = materialize(
        labelled_df.groupBy(
            _fold_id().alias("own_fold"), *(levels[term].alias(term) for term in levels)
        ).agg(count("*").alias("rows"), count_if("is_missing").alias("lost"))
    )
    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("own_fold"))
    training_df = profiles.withColumn("fold", explode(other_folds)).withColumn(
        "logit", lit(0.0)
    )
    stage_effects = []

    def fit_and_apply(
        df: DataFrame, terms: Sequence[str], noise_threshold: float = 0.0
    ) -> DataFrame:
        stage_effects.append(materialize_sized(_fit_stage(df, terms, noise_threshold)))
        return _add_effects(df, stage_effects[-1], {term: col(term) for term in terms})

    with_main_effects = fit_and_apply(
        fit_and_apply(training_df, [OVERALL]), VALUE_COLUMNS, COLUMN_NOISE
    )
    segments = with_main_effects.groupBy("fold", "logit", CALIBRATION, SEGMENT).agg(
        F.sum("rows").alias("rows"), F.sum("lost").alias("lost")
    )
    fit_and_apply(
        fit_and_apply(materialize(segments), [CALIBRATION]), [SEGMENT], SEGMENT_NOISE
    )
    return union_by_name(stage_effects)


def predict_risk(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``risk`` to source rows. Levels not seen in training have no effect."""
    initial_df = df.withColumns({"fold": _fold_id(), "logit": lit(0.0)})
    return _add_effects(initial_df, models, _feature_levels()).select(
        *df.columns, _risk_from_logit().alias("risk")
    )


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Return each term's mean absolute effect on the log-odds, weighted by row count."""
    return (
        models.filter(~col("term").isin(OVERALL, CALIBRATION))
        .groupBy("term")
        .agg(expr("sum(rows * abs(effect)) / sum(rows) AS importance"))
    )


def _fold_id() -> Column:
    return pmod(col(KEY), lit(NUM_FOLDS)).cast("int")


def _feature_levels() -> dict[str, Column]:
    """Encode each term's level as a JSON string, so that null is treated as a regular value."""

    def bucketize(value: Column) -> Column:
        # Fixed log-scale buckets, two per doubling, so nothing leaks from a row's own fold.
        return signum(value) * rint(2 * log2(1 + F.abs(value))) + 0.0

    columns_by_term = {term: [lit(term)] for term in (OVERALL, CALIBRATION)}
    columns_by_term[SEGMENT] = [EDUCATION, INCOME_TYPE, OCCUPATION]
    columns_by_term |= {name: [name] for name in TEXT_COLUMNS}
    columns_by_term |= {
        name: [bucketize(col(name).cast("double"))] for name in NUMERIC_COLUMNS
    }
    return {term: to_json(array(*columns)) for term, columns in columns_by_term.items()}


def _risk_from_logit() -> Column:
    return expr(
        f"1 / (1 + exp(-greatest(least(logit, {_LOGIT_LIMIT}), -{_LOGIT_LIMIT})))"
    )


def _fit_stage(
    training_df: DataFrame, terms: Sequence[str], noise_threshold: float
) -> DataFrame:
    return (
        training_df.withColumn("expected", _risk_from_logit() * col("rows"))
        .unpivot(["fold", "rows", "lost", "expected"], list(terms), "term", "level")
        .groupBy("fold", "term", "level")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("lost").alias("lost"),
            expr("sum(expected) / sum(rows) AS before"),
        )
        .selectExpr(
            "*",
            f"(lost + {PRIOR_ROWS} * before) / (rows - lost + {PRIOR_ROWS} * (1 - before)) AS odds",
            "pow(lost - rows * before, 2) / (rows * before * (1 - before)) AS z_squared",
        )
        .selectExpr(
            "fold",
            "term",
            "level",
            "rows",
            f"if(z_squared > {noise_threshold}, 1 - {noise_threshold} / z_squared, 0)"
            " * ln(odds * (1 - before) / before) AS effect",
        )
    )


def _add_effects(
    df: DataFrame, effects: DataFrame, levels: Mapping[str, Column]
) -> DataFrame:
    """Add each term's effect to ``logit``.

    Each term gets its own size estimate, so low-cardinality terms are broadcast and never used
    as shuffle keys.
    """
    scored = df
    effects_by_term = materialize_partitions(effects, "term", levels)
    for term, level in levels.items():
        term_effects = effects_by_term[term].select(
            struct("fold", "level", "effect").alias(f"_{term}")
        )
        effect_struct = col(f"_{term}")
        join_condition = (effect_struct["fold"] == col("fold")) & (
            effect_struct["level"] == level
        )
        scored = scored.join(term_effects, join_condition, "left")
    logit_expr = " + ".join(
        ["logit", *(f"coalesce(_{term}.effect, 0)" for term in levels)]
    )
    return scored.withColumn("logit", expr(logit_expr)).select(*df.columns)
