"""Learn rules from a trusted table and measure how another table keeps them."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count_if,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StringType

from loadwright.functions.scalars import all_matching_labels, is_finite, total
from loadwright.operators.constraints import find_duplicate_keys
from loadwright.operators.quantiles import compute_quantiles
from loadwright.operators.shaping import explode_cases, union_by_name
from loadwright.workspace import create_local_df, materialize_sized

# A column is a category if its values are seen this often on average, however many they are.
MIN_ROWS_PER_CATEGORY = 10
# A rule's text names the values of a set up to this size, and else their number.
MAX_LISTED_VALUES = 12
# A dependency needs this many rows without an exception.
MIN_SUPPORT = 40
TYPICAL_RANGE_PERCENTILES = (1, 99)
# A rule is broken if its violations exceed the trusted rate by this many standard errors.
ALERT_THRESHOLD = 4

_REPORT_SCHEMA = (
    "rule_kind string, column_name string, rule string, source_violations bigint, "
    "target_violations bigint, source_rate double, target_rate double, is_broken boolean"
)


@dataclass(frozen=True)
class Rule:
    """A statement about single rows, and the test that is true for a row that violates it.

    The test may use ``learned``, a table that is first joined to the rows by its first column.
    ``chance_rate`` is the share of sound new rows that are expected to violate the rule.
    """

    kind: str
    column: str
    text: str
    violated: Column
    learned: DataFrame | None = None
    chance_rate: float = 0.0


def learn_rules(trusted: DataFrame, keys: Sequence[str]) -> list[Rule]:
    """Rules on nulls, ranges, padding, value sets and dependencies."""
    columns = [name for name in trusted.columns if name not in keys]
    numeric = [
        name
        for name in columns
        if isinstance(trusted.schema[name].dataType, NumericType)
    ]
    text = [
        name
        for name in columns
        if isinstance(trusted.schema[name].dataType, StringType)
    ]
    counts = (
        struct(F.count(name).alias("known"), _distinct(name)).alias(name)
        for name in columns
    )
    facts = trusted.agg(*counts).first()

    rules = [
        Rule("not_null", name, f"{name} is not null", col(name).isNull())
        for name in trusted.columns
    ]
    if numeric:
        rules += _learn_range_rules(trusted, numeric)
    rules += [
        Rule("unpadded", name, f"{name} has no outer spaces", trim(name) != col(name))
        for name in text
    ]
    varying = [name for name in columns if facts[name].distinct > 1]
    for name in columns:
        if 0 < facts[name].distinct <= facts[name].known / MIN_ROWS_PER_CATEGORY:
            rules += _learn_category_rules(
                trusted, name, [other for other in varying if other != name]
            )
    return rules


def check_rules(
    rules: Sequence[Rule], trusted: DataFrame, candidate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each rule's violations, and repeated keys, on both sides, and say what is broken.

    A rule that the trusted table itself sometimes violates is broken only by a clearly higher rate.
    """

    def measure(rows: DataFrame, side: int) -> DataFrame:
        repeats = (
            find_duplicate_keys(rows, keys).agg(total(col("row_count") - 1)).scalar()
        )
        violations = (count_if(rule.violated) for rule in rules)
        counts = _join_learned_tables(rules, rows).agg(F.count("*"), *violations)
        return counts.select(
            lit(side).alias("side"), array("*", repeats).alias("counts")
        )

    measured = dict(
        union_by_name([measure(trusted, 0), measure(candidate, 1)]).collect()
    )
    (source_rows, *source_counts), (target_rows, *target_counts) = (
        measured[0],
        measured[1],
    )
    key = ", ".join(keys)
    labels = [(rule.kind, rule.column, rule.text) for rule in rules]
    labels.append(("unique", key, f"{key} does not repeat"))

    report = []
    chances = [*(rule.chance_rate for rule in rules), 0.0]
    for label, chance, in_source, in_target in zip(
        labels, chances, source_counts, target_counts
    ):
        usual = max(chance, in_source / max(source_rows, 1))
        found = in_target / max(target_rows, 1)
        variance = (
            usual * (1 - usual) * (1 / max(source_rows, 1) + 1 / max(target_rows, 1))
        )
        is_broken = found > usual + ALERT_THRESHOLD * math.sqrt(variance)
        report.append((*label, in_source, in_target, usual, found, is_broken))
    return create_local_df(trusted.sparkSession, report, _REPORT_SCHEMA)


def violating_rows(rules: Sequence[Rule], rows: DataFrame) -> DataFrame:
    """The rows that violate any of the rules, with the texts of those in ``violated_rules``."""
    violated = all_matching_labels({rule.text: rule.violated for rule in rules}).cast(
        "array<string>"
    )
    tested = _join_learned_tables(rules, rows).select(
        *rows.columns, violated.alias("violated_rules")
    )
    return tested.filter("size(violated_rules) > 0")


def _join_learned_tables(rules: Sequence[Rule], rows: DataFrame) -> DataFrame:
    """The learned tables are stored, so the planner broadcasts each only while it is small."""
    tables = {
        rule.learned.columns[0]: rule.learned
        for rule in rules
        if rule.learned is not None
    }
    for category, learned in tables.items():
        rows = rows.join(learned, category, "left")
    return rows


def _distinct(name: str) -> Column:
    return approx_count_distinct(name).alias("distinct")


def _learn_range_rules(trusted: DataFrame, numeric: Sequence[str]) -> Iterator[Rule]:
    cases = {name: {"value": col(name).cast("double")} for name in numeric}
    finite = trusted.select(explode_cases("name", cases)).filter(
        is_finite(col("value"))
    )
    quantiles = sorted(
        compute_quantiles(
            finite, ["name"], [0, *TYPICAL_RANGE_PERCENTILES, 100]
        ).collect()
    )
    for name, found in groupby(quantiles, lambda row: row.name):
        lowest, low, high, highest = (row.value for row in found)
        # New rows may go a little beyond the extremes seen so far, but not across zero.
        margin = (highest - lowest) // 10
        floor = lowest - margin if lowest < 0 else max(lowest - margin, 0)
        ceiling = highest + margin if highest > 0 else min(highest + margin, 0)
        for kind, verb, bounds in (
            ("range", "lies", (floor, ceiling)),
            ("usual_range", "usually lies", (low, high)),
        ):
            text = f"{name} {verb} between {bounds[0]:.15g} and {bounds[1]:.15g}"
            yield Rule(kind, name, text, ~col(name).between(*map(float, bounds)))


def _learn_category_rules(
    trusted: DataFrame, category: str, others: Sequence[str]
) -> Iterator[Rule]:
    """The category's value set, and each column that some of its values determine."""

    def sole_value(name: str) -> Column:
        is_constant = (F.count(name) >= MIN_SUPPORT) & (F.min(name) == F.max(name))
        is_absent = (F.count("*") >= MIN_SUPPORT) & (F.count(name) == 0)
        return when(is_constant | is_absent, struct(F.min(name).alias("value"))).alias(
            name
        )

    seen = f"rows with {category}"
    given = f"given {category}"
    learned = materialize_sized(
        trusted.filter(col(category).isNotNull())
        .groupBy(category)
        .agg(
            F.count("*").alias(seen),
            struct(lit(True), *map(sole_value, others)).alias(given),
        )
    )
    # Values seen only once tell how often a new row brings an unseen one (Good, 1953).
    value_count, unseen_rate, *determined = learned.agg(
        F.count("*"),
        count_if(col(seen) == 1) / F.sum(seen),
        *(F.count(col(given)[name]) for name in others),
    ).first()
    values = f"{value_count} known values"
    if value_count <= MAX_LISTED_VALUES:
        values = sorted(value for (value,) in learned.select(category).collect())
    is_unknown = col(category).isNotNull() & col(seen).isNull()
    yield Rule(
        "value_set",
        category,
        f"{category} is one of {values}",
        is_unknown,
        learned,
        unseen_rate,
    )

    for name, count in zip(others, determined):
        if count:
            sole = col(given)[name]
            differs = (
                sole.isNotNull()
                & col(name).isNotNull()
                & ~col(name).eqNullSafe(sole["value"])
            )
            text = f"{name} is fixed for {count} of the values of {category}"
            yield Rule("dependency", name, text, differs, learned)
