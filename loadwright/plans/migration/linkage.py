"""Link target rows without a usable id to source rows, using drift learned from the paired rows.

Rows that match one-to-one on id are the training data for how each column changes and which
combinations of columns tend to agree. Each such *agreement pattern* gets a match weight following
Fellegi and Sunter (1969). Candidates are then found with a single equi-join on the pattern's
columns against pre-aggregated missing rows, which avoids pairwise comparisons within blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    getbit,
    lit,
    map_from_arrays,
    rint,
    struct,
    when,
    xxhash64,
)

from loadwright.operators.line_fit import fit_lines
from loadwright.operators.pairing import Pairing
from loadwright.operators.shaping import (
    get_latest_per_key,
    explode_cases,
    union_by_name,
)
from loadwright.operators.skew import salted_lookup_join
from loadwright.plans.migration.columns import (
    KEY,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)
from loadwright.workspace import materialize, materialize_sized

# Numeric values are compared at a precision of 1 / _ROUNDING_SCALE.
_ROUNDING_SCALE = 1_000


@dataclass(frozen=True)
class Drift:
    """The value transformations introduced by the migration.

    ``lines`` holds the slope and intercept of each numeric column that changed. ``words`` maps
    each target text value (``word``) to its most frequent source value (``original``).
    """

    lines: Mapping[str, tuple[float, float]]
    words: DataFrame

    def readings(self, target_df: DataFrame) -> DataFrame:
        """Add a ``reading`` struct of possible source values, with one row per combination.

        A numeric value may or may not have been transformed, so each linear fit doubles the
        number of combinations.
        """
        df, source_values = target_df, {}
        for name in TEXT_COLUMNS:
            column_mappings = self.words.filter(col("column_name") == name)
            mapping = col(f"_{name}")
            lookup_df = column_mappings.select(
                struct("word", "original").alias(f"_{name}")
            )
            df = df.join(lookup_df, mapping["word"] == col(name), "left")
            source_values[name] = when(mapping.isNull(), col(name)).otherwise(
                mapping["original"]
            )
        for name, (slope, intercept) in self.lines.items():
            candidate_values = array(
                col(name).cast("double"), (col(name) - intercept) / slope
            )
            df = df.withColumn(f"_{name}", explode(array_distinct(candidate_values)))
            source_values[name] = col(f"_{name}")
        source_struct = _comparison_struct(
            {name: source_values.get(name, col(name)) for name in VALUE_COLUMNS}
        )
        return df.select(*target_df.columns, source_struct.alias("reading"))


def link_records(pairing: Pairing) -> DataFrame:
    """Return the best link for each distinct target row whose id is null or not in the source.

    The output has ``target_id`` and the row's values, then the most likely missing ``source_id``
    (null if no candidate is more likely than not), the ``agreeing`` columns, the number of tied
    ``candidates``, the ``match_weight`` in bits and the link's ``probability``.
    """
    training_pairs = _get_one_to_one_pairs(pairing)
    drift = learn_drift(training_pairs)
    missing_df = materialize(pairing.missing().filter(pairing.has_key()).distinct())
    orphans_df = materialize(pairing.swapped().missing().distinct())

    # With a uniform prior over N missing rows, a link needs a match weight above log2(N) bits.
    weight_threshold = math.log2(max(missing_df.count(), 1))
    weights = _learn_pattern_weights(
        training_pairs, drift, _estimate_chance_agreement(pairing.source)
    )
    patterns = {
        pattern: weight
        for pattern, weight in weights.items()
        if weight > weight_threshold
    }

    candidates = (
        missing_df.select(
            KEY,
            _comparison_struct({name: col(name) for name in VALUE_COLUMNS}).alias(
                "reading"
            ),
        )
        .transform(_project_by_pattern, patterns)
        .groupBy("pattern", "projection")
        .agg(F.min(KEY).alias("source_id"), count("*").alias("candidates"))
    )
    orphan_projections = materialize(drift.readings(orphans_df)).transform(
        _project_by_pattern, patterns
    )
    matches = salted_lookup_join(
        orphan_projections, candidates, ["pattern", "projection"], "inner"
    ).drop("projection")
    best_matches = get_latest_per_key(
        union_by_name([matches, orphans_df]),
        orphans_df.columns,
        ["match_weight", "pattern"],
    )

    odds = F.pow(lit(2), col("match_weight") - weight_threshold)
    agreeing_columns = F.filter(
        lit(list(VALUE_COLUMNS)), lambda _, i: getbit("pattern", i) == 1
    )
    return best_matches.select(
        col(KEY).alias("target_id"),
        *VALUE_COLUMNS,
        "source_id",
        agreeing_columns.alias("agreeing"),
        coalesce("candidates", lit(0)).alias("candidates"),
        "match_weight",
        (odds / (1 + odds * col("candidates"))).alias("probability"),
    )


def learn_drift(training_pairs: DataFrame) -> Drift:
    """Learn the drift from target rows that have their source values in an ``original`` struct."""
    pairing = Pairing(
        training_pairs.select(KEY, "original.*"), training_pairs.drop("original"), [KEY]
    )
    linear_fits = {
        fit.column_name: (fit.slope, fit.intercept)
        for fit in fit_lines(pairing, NUMERIC_COLUMNS).collect()
        if fit.slope and (fit.slope, fit.intercept) != (1, 0)
    }
    fields_by_column = {
        name: {"word": col(name), "original": col("original")[name]}
        for name in TEXT_COLUMNS
    }
    mapping_counts = (
        training_pairs.select(explode_cases("column_name", fields_by_column))
        .filter("word IS NOT NULL")
        .groupBy("column_name", "word", "original")
        .count()
    )
    text_mappings = get_latest_per_key(
        mapping_counts, ["column_name", "word"], ["count"]
    ).filter("NOT word <=> original")
    return Drift(linear_fits, materialize_sized(text_mappings))


def _get_one_to_one_pairs(pairing: Pairing) -> DataFrame:
    """Return target rows whose id occurs once per table, with the source row in ``original``."""
    values = struct(*VALUE_COLUMNS)
    from_source = col("from_source")
    pairs_by_id = (
        pairing.stacked(VALUE_COLUMNS)
        .filter(pairing.has_key())
        .groupBy(KEY)
        .agg(
            count("*").alias("rows"),
            first(when(from_source, values), ignorenulls=True).alias("original"),
            first(when(~from_source, values), ignorenulls=True).alias("copy"),
        )
    )
    return materialize(
        pairs_by_id.filter("rows = 2").dropna().select(KEY, "copy.*", "original")
    )


def _comparison_struct(values: Mapping[str, Column]) -> Column:
    """Build a struct of all value columns, rounding numbers to tolerate floating-point error."""
    return struct(
        *(
            (
                value if name in TEXT_COLUMNS else rint(value * float(_ROUNDING_SCALE))
            ).alias(name)
            for name, value in values.items()
        )
    )


def _estimate_chance_agreement(source_df: DataFrame) -> list[float]:
    """Estimate each column's u-probability: the chance that two unrelated source rows agree."""
    fields_by_column = {name: {"value": xxhash64(name)} for name in VALUE_COLUMNS}
    u_probabilities = dict(
        source_df.select(explode_cases("column_name", fields_by_column))
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(expr("sum(pow(count, 2)) / pow(sum(count) + 1, 2)"))
        .collect()
    )
    return [u_probabilities.get(name) for name in VALUE_COLUMNS]


def _learn_pattern_weights(
    training_pairs: DataFrame, drift: Drift, u_probabilities: Sequence[float]
) -> dict[int, float]:
    """Return the match weight, in bits, of each agreement pattern seen in the training pairs.

    A pattern is a bitmask in which bit n is set if column n agrees.
    """
    source_struct = _comparison_struct(
        {name: col("original")[name] for name in VALUE_COLUMNS}
    )
    bit_exprs = (
        f"if(reading.{name} <=> original.{name}, {2**i}, 0)"
        for i, name in enumerate(VALUE_COLUMNS)
    )
    pattern_counts = dict(
        drift.readings(training_pairs)
        .withColumn("original", source_struct)
        .groupBy(KEY)
        .agg(expr(f"max({' + '.join(bit_exprs)}) AS pattern"))
        .groupBy("pattern")
        .count()
        .collect()
    )

    def compute_u_probability(pattern: int) -> float:
        agreement_bits = (pattern >> i & 1 for i in range(len(u_probabilities)))
        return math.prod(
            u if agrees else 1 - u for agrees, u in zip(agreement_bits, u_probabilities)
        )

    num_pairs = sum(pattern_counts.values())
    return {
        pattern: math.log2(
            pattern_counts[pattern] / num_pairs / compute_u_probability(pattern)
        )
        for pattern in pattern_counts
    }


def _project_by_pattern(rows: DataFrame, patterns: Mapping[int, float]) -> DataFrame:
    """Replace ``reading`` with one ``projection`` per pattern, nulling the columns outside it."""
    weight_map = map_from_arrays(
        lit(list(patterns)).cast("array<int>"),
        lit(list(patterns.values())).cast("array<double>"),
    )
    field_exprs = (
        f"if(getbit(pattern, {i}) = 1, reading.{name}, NULL) AS {name}"
        for i, name in enumerate(VALUE_COLUMNS)
    )
    return (
        rows.select("*", explode(weight_map).alias("pattern", "match_weight"))
        .withColumn("projection", expr(f"struct({', '.join(field_exprs)})"))
        .drop("reading")
    )
