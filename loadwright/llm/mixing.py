"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count and is replicated in full as many times as fit in that target.
The remainder is sampled without replacement, with inclusion probability proportional to document
size; documents whose probability reaches one are always included. The others are ranked by the ratio
of their random odds to their inclusion odds, and a fixed-size sample (the sum of their probabilities)
is taken. Only the smaller documents are sampled at random, so the word count stays close to the target.

Random numbers are hashes of row content, so results are deterministic across reruns and task retries.
Ranking is a range-partitioned sort of the ratios without the documents, which spreads a large source
over many tasks. It yields one threshold ratio per source, which is joined back to select documents in
place: only sizes are shuffled, and the list of sources is never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadwright.functions.scalars import quoted
from loadwright.llm.texts import row_key, sanitize_text, words
from loadwright.operators.numbering import add_row_numbers
from loadwright.operators.skew import repeat_rows
from loadwright.workspace import materialize_sized

WEIGHT_CYCLE = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_COPIES = 2


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").isNull().alias("is_null"), "source").distinct()
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return add_row_numbers(sources, ["is_null", "source"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` in the mix, given a ``weight`` per ``source``.

    A budget of ``budget_share`` times the total word count is split across sources by weight. Each target
    is capped at ``max_copies`` times its source's size, and the excess is redistributed until all fit.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (size times copies), ``source``, ``copies`` and ``expected_copies``.

    Null is treated as a regular source, and a source without a weight gets no copies. Null or empty texts
    have size zero and appear only in full copies of their source. Texts are never truncated, so a source
    with a few long documents may miss its target by part of a document. Duplicate rows and rows with a null
    or duplicate id are sampled separately. Other columns only affect the random hash, and empty input
    produces empty output.
    """
    units = _build_sampling_units(docs)
    designs = _build_sampling_designs(units, weights, budget_share, max_copies, seed)
    return _with_copy_counts(units, designs, seed).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "origin.source",
        "copies",
        "expected_copies",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` specifies."""
    units = _build_sampling_units(docs)
    designs = _build_sampling_designs(units, weights, budget_share, max_copies, seed)
    rows = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"),
        *_unit_columns(docs),
        expr("0L AS twin"),
    )

    # Exact duplicates are indistinguishable, so deduplicate them and rebuild one row per ``twin`` index.
    duplicate_keys = materialize_sized(
        units.filter("twin = 1").select("key").hint("rebalance")
    )
    if not duplicate_keys.isEmpty():
        deduplicated_rows = materialize_sized(
            rows.select("key", "row")
            .join(duplicate_keys, "key", "semi")
            .dropDuplicates(["key"])
        )
        rows = rows.join(duplicate_keys, "key", "anti").unionByName(
            units.join(deduplicated_rows, "key")
        )
    explode_copies = explode(array_repeat(lit(0), col("copies")))
    return (
        _with_copy_counts(rows, designs, seed)
        .select("row", explode_copies)
        .select("row.*")
    )


def _unit_columns(docs: DataFrame) -> list[Column]:
    """Return the ``key``, ``origin`` and ``size`` columns. ``origin`` wraps the source in a struct for null-safe joins."""
    size = F.size(words(sanitize_text())).cast("long")
    return [
        row_key(docs).alias("key"),
        struct("source").alias("origin"),
        size.alias("size"),
    ]


def _build_sampling_units(docs: DataFrame) -> DataFrame:
    """Build one sampling unit per row. Exact duplicates get distinct ``twin`` indices so they are sampled separately."""
    units = docs.select(*_unit_columns(docs))
    return materialize_sized(
        repeat_rows(units.groupBy(*units.columns).count(), "count", "twin")
    )


def _build_sampling_designs(
    units: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute each source's target, inclusion probabilities and selection threshold (``last_odds_ratio``)."""
    histogram = materialize_sized(
        units.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    probabilities = _compute_inclusion_probabilities(
        histogram, _compute_source_targets(histogram, weights, budget_share, max_copies)
    )
    candidates = _with_odds_ratios(units, probabilities, seed).filter(
        "odds_ratio IS NOT NULL AND sample_size > 0"
    )
    ranked = add_row_numbers(
        candidates.select("origin", "odds_ratio", "sample_size"),
        ["odds_ratio"],
        "rank",
        ["origin"],
    )
    thresholds = ranked.filter("rank = sample_size").selectExpr(
        "origin", "odds_ratio AS last_odds_ratio"
    )
    return materialize_sized(probabilities.join(thresholds, "origin", "left"))


def _with_odds_ratios(units: DataFrame, designs: DataFrame, seed: int) -> DataFrame:
    """Add each unit's inclusion probability (``chance``) and ``odds_ratio`` (null if empty or always included)."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key", "twin"), 12) + 0.5) / 2**52
    inclusion_prob = expr("least(1D, chance_per_word * size)")
    odds_ratio = when(
        expr("size <= cut"),
        try_divide(uniform / (1 - uniform) * (1 - inclusion_prob), inclusion_prob),
    )
    return units.join(designs, "origin").withColumns(
        {"chance": inclusion_prob, "odds_ratio": odds_ratio}
    )


def _with_copy_counts(units: DataFrame, designs: DataFrame, seed: int) -> DataFrame:
    copies = expr(
        "whole_copies + if(size > cut OR odds_ratio <= last_odds_ratio, 1, 0)"
    )
    expected_copies = expr("whole_copies + chance")
    return _with_odds_ratios(units, designs, seed).withColumns(
        {"copies": copies, "expected_copies": expected_copies}
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and a remainder in words (``rest``)."""
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize_sized(
        histogram.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", expr("greatest(double(weight), 0D)"))
    )
    max_words = col("source_size") * max_copies

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped

    return (
        sources.withColumn(
            "target", least(max_words.cast("double"), col("weight") * words_per_weight)
        )
        .withColumn(
            "whole_copies", expr("coalesce(int(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - whole_copies * source_size"))
    )


def _compute_inclusion_probabilities(
    histogram: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute each source's inclusion probabilities and ``sample_size`` so the expected word count equals ``rest``.

    Documents larger than the cutoff ``cut`` are always included. Each candidate cutoff implies a
    ``chance_per_word`` for the other documents, and the correct cutoff maximizes it. The window has one row
    per distinct size, so it is bounded by the length of the longest text, not the number of documents.
    """
    cumulative_window = Window.partitionBy("origin").orderBy("size")
    cutoffs = histogram.filter("size > 0").select(
        "origin",
        col("size").alias("cut"),
        F.sum("words").over(cumulative_window).alias("open_words"),
        F.sum(col("words") * col("size").cast("double"))
        .over(cumulative_window)
        .alias("open_squares"),
    )
    prob_per_word_sql = (
        "(rest - (source_size - open_words)) / open_squares AS chance_per_word"
    )
    best_cutoffs = (
        cutoffs.join(sources, "origin")
        .groupBy("origin")
        .agg(expr(f"max(struct({prob_per_word_sql}, cut, open_words)) AS best"))
        .select("origin", "best.*")
        .withColumn("sample_size", expr("bigint(round(chance_per_word * open_words))"))
    )
    probabilities = sources.join(best_cutoffs, "origin", "left").fillna(
        0, ["chance_per_word", "cut", "sample_size"]
    )
    return materialize_sized(probabilities.drop("weight", "rest", "open_words"))
