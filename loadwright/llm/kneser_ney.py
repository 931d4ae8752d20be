"""Interpolated modified Kneser-Ney word n-gram models (Chen and Goodman, 1998), one per language.

Training is a series of grouped aggregations, and the model is stored as a table. For an n-gram ``h w``,

    P(w | h) = (count - discount) / total(h) + backoff(h) * P(w | h without its first word)

where lower orders use continuation counts (the number of distinct words preceding an n-gram), and the
lowest order backs off to a uniform distribution over the vocabulary plus one unknown word.

The table stores n-gram counts rather than probabilities. Counts are small integers that pack compactly,
and they are additive, so n-grams can be counted in separate passes. Every shuffle is keyed by the hash
of the full n-gram and pre-aggregated within each task, so frequent words do not become hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import ceil
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    log,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadwright.llm.batches import lengths_to_offsets, lengths_to_segment_ids
from loadwright.llm.packed import RUNS_SCHEMA, shard_by_hash, sum_by_key, unpack_all
from loadwright.llm.token_blocks import TokenBlock, extended, build_token_blocks
from loadwright.sinks.tables import Table
from loadwright.workspace import (
    intermediates_scope,
    materialize_sized,
    scratch_database,
    eager_shuffle_cleanup,
)

ORDER = 3

# Log-probabilities are fixed-point integers, so sums don't depend on summation order.
UNITS_PER_NAT = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Approximate number of tokens whose n-grams a task holds in memory at once.
TOKENS_PER_SHARD = 1_000_000
# Larger inputs are processed in multiple passes, so only a fraction of the n-grams is shuffled at a time.
# Each pass scans all tokens, so the number of passes is capped; beyond MAX_PASSES, passes get larger instead.
TOKENS_PER_PASS = 2_000_000
MAX_PASSES = 16

# Column indices of a model entry. KIND encodes the n-gram's language and length. TOTAL is the summed count of
# the n-grams that extend it, and the last three columns hold how many of those have a count of 1, 2 and 3+.
GRAM, KIND, COUNT, TOTAL = range(4)
ENTRY_WIDTH = 7

# Padding token for the shorter n-grams at the start of a text.
_NO_TOKEN = 0


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``entries`` holds packed runs split across ``shards`` shards; sum over the runs to get an n-gram's counts.
    ``languages`` has one row per ``lang`` with its ``discounts`` by n-gram length, the ``total`` and ``backoff``
    of the empty context, the ``uniform`` base probability, and the ``base_weight`` of an unknown word.
    """

    order: int
    shards: int
    entries: DataFrame
    languages: DataFrame


def train_ngram_model(trusted_docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``."""
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    spark = trusted_docs.sparkSession
    entries_table = f"{scratch_database(spark)}.ngrams"
    languages_table = Table.scratch(spark, "ngram-languages")
    with eager_shuffle_cleanup(spark), intermediates_scope(spark):
        blocks = materialize_sized(
            build_token_blocks(trusted_docs.filter(col("lang").isNotNull()))
        )
        language_sizes = materialize_sized(
            blocks.select(inline(arrays_zip("lang", "n_words")))
            .groupBy("lang", xxhash64("lang").alias("language"))
            .agg(expr("sum(n_words + 1) AS tokens"))
        )
        tokens_by_language = dict(language_sizes.select("language", "tokens").collect())
        language_hashes = np.array(sorted(tokens_by_language), np.int64)
        token_count = sum(tokens_by_language.values())
        num_passes = min(MAX_PASSES, token_count // TOKENS_PER_PASS + 1)
        num_shards = _compute_shard_count(spark, token_count)
        shuffle_shards = _compute_shard_count(spark, 2 * token_count / num_passes)

        for pass_index in range(num_passes):
            pass_entries = _TrainingPass(
                pass_index, num_passes, language_hashes, order, shuffle_shards
            ).entries(blocks, num_shards)
            # Bucket by shard so that scoring never shuffles the model.
            pass_entries.write.format("parquet").mode("append").bucketBy(
                num_shards, "shard"
            ).saveAsTable(entries_table)

        languages_table.replace(
            _build_language_stats(
                language_sizes,
                _estimate_discounts(
                    _compute_count_of_counts(
                        spark.table(entries_table), language_hashes, order
                    )
                ),
            )
        )
    return NgramModel(
        order, num_shards, spark.table(entries_table), languages_table.read()
    )


def _compute_shard_count(spark: SparkSession, tokens: float) -> int:
    return max(spark.sparkContext.defaultParallelism, ceil(tokens / TOKENS_PER_SHARD))


@dataclass(frozen=True)
class _TrainingPass:
    """Computes full entries for the n-grams whose last two tokens hash to this pass, and partial unigram entries.

    Intermediate n-grams are hash-partitioned into ``width`` shards. They have one column per token,
    followed by the index of their language in ``known`` and their count.
    """

    number: int
    passes: int
    known: np.ndarray
    order: int
    width: int

    def entries(self, blocks: DataFrame, num_shards: int) -> DataFrame:
        """Return one packed run of entries per model shard."""

        def build_entries(runs: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _aggregate_and_shard_entries(part, num_shards)
                for part in self._terms(unpack_all(runs["run"]))
            )

        def merge_runs(runs: pa.Table) -> pa.Table:
            return _aggregate_and_shard_entries(unpack_all(runs["run"]), num_shards)

        def count_lower_order(runs: pa.Table) -> pa.Table:
            return shard_by_hash(
                *_counted(self._suffixes(unpack_all(runs["run"]))), self.width
            )

        def count_highest_order(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ngrams = (
                self._longest(TokenBlock(batch, row))
                for batch in batches
                for row in range(len(batch))
            )
            for chunk in batched(block_ngrams, self.passes):
                yield from shard_by_hash(
                    *_counted(np.hstack(chunk)), self.width
                ).to_batches()

        levels = [
            blocks.coalesce(self.width)
            .mapInArrow(count_highest_order, RUNS_SCHEMA)
            .groupBy("shard")
        ]
        while len(levels) < self.order - 1:
            levels.append(
                levels[-1].applyInArrow(count_lower_order, RUNS_SCHEMA).groupBy("shard")
            )
        partial_entries = reduce(
            DataFrame.union,
            (level.applyInArrow(build_entries, RUNS_SCHEMA) for level in levels),
        )
        return partial_entries.groupBy("shard").applyInArrow(merge_runs, RUNS_SCHEMA)

    def _owns(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        bigram_hash = first.astype(np.uint32) >> 16 ^ second.astype(np.uint16)
        return bigram_hash * self.passes >> 16 == self.number

    def _longest(self, block: TokenBlock) -> np.ndarray:
        """Extract the highest-order n-grams where the n-gram or its context ends in a bigram owned by this pass."""
        is_selected = self._owns(np.roll(block.tokens, 1), block.tokens)
        is_selected |= np.roll(is_selected, 1)
        doc_offsets = lengths_to_offsets(block.sizes)
        is_selected[doc_offsets[:-1]] = False
        ends = np.flatnonzero(is_selected)
        doc_indices = lengths_to_segment_ids(
            np.diff(np.searchsorted(ends, doc_offsets))
        )
        positions = ends - np.arange(self.order)[::-1, None]
        ngrams = np.ones((self.order + 2, len(ends)), np.uint64)
        ngrams[:-2] = np.where(
            positions >= doc_offsets[doc_indices],
            block.tokens.take(positions, mode="clip"),
            _NO_TOKEN,
        )
        ngrams[-2] = np.searchsorted(self.known, block.languages)[doc_indices]
        return ngrams

    def _suffixes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the (n-1)-gram suffixes, once per distinct preceding token."""
        if len(ngrams[:-2]) == 3:
            ngrams = ngrams.compress(self._owns(ngrams[1], ngrams[2]), axis=1)
        _, ngrams = _counted(ngrams)
        # N-grams at the start of a text have no preceding token, so they keep their raw counts.
        ngrams[-1, ngrams[0] != _NO_TOKEN] = 1
        return ngrams[1:]

    def _terms(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield partial entries for n-grams of one length and their contexts. Bigrams also yield unigram counts."""
        hashes, (*tokens, language, count) = _counted(
            ngrams.compress(ngrams[0] != _NO_TOKEN, axis=1)
        )
        kind = language * self.order + len(tokens) - 1
        is_owned = self._owns(*tokens[-2:])
        yield _build_entry_rows(is_owned, hashes, kind, count)
        context_columns = (
            reduce(extended, tokens[:-1]),
            kind - 1,
            0,
            count,
            count == 1,
            count == 2,
            count > 2,
        )
        if len(tokens) > 2:
            yield _build_entry_rows(self._owns(*tokens[-3:-1]), *context_columns)
        else:
            yield _build_entry_rows(is_owned, *context_columns)
            yield _build_entry_rows(is_owned, tokens[-1], kind - 1, 1)


def _counted(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(reduce(extended, ngrams[:-2]), ngrams, len(ngrams) - 1)


def _build_entry_rows(mask: np.ndarray, *columns: np.ndarray | int) -> np.ndarray:
    """Build entries from the leading ``columns`` for the rows in ``mask``, zero-filling the remaining columns."""
    row_indices = np.flatnonzero(mask)
    entries = np.zeros((ENTRY_WIDTH, len(row_indices)), np.uint64)
    for index, column in enumerate(columns):
        entries[index] = np.broadcast_to(column, len(mask))[row_indices]
    return entries


def _aggregate_and_shard_entries(entries: np.ndarray, num_shards: int) -> pa.Table:
    return shard_by_hash(*sum_by_key(entries[GRAM], entries, COUNT), num_shards)


def _compute_count_of_counts(
    entries: DataFrame, language_hashes: np.ndarray, order: int
) -> DataFrame:
    """Count the distinct n-grams (``types``) per ``language``, ``length`` and ``count`` within each shard."""

    def count_types(runs: pa.Table) -> pa.Table:
        unpacked = unpack_all(runs["run"], [GRAM, KIND, COUNT])
        _, (kinds, counts) = sum_by_key(unpacked[GRAM], unpacked[KIND:], 1)
        language_indices, lengths = np.divmod(kinds.view(np.int64), order)
        ngrams = pa.table(
            {
                "language": language_hashes[language_indices],
                "length": lengths + 1,
                "count": counts.view(np.int64),
            }
        )
        type_counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return type_counts.rename_columns({"count_all": "types"})

    schema = "language long, length long, count long, types long"
    return (
        entries.groupBy("shard").applyInArrow(count_types, schema).filter("count > 0")
    )


def _estimate_discounts(count_of_counts: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and n-gram length from the counts of counts."""
    stats = count_of_counts.groupBy("language", "length").agg(
        expr("sum(types) AS types"),
        expr("sum(types * count) AS total"),
        *(expr(f"sum(if(count = {k}, types, 0)) AS n{k}") for k in (1, 2, 3, 4)),
    )
    scale = expr("try_divide(n1, n1 + 2 * n2)")
    estimates = {
        k: k - (k + 1) * scale * try_divide(f"n{k + 1}", f"n{k}") for k in (1, 2, 3)
    }
    all_valid = reduce(
        and_, ((estimate > 0) & (estimate < k) for k, estimate in estimates.items())
    )
    discounts = when(all_valid, array(*estimates.values())).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return stats.withColumn("discounts", discounts)


def _build_language_stats(names: DataFrame, discounts: DataFrame) -> DataFrame:
    discounted_mass = expr(
        "n1 * discounts[0] + n2 * discounts[1] + (types - n1 - n2) * discounts[2]"
    )
    level = struct(
        "length",
        "discounts",
        "types",
        "total",
        (discounted_mass / col("total")).alias("backoff"),
    )
    levels = discounts.groupBy("language").agg(
        sort_array(collect_list(level)).alias("levels")
    )
    return (
        names.join(levels, "language")
        .selectExpr("lang", "levels.discounts AS discounts", "levels[0] AS words")
        .selectExpr(
            "lang",
            "discounts",
            "words.total",
            "words.backoff",
            "1 / (words.types + 1) AS uniform",
        )
        .withColumn(
            "base_weight",
            rint(log(expr("backoff * uniform")) * UNITS_PER_NAT).cast("int"),
        )
    )
