"""Quality filtering by perplexity under a model of trusted text, with a per-language quantile cutoff.

Each block of documents requests the counts of its distinct n-grams from the model's shards, so the
model never has to fit on one machine and is never shuffled. The most frequent n-grams, which nearly
every block would request, are broadcast and looked up locally. This does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from loadwright.functions.fingerprints import uniform
from loadwright.llm.batches import BroadcastModel, lengths_to_offsets
from loadwright.llm.kneser_ney import (
    COUNT,
    ENTRY_WIDTH,
    FALLBACK_DISCOUNTS,
    GRAM,
    TOTAL,
    UNITS_PER_NAT,
    NgramModel,
)
from loadwright.llm.packed import (
    RUNS_SCHEMA,
    HashIndex,
    PackedRun,
    distinct,
    is_first_occurrence,
    pack,
    shard_by_hash,
    sum_by_key,
    unpack,
    unpack_all,
)
from loadwright.llm.token_blocks import TokenBlock, extended, build_token_blocks
from loadwright.workspace import (
    intermediates_scope,
    materialize_sized,
    scratch_folder,
    eager_shuffle_cleanup,
)

KEEP_FRACTION = 0.9

# Limits the broadcast of frequent n-grams to about 8 MB.
MAX_FREQUENT_NGRAMS = 1_000_000
# Larger inputs are scored in multiple passes, so only a fraction of their n-grams is on disk at a time.
# Each pass reads the whole model, so once MAX_PASSES is reached the passes grow in size instead.
TEXT_BYTES_PER_PASS = 32_000_000
MAX_PASSES = 10
# Each pass selects a subset of every partition and coalesces the rows into tasks of about this much text.
TEXT_BYTES_PER_TASK = 16_000_000
# Maximum size of the Bloom filter of trusted ids, in 64-bit words.
MAX_BLOOM_FILTER_WORDS = 2**20

# Perplexities are ranked in buckets about 0.1% wide. Values in the same bucket share a rank.
RANK_STEPS_PER_NAT = 1_000

# Each shift of a hash selects one of the 64 bits in the Bloom filter word that the hash maps to.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_BLOCK_RUNS_SCHEMA = f"{RUNS_SCHEMA}, block long"


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, per_language: int | None = None
) -> DataFrame:
    """Return the distinct ``lang`` and ``text`` of documents whose labels are all good quality and non-toxic.

    If ``per_language`` is set, sample up to that many ids per language by hash; otherwise use all of them.
    A null ``quality`` is treated as not good, and a null ``toxic`` as non-toxic.
    """
    is_good = expr("bool_and(quality <=> 1 AND NOT toxic <=> 1) AS is_good")
    trusted = labels.groupBy("doc_id").agg(is_good).where("is_good")
    if per_language is not None:
        trusted = _drawn(
            docs.select("doc_id", "lang").join(trusted, "doc_id", "semi").distinct(),
            per_language,
        )
    ids = materialize_sized(trusted.select("doc_id"))
    texts = _bloom_filter_by_ids(docs.select("doc_id", "lang", "text"), ids).join(
        ids, "doc_id", "semi"
    )
    return texts.select("lang", "text").dropna().distinct()


def score_perplexity(
    docs: DataFrame, model: NgramModel, max_frequent_ngrams: int = MAX_FREQUENT_NGRAMS
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each row of ``docs``.

    Every word is scored, along with the end-of-text token. The perplexity is null if the text is null
    or empty, or if the language is null or has no model. Duplicate rows and rows with null or duplicate
    ids are scored independently. Other columns are ignored, and empty input gives empty output.
    ``docs`` is read once per pass, so materialize it first if it is expensive or non-deterministic.
    """
    spark = docs.sparkSession
    broadcast_scorer = BroadcastModel(spark, _Scorer.of(model, max_frequent_ngrams))
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_passes = min(MAX_PASSES, text_bytes // TEXT_BYTES_PER_PASS + 1)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        text_bytes // num_passes // TEXT_BYTES_PER_TASK,
    )
    scratch_dir = scratch_folder(spark, "text-weights")
    for pass_idx in range(num_passes):
        pass_docs = docs.where(
            pmod(xxhash64("text"), lit(num_passes)) == pass_idx
        ).coalesce(num_tasks)
        with eager_shuffle_cleanup(spark), intermediates_scope(spark):
            # Materialize so that every consumer sees the same block ids.
            blocks = materialize_sized(
                build_token_blocks(pass_docs, "doc_id").withColumn(
                    "block", monotonically_increasing_id()
                )
            )
            text_weights = _compute_text_weights(
                blocks,
                _answers(blocks.coalesce(num_tasks), model, broadcast_scorer),
                broadcast_scorer,
            )
            text_weights.write.mode("append").parquet(scratch_dir)

    mean_log_prob = expr("base_weight + weight / (n_words + 1)") / UNITS_PER_NAT
    return (
        spark.read.schema(text_weights.schema)
        .parquet(scratch_dir)
        .join(model.languages, "lang", "left")
        .select(
            "doc_id",
            "lang",
            "n_words",
            when(col("n_words") > 0, exp(-mean_log_prob)).alias("perplexity"),
        )
    )


def flag_by_quantile(
    scores: DataFrame, keep_fraction: float = KEEP_FRACTION
) -> DataFrame:
    """Add ``quantile`` and the ``kept`` flag to the output of ``score_perplexity``.

    The quantile is the exact fraction of scored documents in the same language that fall in a lower
    perplexity bucket. A document is kept if its quantile is below ``keep_fraction``. Ties share a
    quantile, so they are kept or dropped together. A document with a null perplexity has a null quantile
    and is not kept. The window runs over a histogram of a few thousand buckets per language rather
    than over documents.
    """
    bucketed = materialize_sized(
        scores.withColumn("step", floor(log("perplexity") * RANK_STEPS_PER_NAT))
    )
    lang_window = Window.partitionBy("lang")
    count_below = F.sum("count").over(lang_window.orderBy("step")) - col("count")
    quantiles = materialize_sized(
        bucketed.where("step IS NOT NULL")
        .groupBy("lang", "step")
        .count()
        .select(
            "lang",
            "step",
            (count_below / F.sum("count").over(lang_window)).alias("quantile"),
        )
    )
    is_kept = coalesce(col("quantile") < keep_fraction, lit(False)).alias("kept")
    return bucketed.join(quantiles, ["lang", "step"], "left").select(
        *scores.columns, "quantile", is_kept
    )


def _drawn(ids: DataFrame, per_language: int) -> DataFrame:
    """Sample the ``per_language`` ids with the lowest hash-based random value in each language.

    A prefilter limits the ranking window to about twice the sample size.
    """
    ids = materialize_sized(ids.withColumn("draw", uniform("doc_id")))
    with_counts = ids.join(materialize_sized(ids.groupBy("lang").count()), "lang")
    candidates = with_counts.where(expr("draw * count") < 2 * per_language + 50)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    return candidates.withColumn("place", rank).where(col("place") <= per_language)


def _bloom_filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Prefilter ``docs`` with a Bloom filter of ``ids`` to reduce the shuffle. A few false positives may remain."""
    id_type = docs.select("doc_id").union(ids).schema["doc_id"].dataType
    hash_sql = f"xxhash64(cast(doc_id AS {id_type.simpleString()}))"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_idx = expr(
        f"pmod({hash_sql}, {min(MAX_BLOOM_FILTER_WORDS, ids.count() // 4 + 1)})"
    )
    bloom_filter = materialize_sized(
        ids.groupBy(word_idx.alias("place")).agg(expr(f"bit_or({mask_sql}) AS bits"))
    )
    return docs.join(
        broadcast(bloom_filter),
        (word_idx == col("place")) & expr(f"(({mask_sql}) & ~bits) = 0"),
        "semi",
    )


def _answers(
    blocks: DataFrame, model: NgramModel, broadcast_scorer: BroadcastModel
) -> DataFrame:
    """Look up the counts of each block's non-broadcast n-grams, returning one hash-ordered run per block and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"]):
                runs = broadcast_scorer.value.questions(TokenBlock(batch, row_idx))
                yield from runs.append_column(
                    "block", pa.repeat(block_id, len(runs))
                ).to_batches()

    def lookup_counts(requests: pa.Table, shard_entries: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        requested_ngrams = [unpack(run.as_py())[0] for run in requests["run"]]
        ngrams, inverse = distinct(np.concatenate(requested_ngrams))
        counts = _lookup_ngram_counts(ngrams, shard_entries["run"])
        request_indices = np.split(
            inverse, np.cumsum([len(run) for run in requested_ngrams])[:-1]
        )
        return requests.set_column(
            1,
            "run",
            pa.array(
                [pack(counts.take(indices, axis=1)) for indices in request_indices]
            ),
        )

    requests = blocks.mapInArrow(build_requests, _BLOCK_RUNS_SCHEMA)
    return (
        requests.groupBy("shard")
        .cogroup(model.entries.groupBy("shard"))
        .applyInArrow(lookup_counts, _BLOCK_RUNS_SCHEMA)
    )


def _lookup_ngram_counts(ngrams: np.ndarray, runs: pa.ChunkedArray) -> np.ndarray:
    """Return the counts of the sorted ``ngrams`` in a shard, decoding counts only for matching entries."""
    index = HashIndex(ngrams)
    positions = []
    columns = {col_idx: [] for col_idx in range(COUNT, ENTRY_WIDTH)}
    for entries in (PackedRun(run.as_buffer()) for run in runs):
        entry_idx, ngram_idx = index.matches(entries.column(GRAM))
        positions.append(ngram_idx)
        for col_idx, chunks in columns.items():
            chunks.append(entries.column(col_idx, entry_idx))
    upper_bound = max(
        sum(int(chunk.max(initial=0)) for chunk in chunks)
        for chunks in columns.values()
    )
    counts = np.zeros((len(columns), len(ngrams)), np.min_scalar_type(upper_bound))
    for sums, chunks in zip(counts, columns.values(), strict=True):
        for ngram_idx, chunk in zip(positions, chunks, strict=True):
            np.add.at(sums, ngram_idx, chunk.astype(sums.dtype))
    return counts


def _compute_text_weights(
    blocks: DataFrame, responses: DataFrame, broadcast_scorer: BroadcastModel
) -> DataFrame:
    """Compute each text's ``weight``: its log-probability minus that of an equally long text of unknown words."""

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        doc_columns = {
            name: block[name][0].values for name in ("doc_id", "lang", "n_words")
        }
        return pa.table(
            {
                **doc_columns,
                "weight": broadcast_scorer.value.weights(
                    TokenBlock(block), block_responses
                ),
            }
        )

    id_type = blocks.schema["doc_id"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, lang string, n_words long, weight long"
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


@dataclass(frozen=True)
class _Scorer:
    """The broadcast part of a model: packed frequent n-grams, their packed counts and per-language parameters."""

    order: int
    shards: int
    packed_frequent: bytes
    packed_counts: bytes
    languages: pd.Index
    discounts: np.ndarray
    empty_contexts: np.ndarray

    @classmethod
    def of(cls, model: NgramModel, max_frequent_ngrams: int) -> Self:
        num_shards = model.shards
        ngrams_per_shard = max_frequent_ngrams // model.shards

        def select_most_frequent(runs: pa.Table) -> pa.Table:
            entries = unpack_all(runs["run"], [GRAM, COUNT, TOTAL])
            ngrams, frequencies = sum_by_key(
                entries[GRAM], entries[1:].sum(axis=0, keepdims=True), 0
            )
            sort_order = np.argsort(
                np.minimum(frequencies[0], 2**16 - 1).astype(np.uint16), stable=True
            )
            top_ngrams = np.sort(ngrams[sort_order[::-1][:ngrams_per_shard]])
            return shard_by_hash(
                top_ngrams,
                np.vstack([top_ngrams, _lookup_ngram_counts(top_ngrams, runs["run"])]),
                num_shards,
            )

        runs = (
            model.entries.groupBy("shard")
            .applyInArrow(select_most_frequent, RUNS_SCHEMA)
            .toArrow()
            .sort_by("shard")["run"]
        )
        frequent = (
            unpack_all(runs)
            if len(runs)
            else np.zeros((1 + ENTRY_WIDTH - COUNT, 0), np.uint64)
        )

        rows = model.languages.withColumn("lang", xxhash64("lang")).collect()
        # The last entry is a placeholder for languages without a model, whose texts get a null perplexity.
        discounts = np.array(
            [*(row.discounts for row in rows), [FALLBACK_DISCOUNTS] * model.order]
        )
        empty_contexts = np.array(
            [*((row.total, row.backoff, row.uniform) for row in rows), (1.0, 1.0, 1.0)]
        )
        languages = pd.Index([row.lang for row in rows], np.int64)
        return cls(
            model.order,
            num_shards,
            pack(frequent[0]),
            pack(frequent[1:]),
            languages,
            discounts,
            empty_contexts,
        )

    @cached_property
    def frequent(self) -> HashIndex:
        return HashIndex(unpack(self.packed_frequent)[0])

    @cached_property
    def counts(self) -> list[np.ndarray]:
        counts = PackedRun(self.packed_counts)
        return [counts.column(col_idx) for col_idx in range(ENTRY_WIDTH - COUNT)]

    def questions(self, block: TokenBlock) -> pa.Table:
        """Build per-shard lookup requests for the block's distinct n-grams, excluding the broadcast ones."""
        ngrams = self._grams(block)
        ngrams.sort()
        needs_lookup = is_first_occurrence(ngrams)
        needs_lookup[self.frequent.matches(ngrams)[0]] = False
        rare_ngrams = ngrams.compress(needs_lookup)
        return shard_by_hash(rare_ngrams, rare_ngrams, self.shards)

    def weights(self, block: TokenBlock, responses: pa.Table) -> np.ndarray:
        """Compute the weight of each text in the block, given the responses to the requests from ``questions``."""
        rows, (counts, totals, *follower_counts) = self._counted(block, responses)
        vocab_rows, higher_order_rows = np.split(rows, [len(block.vocabulary)])
        rows_by_order = [
            vocab_rows[block.codes],
            *higher_order_rows.reshape(self.order - 1, -1),
        ]
        lang_idx = np.repeat(self.languages.get_indexer(block.languages), block.sizes)

        # Unigram probabilities don't depend on position, so compute them once per vocabulary entry.
        vocab_lang_idx = np.empty(len(vocab_rows), np.int64)
        vocab_lang_idx[block.codes] = lang_idx
        total, backoff, probs = self.empty_contexts.T.take(vocab_lang_idx, axis=1)
        probs, log_ratios = self._interpolated(
            0, vocab_lang_idx, counts.take(vocab_rows), total, backoff * probs
        )
        probs = probs[block.codes]
        weights = log_ratios[block.codes]
        positions = np.arange(len(lang_idx))

        for length in range(1, self.order):
            # Stop updating a token at its first unseen context, because all longer contexts are unseen too.
            contexts = rows_by_order[length - 1][positions - 1].astype(np.int64)
            total = totals[contexts]
            seen = np.flatnonzero(total > 0)
            positions, contexts, lang_idx, total = (
                positions[seen],
                contexts[seen],
                lang_idx[seen],
                total[seen],
            )
            backoff = (
                sum(
                    self.discounts[:, length, k][lang_idx]
                    * follower_counts[k][contexts]
                    for k in range(3)
                )
                / total
            )
            count = counts.take(rows_by_order[length][positions])
            probs, log_ratios = self._interpolated(
                length, lang_idx, count, total, backoff * probs[seen]
            )
            weights[positions] += _to_fixed_point_log(backoff) + log_ratios
        return np.add.reduceat(weights, lengths_to_offsets(block.sizes)[:-1])

    def _counted(
        self, block: TokenBlock, responses: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the row index of each n-gram from ``_grams`` and the count columns, with frequent n-grams first."""
        ngrams, inverse = distinct(self._grams(block))
        ngram_idx, frequent_idx = self.frequent.matches(ngrams)
        rows = np.empty(len(ngrams), inverse.dtype)
        needs_lookup = np.ones(len(ngrams), bool)
        rows[ngram_idx], needs_lookup[ngram_idx] = np.arange(len(ngram_idx)), False
        rows[np.flatnonzero(needs_lookup)] = np.arange(
            len(ngram_idx), len(ngrams), dtype=rows.dtype
        )
        runs = [PackedRun(run.as_buffer()) for run in responses.sort_by("shard")["run"]]
        return rows.take(inverse), [
            np.concatenate(
                [frequent_counts[frequent_idx], *(run.column(col_idx) for run in runs)]
            )
            for col_idx, frequent_counts in enumerate(self.counts)
        ]

    def _interpolated(
        self,
        length: int,
        lang_idx: np.ndarray,
        count: np.ndarray,
        total: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return interpolated probabilities for a context length and their fixed-point log ratios to ``backoff_probs``."""
        discounts = np.pad(self.discounts[:, length], ((0, 0), (1, 0)))
        probs = (
            count - discounts.take(4 * lang_idx + np.minimum(count, 3))
        ) / total + backoff_probs
        return probs, _to_fixed_point_log(probs / backoff_probs)

    def _grams(self, block: TokenBlock) -> np.ndarray:
        """Return the vocabulary hashes followed by, for each higher order, the n-gram ending at each token.

        N-grams that cross a text boundary never match a model entry.
        """
        ngrams = [block.tokens]
        while len(ngrams) < self.order:
            ngrams.append(extended(np.roll(ngrams[-1], 1), block.tokens))
        return np.concatenate([block.vocabulary, *ngrams[1:]])


def _to_fixed_point_log(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log(ratios) * UNITS_PER_NAT).astype(np.int64)
