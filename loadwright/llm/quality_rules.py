"""Quality rules: how far a document's histograms lie from those of its language.

Two histograms are compared with the language's reference by Jensen-Shannon distance: one over
character classes, which shows shouting, tables and symbol noise, and one over the language's common
words, which shows keyword lists and text in another language. Length and repetition are checked
beside them.

``assess`` runs all four steps on one corpus. To hold new documents to an earlier corpus, keep its
``common_words`` and ``references``, and call ``measure`` and ``judge``. Everything is a built-in
expression. Texts are read twice and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    find_in_set,
    flatten,
    get,
    length,
    lit,
    log2,
    median,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadwright.llm.texts import (
    WHITE_SPACE,
    let,
    to_proportions,
    array_sum,
    unique_column_name,
    sanitize_text,
    expand_struct,
    words,
)
from loadwright.workspace import materialize_sized

SYMBOLS = "#*$%&|<>"
NUM_COMMON_WORDS = 24
MIN_DOCUMENTS = 10

# The character classes are: small or caseless letters, the three below, other signs, word gaps.
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MINOR_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r"""\.,;:'"()\p{Pd}\p{Pi}\p{Pf}""")
# Their shares in ordinary prose, for documents whose language has no reference.
PROSE_CHAR_DISTRIBUTION = (0.78, 0.025, 0.004, 0.025, 0.001, 0.165)

# A whole word of up to five letters, which is what articles, prepositions and the like look like.
_FUNCTION_WORD = rf"(?<![^{WHITE_SPACE}])[\p{{L}}\p{{M}}]{{1,5}}+(?![^{WHITE_SPACE}])"
_QUANTIZATION_STEPS = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must keep to. Distances run from 0 to 1.

    A short text strays from the reference by chance alone, or by a single long number. So the square
    of a distance may exceed that of its limit by the allowance divided by the number of words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.13
    char_allowance: float = 3.5
    max_word_distance: float = 0.25
    word_allowance: float = 6.0


def assess(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    with_text: bool = True,
) -> DataFrame:
    """Add the columns of ``measure`` and ``judge``, with references learned from ``docs`` themselves.

    A null or empty text has no words and fails. Texts of any length are measured whole. A document
    whose language is null or has no reference is held to ``PROSE_SHARES`` and has no word distance.
    Repeated rows get the same verdict and no rows give none. Other columns pass through, unless they
    have the name of an added one. The measured rows are stored once, so leave out the text if it
    isn't needed.
    """
    measured = measure(docs, common_words(docs, min_words=limits.min_words))
    stored = materialize_sized(measured if with_text else measured.drop("text"))
    return apply_quality_rules(
        stored,
        compute_reference_distributions(stored, min_words=limits.min_words),
        limits,
    )


def common_words(
    docs: DataFrame, min_words: int = QualityThresholds.min_words
) -> DataFrame:
    """Each ``lang`` with its ``common_words``: the function words, as written, in the most documents.

    All documents with ``min_words`` words count, and ties are broken by code point.
    """
    is_long_enough = col("text").rlike(rf"\A(?:\s*+\S++){{{max(min_words, 1)}}}")
    used = array_distinct(regexp_extract_all("text", lit(_FUNCTION_WORD), 0))
    place = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return materialize_sized(
        docs.select("lang", sanitize_text().alias("text"))
        .filter(col("lang").isNotNull() & is_long_enough)
        .select("lang", explode(used).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", place)
        .filter(col("place") <= NUM_COMMON_WORDS)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "common_words"
            )
        )
    )


def measure(docs: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add each document's counts, given the ``common_words`` of each ``lang``.

    - ``n_words``: runs of characters other than ASCII white space; ``word_chars``: their code points.
    - ``n_symbols``: characters of ``SYMBOLS``.
    - ``n_dup_lines``: lines that have a word and equal an earlier line.
    - ``n_repeat_words``: words in three-word windows that occur twice or more, the first included.
    - ``char_histogram``: characters by class.
    - ``word_histogram``: each common word, and last all other words; null without common words.
    """
    name = unique_column_name(docs, "vocabulary")
    text = sanitize_text()
    vocabulary = col(name)

    def counts(found: Column, rarer: Column) -> Column:
        word_chars = length(concat_ws("", found))
        totals = {
            "n_words": size(found),
            "word_chars": word_chars,
            "n_symbols": _count_chars_in_class(SYMBOLS, rarer),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(found),
        }
        classes = let(
            array(
                word_chars - length(rarer),
                *(
                    _count_chars_in_class(members, rarer)
                    for members in _MINOR_CHAR_CLASSES
                ),
            ),
            lambda bins: _append_remainder_bin(bins, bins[0] + length(rarer)),
        )
        return struct(
            *(total.cast("long").alias(label) for label, total in totals.items()),
            array_append(classes, size(found)).alias("char_histogram"),
            _word_histogram(found, vocabulary["common_words"]).alias("word_histogram"),
        )

    # A cheap first search leaves few characters for the searches by Unicode class.
    unusual = regexp_replace(text, f"[{ascii_lowercase}{WHITE_SPACE}]+", "")
    rarer_chars = regexp_replace(unusual, f"[{_LOWERCASE_LETTERS}]+", "")
    packed = vocabularies.select(struct("lang", "common_words").alias(name))
    joined = docs.join(packed, col("lang") == vocabulary["lang"], "left")
    measures = let(
        words(text), lambda found: let(rarer_chars, lambda rarer: counts(found, rarer))
    )
    return expand_struct(joined, measures).drop(name)


def compute_reference_distributions(
    measured: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_words: int = QualityThresholds.min_words,
) -> DataFrame:
    """Each ``lang`` with its typical ``char_shares`` and ``word_shares``, from the rows of ``measure``.

    A typical share is the exact median over all documents with ``min_words`` words, and copies count
    once. So neither junk nor one much copied text takes over a reference. A null language, or one with
    fewer than ``min_documents`` such texts, gets none.
    """

    def medians(shares: str, bins: int) -> Column:
        # Whole steps bound the distinct values that an exact median has to hold.
        steps = (
            median(rint(get(shares, place) * _QUANTIZATION_STEPS))
            for place in range(bins)
        )
        return to_proportions(array_compact(array(*steps))).alias(shares)

    return materialize_sized(
        measured.filter(col("lang").isNotNull() & (col("n_words") >= max(min_words, 1)))
        .select("lang", "char_histogram", "word_histogram")
        .distinct()
        .withColumns(
            {
                f"{kind}_shares": to_proportions(col(f"{kind}_histogram"))
                for kind in ("char", "word")
            }
        )
        .groupBy("lang")
        .agg(
            count("*").alias("documents"),
            medians("char_shares", len(PROSE_CHAR_DISTRIBUTION)),
            medians("word_shares", NUM_COMMON_WORDS + 1),
        )
        .filter(col("documents") >= min_documents)
    )


def apply_quality_rules(
    measured: DataFrame,
    typical: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the verdicts to the rows of ``measure``, given the ``typical`` shares of ``references``.

    - ``base_failed``: too few words, or too many of them repeated.
    - ``char_distance`` and ``word_distance``: null for a text with too few words.
    - ``kept``: not ``base_failed``, and both distances within their limits. A tie with a limit passes.
    """
    name = unique_column_name(measured, "reference")
    n_words = col("n_words")
    reference = col(name)

    def distance(histogram: str, shares: Column) -> Column:
        is_comparable = (n_words >= max(limits.min_words, 1)) & shares.isNotNull()
        return when(
            is_comparable,
            jensen_shannon_distance(to_proportions(col(histogram)), shares),
        )

    def exceeds(found: str, limit: float, allowance: float) -> Column:
        return coalesce(
            col(found) > sqrt(limit**2 + try_divide(lit(allowance), n_words)),
            lit(False),
        )

    distances = {
        "char_distance": distance(
            "char_histogram",
            coalesce(reference["char_shares"], lit(list(PROSE_CHAR_DISTRIBUTION))),
        ),
        "word_distance": distance("word_histogram", reference["word_shares"]),
    }
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    kept = ~(
        base_failed
        | exceeds("char_distance", limits.max_char_distance, limits.char_allowance)
        | exceeds("word_distance", limits.max_word_distance, limits.word_allowance)
    )
    packed = typical.select(struct("lang", "char_shares", "word_shares").alias(name))
    joined = measured.join(packed, col("lang") == reference["lang"], "left")
    return (
        joined.withColumns(distances)
        .withColumns({"base_failed": base_failed, "kept": kept})
        .drop(name)
    )


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance, in base 2, between two arrays of shares."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(
            when(own > 0, own * log2(2 * own / (p + q)) / 2).otherwise(0.0)
            for own in (p, q)
        )

    total = array_sum(zip_with(shares, reference, divergence))
    return sqrt(F.abs(total))


def _count_chars_in_class(members: str, characters: Column) -> Column:
    return length(regexp_replace(characters, f"[^{members}]+", ""))


def _append_remainder_bin(bins: Column, total: Column) -> Column:
    """Add a last bin for what the others leave of ``total``."""
    return array_append(bins, (total - array_sum(bins)).cast("int"))


def _word_histogram(found: Column, common: Column) -> Column:
    """Each word is looked up once, in one string of all common words, which is faster than in their array."""

    def numbers_in(listed: Column) -> Column:
        return array_remove(transform(found, lambda word: find_in_set(word, listed)), 0)

    def tally(numbers: Column) -> Column:
        return transform(
            common,
            lambda _, place: size(numbers) - size(array_remove(numbers, place + 1)),
        )

    bins = let(let(concat_ws(",", common), numbers_in), tally)
    return let(bins, lambda counts: _append_remainder_bin(counts, size(found)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, lambda found: size(found) - size(array_distinct(found)))


def _count_repeated_words(found: Column) -> Column:
    """Sort the windows by a short hash to find suspects, and only those by their words.

    The two windows that the end of the text cuts short equal no other.
    """

    def hashed(word: Column, start: Column) -> Column:
        # The hash in the high bits, and the window's start in the low ones.
        return shiftleft(
            xxhash64(word, get(found, start + 1), get(found, start + 2)), 31
        ).bitwiseOR(start)

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(found, start + 1, 3)).alias("words"),
            start.alias("start"),
        )

    suspects = _filter_duplicates_by_key(
        transform(found, hashed), lambda packed: shiftright(packed, 31)
    )
    starts = _filter_duplicates_by_key(
        transform(suspects, spelled), lambda suspect: suspect["words"]
    )["start"]
    covered = transform(starts, lambda start: array(start, start + 1, start + 2))
    return size(array_distinct(flatten(covered)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Items must sort by their key."""

    def beside_an_equal(ordered: Column) -> Column:
        def recurs(item: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, recurs)

    return let(sort_array(items), beside_an_equal)
