"""License detection by sentence matching, based on German, Manabe and Inoue (2010).

Each text is split into sentences. License-related sentences are normalized and mapped to the IDs of
known license sentences, and the ID sequence is matched against ordered rules. Matching therefore
ignores line wrapping, comment markers, case and punctuation, but is sensitive to clause order.
The scan uses only built-in row-level expressions and needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from loadwright.llm.license_rules import (
    LICENSE_KEYWORDS,
    FALLBACK_RULES,
    QUALIFIERS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_LICENSE_PATTERN,
    USAGE_CATEGORIES,
    LicenseRule,
)
from loadwright.llm.texts import let, sanitize_text, expand_struct

# Split at terminal punctuation (except in "v. 2.0"), at blank lines, and before "License:" or SPDX tag lines.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n(?=[\x20\t\r*#/]*+(?:\n|licen[sc]e:|spdx))"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Detect the licenses in each text and add the following columns.

    - ``license_sentences``: the IDs of the matched license sentences, in order.
    - ``licenses``: the distinct licenses detected, in order of appearance.
    - ``license_use``: their most restrictive category (see ``USAGE_CATEGORIES``), or null if there are none.

    Null or empty texts have no licenses. Texts are never truncated. If two rules match the same
    sentences, the earlier rule takes precedence. Duplicate rows get the same result, and empty input
    produces empty output. Other columns pass through unless an added column has the same name.
    """

    def build_result(sentence_ids: Column) -> Column:
        return let(
            _detect_licenses(sentence_ids),
            lambda licenses: struct(
                licenses.alias("licenses"),
                _most_restrictive_usage(licenses).alias("license_use"),
                sentence_ids.alias("license_sentences"),
            ),
        )

    return expand_struct(
        docs, let(_extract_sentence_ids(sanitize_text(text)), build_result)
    )


def _extract_sentence_ids(text: Column) -> Column:
    def has_keyword(fragment: Column) -> Column:
        return exists(
            lit(list(LICENSE_KEYWORDS)), lambda keyword: fragment.contains(keyword)
        )

    def classify_sentences(lowercase_text: Column) -> Column:
        sentences = F.filter(split(lowercase_text, _SENTENCE_END), has_keyword)
        ids_per_sentence = transform(
            sentences,
            lambda sentence: let(_normalize_sentence(sentence), _classify_sentence),
        )
        return when(has_keyword(lowercase_text), flatten(ids_per_sentence)).otherwise(
            array()
        )

    return let(lower(text), classify_sentences)


def _normalize_sentence(sentence: Column) -> Column:
    """Normalize a sentence to words and numbers delimited by single spaces; "gplv3" becomes "gpl v 3"."""
    separated = regexp_replace(sentence, r"(?<=[a-z])(?=\d)|(?<=gpl)(?=v\d)", " ")
    space_delimited = regexp_replace(
        concat(lit(" "), separated, lit(" ")), r"[^a-z0-9]+", " "
    )
    return replace(space_delimited, lit("licenc"), lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    def with_unknown_fallback(sentence_ids: Column) -> Column:
        has_non_qualifier = exists(
            sentence_ids, lambda sentence_id: ~sentence_id.isin(*sorted(QUALIFIERS))
        )
        unknown = when(
            sentence.rlike(f" (?:{UNKNOWN_LICENSE_PATTERN}) "), lit(["unknown_terms"])
        )
        return coalesce(when(has_non_qualifier, sentence_ids), unknown, array())

    matches = (
        when(sentence.rlike(f" (?:{pattern}) "), sentence_id)
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    )
    return let(array_compact(array(*matches)), with_unknown_fallback)


def _detect_licenses(sentence_ids: Column) -> Column:
    id_sequence = concat(lit(" "), concat_ws(" ", sentence_ids), lit(" "))
    licenses = let(
        _apply_rules(id_sequence, RULES),
        lambda matches: when(size(matches) > 0, matches).otherwise(
            _apply_rules(id_sequence, FALLBACK_RULES)
        ),
    )
    return when(size(sentence_ids) > 0, licenses).otherwise(array())


def _apply_rules(id_sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's sentence IDs with a ``<license>`` marker, in rule order, and return the distinct licenses."""
    replacements = arrays_zip(
        lit([f" {' '.join(rule.sentences)} " for rule in rules]).alias("sentences"),
        lit([f" <{rule.license}> " for rule in rules]).alias("license"),
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        # Replace twice, because adjacent matches share the space between them.
        first_pass = replace(acc, rule["sentences"], rule["license"])
        return replace(first_pass, rule["sentences"], rule["license"])

    return array_distinct(
        regexp_extract_all(
            aggregate(replacements, id_sequence, apply_rule), lit("<(.*?)>"), 1
        )
    )


def _most_restrictive_usage(licenses: Column) -> Column:
    rank_by_license = {
        rule.license: USAGE_CATEGORIES.index(rule.use)
        for rule in (*RULES, *FALLBACK_RULES)
    }
    rank_map = map_from_arrays(
        lit(list(rank_by_license)), lit(list(rank_by_license.values()))
    )
    return get(
        lit(list(USAGE_CATEGORIES)),
        array_max(transform(licenses, lambda name: rank_map[name])),
    )
