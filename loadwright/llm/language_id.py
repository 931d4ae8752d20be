"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the input pages by aggregating their text-based predictions.
A declared language is therefore weighted by its observed reliability, so a template's default "en"
carries little weight. Priors are smoothed hierarchically: host towards domain, domain towards
top-level domain (TLD), and TLD towards the whole crawl and the language of the TLD's country. Each
level excludes the pages of the level below it (leave-one-out), so no page is evidence for itself.

The HTML is read once, and only a few numbers per page are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    from_json,
    greatest,
    lit,
    log,
    map_from_arrays,
    struct,
    transform,
    when,
    zip_with,
)

from loadwright.llm.batches import BroadcastModel, chunk_texts
from loadwright.llm.language_profiles import LanguageProfiles
from loadwright.llm.texts import let, to_proportions, sanitize_text, expand_struct
from loadwright.llm.web_pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    visible_text,
)
from loadwright.workspace import materialize_sized

# Strength of each level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 5.0
# Prior assumptions: how often a declared language is correct, and the fraction of pages
# under a country-code TLD that are in that country's language.
DECLARED_TRUST = 0.9
SUFFIX_TRUST = 0.8

# Country-code TLDs, keyed by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": "de at li",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe uy ve ec",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, prior_pages: float = PRIOR_PAGES
) -> DataFrame:
    """Predict the most likely language for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``lang``, its posterior probability ``confidence``, and the evidence:
    ``text_lang`` (predicted from the text alone), ``declared_lang`` and ``host``.

    Missing evidence, such as a null URL, null or empty HTML, or a declared language that is not in
    ``profiles``, is treated as uninformative. With no evidence at all, or no profiles, ``lang`` and
    ``confidence`` are null. Ties go to the language that sorts first. Pages are never truncated.
    Duplicate rows and rows with a null or duplicate id are treated as separate pages. Other columns
    are ignored, and empty input produces empty output.
    """
    languages = profiles.languages
    evidence = _extract_evidence(pages, profiles)
    if not languages:
        return evidence.selectExpr(
            "page_id",
            "string(null) lang",
            "double(null) confidence",
            "string(null) text_lang",
            "declared_lang",
            "host",
        )
    language_codes = lit(list(languages))
    evidence = evidence.withColumn(
        "declared",
        coalesce(array_position(language_codes, col("declared_lang")), lit(0)),
    )
    global_prior, declaration_matrix = _compute_crawl_statistics(
        evidence, len(languages), prior_pages
    )
    host_stats = _compute_host_statistics(
        evidence, languages, global_prior, prior_pages
    )

    host_prior = _smooth_leave_one_out(
        col("host_votes"), col("votes"), col("domain_prior"), prior_pages
    )
    prior = coalesce(host_prior, _array_literal(global_prior))
    declared_likelihoods = F.slice(
        _array_literal(declaration_matrix.ravel()),
        col("declared") * len(languages) + 1,
        len(languages),
    )
    metadata_log_probs = zip_with(prior, declared_likelihoods, lambda x, y: log(x * y))
    posterior = _softmax(
        zip_with("log_likelihoods", metadata_log_probs, lambda x, y: x + y)
    )

    def argmax_language(probs: Column) -> Column:
        return element_at(
            language_codes, array_position(probs, array_max(probs)).cast("int")
        )

    def build_prediction(probs: Column) -> Column:
        return struct(
            argmax_language(probs).alias("lang"), array_max(probs).alias("confidence")
        )

    has_text = array_max("votes") > 0
    has_evidence = has_text | expr("declared > 0 OR host IS NOT NULL")
    predictions = expand_struct(
        evidence.join(host_stats, "host", "left"),
        when(has_evidence, let(posterior, build_prediction)),
    )
    text_lang = when(has_text, argmax_language(col("votes"))).alias("text_lang")
    return predictions.select(
        "page_id", "lang", "confidence", text_lang, "declared_lang", "host"
    )


def _extract_evidence(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract each page's host, declared language, text ``log_likelihoods`` and their softmax, ``votes``.

    ``votes`` is all zeros when the text is equally likely in every language.
    """
    broadcast_profiles = BroadcastModel(pages.sparkSession, profiles)

    @arrow_udf("array<double>")
    def text_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            for chunk in chunk_texts(html):
                texts = pa.array(
                    map(visible_text, html[chunk].to_pylist()), pa.string()
                )
                yield pa.array(
                    list(broadcast_profiles.value.log_likelihoods(texts)),
                    pa.list_(pa.float64()),
                )

    html = sanitize_text("html")
    log_likelihoods = col("log_likelihoods")
    evidence = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_declared_language(html).alias("declared_lang"),
        text_likelihoods(html).alias("log_likelihoods"),
    )
    zero_votes = array_repeat(lit(0.0), len(profiles.languages))
    votes = when(
        array_max(log_likelihoods) > array_min(log_likelihoods),
        _softmax(log_likelihoods),
    ).otherwise(zero_votes)
    return materialize_sized(evidence.withColumn("votes", votes))


def _compute_crawl_statistics(
    evidence: DataFrame, num_languages: int, prior_pages: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate P(language) and P(declared | language); row 0 of the latter is all ones, for no declaration."""
    votes = np.zeros((num_languages + 1, num_languages))
    for declared_index, vote_sums in (
        evidence.groupBy("declared")
        .agg(_sum_elementwise("votes", num_languages))
        .collect()
    ):
        votes[declared_index] = vote_sums
    declaration_prior = (
        DECLARED_TRUST * np.eye(num_languages) + (1 - DECLARED_TRUST) / num_languages
    )
    declaration_counts = votes[1:] + prior_pages * declaration_prior
    language_counts = votes.sum(axis=0) + prior_pages / num_languages
    return language_counts / language_counts.sum(), np.vstack(
        [np.ones(num_languages), declaration_counts / declaration_counts.sum(axis=0)]
    )


def _compute_host_statistics(
    evidence: DataFrame,
    languages: Sequence[str],
    global_prior: np.ndarray,
    prior_pages: float,
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``domain_prior`` estimated from the other hosts."""

    def sum_votes(
        df: DataFrame, votes_col: str, output_col: str, *keys: Column | str
    ) -> DataFrame:
        return materialize_sized(
            df.groupBy(*keys).agg(
                _sum_elementwise(votes_col, len(languages)).alias(output_col)
            )
        )

    hosts = sum_votes(
        evidence.filter("host IS NOT NULL"), "votes", "host_votes", "host"
    )
    hosts = hosts.withColumns(
        {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
    )
    domains = sum_votes(hosts, "host_votes", "domain_votes", "domain", "suffix")
    suffixes = sum_votes(domains, "domain_votes", "suffix_votes", "suffix")

    lang_index_by_suffix = {
        suffix: index
        for index, lang in enumerate(languages)
        for suffix in COUNTRY_SUFFIXES.get(lang, "").split()
    }
    country_lang_index = map_from_arrays(
        lit(list(lang_index_by_suffix)).cast("array<string>"),
        lit(list(lang_index_by_suffix.values())).cast("array<int>"),
    )[col("suffix")]
    base_prior = transform(
        _array_literal(global_prior),
        lambda prob, index: coalesce(
            (1 - SUFFIX_TRUST) * prob
            + SUFFIX_TRUST * (index == country_lang_index).cast("double"),
            prob,
        ),
    )
    suffix_prior = _smooth_leave_one_out(
        col("suffix_votes"), col("domain_votes"), base_prior, prior_pages
    )
    domain_prior = _smooth_leave_one_out(
        col("domain_votes"), col("host_votes"), suffix_prior, prior_pages
    )
    hierarchy = hosts.join(domains, ["domain", "suffix"]).join(suffixes, "suffix")
    return materialize_sized(
        hierarchy.select("host", "host_votes", domain_prior.alias("domain_prior"))
    )


def _smooth_leave_one_out(
    votes: Column, own_votes: Column, prior: Column, prior_pages: float
) -> Column:
    """Subtract ``own_votes`` from ``votes``, add ``prior`` weighted by ``prior_pages``, and normalize."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return to_proportions(
        zip_with(other_votes, prior, lambda count, prob: count + prior_pages * prob)
    )


def _softmax(scores: Column) -> Column:
    def shifted_exp(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )

    return to_proportions(let(scores, shifted_exp))


def _sum_elementwise(array_col: str, length: int) -> Column:
    return array(*(F.sum(col(array_col)[index]) for index in range(length)))


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<double>")
