"""Tests for language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, expr

from loadwright.llm import queries
from loadwright.llm.language_id import identify_languages
from loadwright.llm.language_profiles import train_profiles
from loadwright.llm.tables import read_corpus_table
from loadwright.llm.web_pages import (
    extract_domain,
    extract_host,
    extract_tld,
    visible_text,
)
from loadwright.workspace import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, make_document, prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def profiles(spark):
    docs = [
        make_document(0, prose(0, 3_000, lang), lang) for lang in ("de", "en", "fr")
    ]
    return train_profiles(create_local_df(spark, docs, DOCUMENT_SCHEMA))


def make_page(text: str, declared_lang: str | None = None) -> str:
    return f'<html lang="{declared_lang}"><p>{text}' if declared_lang else f"<p>{text}"


def test_classifies_held_out_documents_from_text_only(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    pages = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang AS page_id", "string(NULL) AS url", "text AS html"
    )
    predictions = identify_languages(
        pages, train_profiles(docs.filter("doc_id % 2 = 0"))
    )
    assert predictions.agg(avg(expr("int(lang <=> page_id)"))).first()[0] >= 0.98


def test_query_assigns_a_language_to_every_page(spark, small_dir):
    predictions = queries.page_languages(spark, small_dir).collect()
    assert len(predictions) == read_corpus_table(spark, small_dir, "pages").count()
    assert sum(row.lang == row.declared_lang for row in predictions) >= 0.95 * len(
        predictions
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(frame, profiles):
    crawl = [
        (0, "http://shop.example.com/", make_page(prose(seed, 30, "fr"), "fr"))
        for seed in range(30)
    ]
    crawl += [
        (0, "http://news.example.com/", make_page(prose(seed, 30, "de"), "de"))
        for seed in range(12)
    ]
    crawl += [
        (0, f"http://site{seed}.com/", make_page(prose(seed, 30), "en"))
        for seed in range(60)
    ]
    cases = [
        ("http://shop.example.com/a", make_page(prose(99, 30, "de"), "fr"), "de"),
        ("http://site1.com/b", make_page("123", "FR-ca"), "fr"),
        ("http://NEWS.example.com:8080/c", make_page("123"), "de"),
        ("http://new.example.com/d", make_page("123"), "fr"),
        ("http://example.de/e", make_page("123"), "de"),
        ("http://example.test/f", make_page("123"), "en"),
    ]
    case_pages = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases, start=1)
    ]
    predictions = (
        identify_languages(frame(PAGE_SCHEMA, *crawl, *case_pages), profiles)
        .filter("page_id > 0")
        .orderBy("page_id")
    )
    assert [row.lang for row in predictions.collect()] == [lang for *_, lang in cases]


def test_handles_edge_case_pages_and_empty_input(frame, profiles, with_clashes):
    german_page = (3, "not an address", make_page(prose(1, 50_000, "de"), "zz"))
    pages = [
        (None, None, None),
        (1, None, ""),
        (2, "", make_page("", "fr")),
        german_page,
        german_page,
        (4, None, "<" * 50_000),
    ]
    predictions = identify_languages(
        with_clashes(frame(PAGE_SCHEMA, *pages)), profiles
    ).select("page_id", "lang")
    assert_same_rows(
        predictions,
        [(None, None), (1, None), (2, "fr"), (3, "de"), (3, "de"), (4, None)],
    )
    assert identify_languages(frame(PAGE_SCHEMA), profiles).isEmpty()


def test_tie_resolves_to_first_language(frame, profiles):
    predictions = identify_languages(
        frame(PAGE_SCHEMA, (1, "example.com", "")), profiles
    ).select("lang", "confidence")
    assert_same_rows(predictions, [("de", 1 / 3)])


def test_trains_profiles_on_edge_case_documents_and_empty_input(documents, frame):
    assert train_profiles(documents(*EDGE_CASE_DOCUMENTS)).languages == ("en", "xx")
    predictions = identify_languages(
        frame(PAGE_SCHEMA, (1, "example.de", "text")), train_profiles(documents())
    )
    assert_same_rows(predictions.select("page_id", "lang"), [(1, None)])


def test_extracts_host_domain_and_tld_from_urls(frame):
    urls = {
        "https://user:pw@A.Shop.co.uk.:80/x?y": ("a.shop.co.uk", "shop.co.uk", "uk"),
        "example.org:8080/path": ("example.org", "example.org", "org"),
        "http://192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
    }
    host = extract_host(col("url"))
    assert_same_rows(
        frame("url string", *zip(urls)).select(
            host, extract_domain(host), extract_tld(host)
        ),
        urls.values(),
    )


def test_visible_text_excludes_scripts_comments_and_boilerplate():
    markup = '<script>a="</p>"</script><nav>menu<h1>Caf&eacute;</h1><!-- x --><p>open<footer>legal'
    assert visible_text(markup).split() == ["Café", "open"]
