"""Extract language signals from a raw web page: its visible text, declared language and URL."""

import html
import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, rtrim

# Elements with no visible text. An unclosed element or comment extends to the end of the page.
_NON_TEXT_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
# An unclosed boilerplate element ends where the next content element begins.
_BOILERPLATE = re.compile(
    r"<(nav|footer|aside)\b.*?(?:</\1\s*>|(?=<(?:main|article|section|h1)\b)|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(r"<[^<>]*>")

_LANGUAGE_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Matches one label plus either a country-code second-level domain, as in shop.co.uk, or the TLD.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*))$"


def visible_text(markup: str) -> str:
    """Extract the page text, stripping scripts, styles, comments, navigation, sidebars, footers and tags."""
    return html.unescape(
        _TAG.sub(" ", _BOILERPLATE.sub(" ", _NON_TEXT_MARKUP.sub(" ", markup)))
    )


def extract_declared_language(markup: Column) -> Column:
    """Return the primary language subtag from the ``html`` element, else a content-language ``meta``, else null."""
    matches = (
        nullif(regexp_extract(markup, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATIONS
    )
    return lower(coalesce(*matches))


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname, or null if there is none."""
    return nullif(rtrim(lower(regexp_extract(url, _HOST, 1)), lit(".")), lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain. IP addresses and single-label hosts are returned unchanged."""
    return coalesce(nullif(regexp_extract(host, _DOMAIN, 1), lit("")), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string if there is none."""
    return regexp_extract(host, r"\.([^.0-9][^.]*)$", 1)
