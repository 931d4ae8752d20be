"""Patterns for known license sentences, and rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercased, with the US spelling "license", and with punctuation
replaced by single spaces. For example, "Apache License, Version 2.0." becomes "apache license version 2 0".
"""

from dataclasses import dataclass

# License usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "permissive",
    "unknown",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Prefilter: only sentences containing one of these substrings are classified.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "right",
    "permi",
    "distribut",
    "releas",
    "publi",
    "under",
    "warrant",
    "acknowledg",
)

# Flags a sentence that matches no known pattern as stating unknown license terms.
UNKNOWN_LICENSE_PATTERN = (
    r"licensed (under|to)|under (\w+ ){0,8}license|spdx license identifier"
)

_NOT_NEGATED = r"(?<!not )(?<!never )(?<!no longer )"
_GRANT = (
    rf"({_NOT_NEGATED}(licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|subject to the terms of|governed by|spdx license identifier|(?<=^ )license) (\w+ ){0,12}?"
)
_GNU_PATTERNS = {
    "GPL": r"(?<!lesser )(?<!library )(?<!affero )(general public license|gpl)",
    "LGPL": r"((lesser|library) (general public license|gpl)|lgpl)",
    "AGPL": r"(affero (general public license|gpl)|agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_VERSIONS = ("1.0", "1.1", "2.0", "2.1", "2.5", "3.0", "4.0")

_CC_TERMS = {
    "NC": "(nc|non ?commercial)",
    "SA": "(sa|share ?alike)",
    "ND": r"(nd|no ?deriv\w*)",
}
_CC_USAGE_CATEGORIES = {
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC-ND": "non_commercial",
    "CC-BY-NC": "non_commercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


@dataclass(frozen=True)
class LicenseRule:
    """Maps consecutive sentence IDs (``sentences``) to a ``license``, named by its SPDX identifier if it has one."""

    license: str
    use: str
    sentences: tuple[str, ...]


def _cc_notice_pattern(license_name: str) -> str:
    terms = "".join(f" {_CC_TERMS[term]}" for term in license_name.split("-")[2:])
    any_term = "|".join(_CC_TERMS.values())
    return rf"{_GRANT}(cc by|creative commons attribution){terms}(?! ({any_term}) )"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}( 0)?(?! \d )" if minor == "0" else f"{major} {minor}"
    prefixes = r"version|v|license|[al]?gpl|mpl|epl|apache|by|nc|sa|nd|attribution|\w*commercial|\w*alike|\w*deriv\w*"
    return rf"({prefixes}) {digits}"


# A sentence is tagged with the ID of every pattern it matches, in this order.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c )?\d{4}",
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "copyright notice and this permission notice (\\w+ ){0,5}shall be included in all copies",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without",
    "isc_condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": rf"{_NOT_NEGATED}(released|placed|dedicated) (in|into|to) the public domain",
    "mit_notice": rf"{_GRANT}(mit|expat)",
    "isc_notice": rf"{_GRANT}isc",
    "bsd3_notice": rf"{_GRANT}(bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd2_notice": rf"{_GRANT}(bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_notice": rf"{_GRANT}bsd",
    "apache_notice": rf"{_GRANT}apache",
    "mpl_notice": rf"{_GRANT}(mozilla public license|mpl)",
    "epl_notice": rf"{_GRANT}(eclipse public license|epl)",
    "cc0_notice": rf"{_GRANT}(cc 0|creative commons zero)",
    **{
        f"{name.lower().replace('-', '_')}_notice": _cc_notice_pattern(name)
        for name in _CC_USAGE_CATEGORIES
    },
    **{
        f"{name.lower()}_notice": _GRANT + pattern
        for name, pattern in _GNU_PATTERNS.items()
    },
    **{
        f"version_{version.replace('.', '_')}": _version_pattern(version)
        for version in _VERSIONS
    },
    "or_later": "or (at your option )?(any )?later",
    "as_is": r"(provided|distributed on an) (\w+ ){0,8}as is",
}

# These IDs only count when the same sentence also matches a non-qualifier pattern.
QUALIFIERS = frozenset(
    name
    for name in SENTENCE_PATTERNS
    if name.startswith("version_") or name == "or_later"
)


def _build_versioned_rules(
    family: str, usage: str, versions: tuple[str, ...]
) -> list[LicenseRule]:
    """Build rules for each version of a license, followed by a catch-all for unversioned notices."""
    notice_id = f"{family.lower().replace('-', '_')}_notice"
    rules = []
    for version in versions:
        sentence_ids = (notice_id, f"version_{version.replace('.', '_')}")
        if family in _GNU_PATTERNS:
            rules.append(
                LicenseRule(
                    f"{family}-{version}-or-later", usage, (*sentence_ids, "or_later")
                )
            )
        rules.append(
            LicenseRule(
                f"{family}-{version}" + "-only" * (family in _GNU_PATTERNS),
                usage,
                sentence_ids,
            )
        )
    return [*rules, LicenseRule(family, usage, (notice_id,))]


# Rules are applied in order, and each consumes the sentence IDs it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_condition")),
    LicenseRule("0BSD", "permissive", ("isc_grant",)),
    LicenseRule("BSL-1.0", "permissive", ("boost_grant",)),
    LicenseRule("Zlib", "permissive", ("zlib_grant",)),
    LicenseRule("Unlicense", "permissive", ("unlicense_grant", "public_domain")),
    LicenseRule("Public-Domain", "permissive", ("public_domain",)),
    LicenseRule("MIT", "permissive", ("mit_notice",)),
    LicenseRule("ISC", "permissive", ("isc_notice",)),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd3_notice", "bsd_notice")),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd2_notice", "bsd_notice")),
    LicenseRule("BSD", "permissive", ("bsd_notice",)),
    LicenseRule("CC0-1.0", "permissive", ("cc0_notice",)),
    *(
        rule
        for name, versions in _GNU_VERSIONS.items()
        for rule in _build_versioned_rules(name, "copyleft", versions)
    ),
    *(
        rule
        for name, usage in _CC_USAGE_CATEGORIES.items()
        for rule in _build_versioned_rules(name, usage, ("2.0", "2.5", "3.0", "4.0"))
    ),
    *_build_versioned_rules("Apache", "permissive", ("1.1", "2.0")),
    *_build_versioned_rules("MPL", "copyleft", ("1.1", "2.0")),
    *_build_versioned_rules("EPL", "copyleft", ("1.0", "2.0")),
)

# Applied only if no rule above matches, because many open licenses start with "All rights reserved".
FALLBACK_RULES = (
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
    *(
        LicenseRule("Unknown", "unknown", (name,))
        for name in ("unknown_terms", "mit_grant", "bsd_grant")
    ),
)
