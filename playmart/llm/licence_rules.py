"""Regex patterns for licence notice sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with "licence" replaced by "license", and with punctuation collapsed
to a single space, except for dots in version numbers. Licences are named by their SPDX identifiers.
"""

# Pre-filter: a sentence must contain one of these keywords to be considered part of a notice.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "advertising materials",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT_PATTERN = (
    "(?:under|subject to|governed by|covered by|^license|^spdx license identifier)"
)
_GRANT_PREFIX_PATTERN = f"{_GRANT_PATTERN} (?:the terms of )?(?:the |an? )?"
_VERSION_PATTERN = r"(?:version |v ?)?"
_CC_PATTERN = r"(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*)",
}
# Longer names first, since the first pattern that matches wins.
_CC_VARIANTS = (("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ())
_GNU_FAMILIES = {
    "AGPL": "(?:gnu affero general public license|(?:gnu )?agpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)",
    "GPL": "(?:gnu general public license|(?:gnu )?gpl)",
    "GFDL": "(?:gnu free documentation license|gfdl)",
}
_GNU_VERSION_PATTERN = r"(?:[a-z ]{0,80} version | ?v ?| )"


def _build_gnu_patterns(family: str, name_pattern: str) -> list[tuple[str, str]]:
    version_patterns = {
        "$1": rf"{_GNU_VERSION_PATTERN}(\d\.\d)\b",
        "$1.0": rf"{_GNU_VERSION_PATTERN}(\d)\b",
    }
    scope_patterns = {"or-later": r".{0,60}\blater\b", "only": ""}
    versioned_patterns = [
        (
            f"grant={family}-{version}-{scope}",
            f"{_GRANT_PREFIX_PATTERN}{name_pattern}{version_pattern}{scope_pattern}",
        )
        for version, version_pattern in version_patterns.items()
        for scope, scope_pattern in scope_patterns.items()
    ]
    return [
        *versioned_patterns,
        (f"grant={family}", rf"{_GRANT_PREFIX_PATTERN}{name_pattern}\b"),
    ]


def _build_creative_commons_patterns(terms: tuple[str, ...]) -> list[tuple[str, str]]:
    name = "-".join(["CC-BY", *terms])
    pattern = " ".join([rf"\b{_CC_PATTERN}", *(_CC_TERMS[term] for term in terms)])
    return [
        (f"grant={name}-$1", rf"{pattern} (?:license )?{_VERSION_PATTERN}(\d\.\d)"),
        (f"grant={name}", rf"{pattern}\b"),
    ]


# (sentence ID, regex) pairs. An ID may reference the regex's capture groups. The first match wins.
SENTENCE_PATTERNS = [
    (
        "denial",
        r"\b(?:not|never|no longer|isn t|aren t) (?:be )?(?:licensed|released|distributed|available|covered)\b",
    ),
    (
        "apache_compliance",
        r"may not use this file except in compliance with the license",
    ),
    ("apache_copy", r"may obtain a copy of the license at"),
    ("apache_as_is", r"distributed under the license is distributed on an as is basis"),
    ("apache_see", r"see the license for the specific language governing permissions"),
    (
        "mit_permission",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        r"above copyright notice and this permission notice .{0,40}shall be included in all copies",
    ),
    (
        "boost_permission",
        r"permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc_permission",
        r"permission to use copy modify and (?:or )?distribute this software .{0,60}granted provided",
    ),
    (
        "free_permission",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    (
        "zlib_permission",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    (
        "bsd_permission",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd_source",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd_binary",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd_endorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    ("as_is", r"software is provided (?:by .{0,80})?as is\b"),
    (
        "gnu_no_warranty",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    ("gnu_see", r"see the gnu .{0,40}license for more details"),
    ("gnu_copy", r"should have received a copy of the gnu"),
    *(
        entry
        for family, name_pattern in _GNU_FAMILIES.items()
        for entry in _build_gnu_patterns(family, name_pattern)
    ),
    *(
        entry
        for terms in _CC_VARIANTS
        for entry in _build_creative_commons_patterns(terms)
    ),
    (
        "grant=Apache-$1",
        rf"{_GRANT_PREFIX_PATTERN}apache (?:software )?(?:license )?{_VERSION_PATTERN}(\d\.\d)",
    ),
    (
        "grant=MPL-$1",
        rf"{_GRANT_PREFIX_PATTERN}(?:mozilla public license|mpl) {_VERSION_PATTERN}(\d\.\d)",
    ),
    (
        "grant=EPL-$1",
        rf"{_GRANT_PREFIX_PATTERN}(?:eclipse public license|epl) {_VERSION_PATTERN}(\d\.\d)",
    ),
    (
        "grant=BSD-$1$2-Clause",
        rf"{_GRANT_PREFIX_PATTERN}(?:bsd ([234]) clause|([234]) clause bsd)",
    ),
    (
        "grant=MIT",
        rf"{_GRANT_PREFIX_PATTERN}mit(?: license|$)|^(?:the )?mit license(?: mit)?$",
    ),
    ("grant=ISC", rf"{_GRANT_PREFIX_PATTERN}isc(?: license|$)"),
    ("grant=BSL-1.0", rf"{_GRANT_PREFIX_PATTERN}(?:boost software license|bsl 1\.0)"),
    ("grant=CC0-1.0", r"\bcc0\b|creative commons zero"),
    (
        "grant=Unlicense",
        rf"free and unencumbered software released into the public domain|{_GRANT_PREFIX_PATTERN}unlicense\b",
    ),
    (
        "public_domain",
        r"(?:released|placed|dedicated|work is|file is) (?:in|into|to) the public domain",
    ),
    ("rights_reserved", r"\ball rights reserved\b"),
    ("copyright", r"^(?:copyright|©) "),
]

# (licence, sentence ID sequence) pairs. Each ID is a regex, and a trailing `?` makes it optional. Rules are applied
# in order and consume the sentences they match. This stops BSD-4-Clause from also matching as BSD-2-Clause, and
# stops an "All rights reserved" line at the top of a licence from being reported as a separate restriction.
_RULE_PREFIX = "rights_reserved? copyright?"
RULES = [
    (
        "BSD-4-Clause",
        f"{_RULE_PREFIX} bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    (
        "BSD-3-Clause",
        f"{_RULE_PREFIX} bsd_permission bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    ("BSD-2-Clause", f"{_RULE_PREFIX} bsd_permission bsd_source bsd_binary as_is?"),
    ("MIT", f"{_RULE_PREFIX} mit_permission mit_notice as_is?"),
    ("MIT-0", f"{_RULE_PREFIX} mit_permission as_is"),
    ("BSL-1.0", f"{_RULE_PREFIX} boost_permission"),
    ("ISC", f"{_RULE_PREFIX} isc_permission as_is?"),
    ("0BSD", f"{_RULE_PREFIX} free_permission as_is"),
    ("Zlib", f"{_RULE_PREFIX} as_is zlib_permission"),
    (
        "$1",
        f"{_RULE_PREFIX} grant=(Apache-\\S+) apache_compliance apache_copy? apache_as_is? apache_see?",
    ),
    ("$1", f"{_RULE_PREFIX} grant=(\\S*GPL\\S*) gnu_no_warranty gnu_see? gnu_copy?"),
    ("$1", f"{_RULE_PREFIX} grant=(\\S+)"),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "rights_reserved"),
]
