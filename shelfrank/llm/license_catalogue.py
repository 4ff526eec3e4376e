"""Reference data for the licence scanner: phrase normalisations, sentence patterns and licence matching rules."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence identifiers that match it. ``?`` marks an optional sentence."""

    license: str
    sentences: str


# Keyword prefilter: a text or sentence with none of these stems is not part of a licence statement.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "as is",
    "liable",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "endorse",
    "advertising",
    "vorbehalten",
    "réservés",
    "reservados",
)

# Equivalent phrases, as (pattern, canonical form). Applied to lowercase words separated by single spaces.
PHRASE_NORMALIZATIONS = (
    (r"licenc(e|ed|es)\b", "licens$1"),
    (r"\b(?:version|ver|v) ?([0-9])", "$1"),
    (r"\b([al]?gpl|mpl|epl)v?([0-9])", "$1 $2"),
    (r"\b([0-9])\.0\b", "$1"),
    (r"\b(?:gnu )?affero (?:gnu )?general public license", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:gnu )?general public license", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bgnu ([al]?gpl)", "$1"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r" as published by the free software foundation", ""),
    (r"\beither ([0-9.]+)(?: of the license)?", "$1"),
    (r"or (?:at your option )?(?:any )?(?:later|newer)(?: version)?", "or later"),
    (r"creative commons", "cc"),
    (r"\bcc (?:zero|cc0)", "cc0"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative)?s?(?: works)?", "nd"),
    (
        r"\b(?:released|distributed|published|provided|available|offered|shared|modify it) under",
        "licensed under",
    ),
    (r"\b(?:subject to|governed by|covered by)", "licensed under"),
    (r"\bspdx license identifier\b", "licensed under"),
    (
        r"licensed under (?:the terms (?:and conditions )?of )?(?:the |an? )?",
        "licensed under ",
    ),
)

# Licences granted by name in one sentence, as (SPDX identifier, normalised name pattern). Most specific first.
NAMED_LICENSES = (
    ("Apache-2.0", r"apache (?:software )?(?:license )?2"),
    *(
        (
            f"{family.upper()}-{float(version)}-{scope}",
            rf"{family} (?:license )?{version.replace('.', '[.]')}{suffix}",
        )
        for family, versions in (
            ("agpl", ["3"]),
            ("lgpl", ["2.1", "2", "3"]),
            ("gpl", ["2", "3"]),
        )
        for version in versions
        for scope, suffix in (("or-later", " or later"), ("only", ""))
    ),
    ("BSD-3-Clause", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSL-1.0", r"(?:boost software license|bsl 1)"),
    *(
        (
            f"CC-{terms.upper().replace(' ', '-')}-{version}.0",
            rf"cc {terms} (?:license )?{version}",
        )
        for terms in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
        for version in (2, 3, 4)
    ),
    ("CC0-1.0", r"cc0"),
    ("EPL-1.0", r"epl 1"),
    ("EPL-2.0", r"epl 2"),
    ("ISC", r"isc"),
    ("MIT", r"(?:mit|expat)"),
    ("MPL-2.0", r"mpl 2"),
    ("Unlicense", r"unlicense"),
    ("Zlib", r"zlib"),
)

# A negated sentence is not treated as a licence grant, even if it names a licence.
NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t|aren t)(?: be| been)? (?:licensed under|in the public domain)"

# Other recognised sentences, as (identifier, pattern matched against the normalised sentence).
SENTENCE_PATTERNS = (
    (
        "MitPermission",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MitNotice",
        r"copyright notice and this permission notice .{0,40}shall be included in all copies",
    ),
    (
        "IscPermission",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "BsdPreamble",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BsdSource",
        r"redistributions? of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BsdBinary",
        r"redistributions? in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BsdAdvertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BsdEndorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZlibPermission",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    (
        "UnlicenseRelease",
        r"free and unencumbered software released into the public domain",
    ),
    (
        "PublicDomain",
        r"(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("AsIs", r"(?:software|program|work) is (?:provided|distributed) .{0,80}\bas is\b"),
    ("NoLiability", r"in no event (?:shall|will) .{0,120}\bliable"),
    ("NoWarranty", r"in the hope that it will be useful but without any warranty"),
    (
        "LicenseCopy",
        r"you (?:may|can|should have) (?:obtain|received) (?:a copy of the|one at)",
    ),
    (
        "SeeLicense",
        r"see the .{0,40}for (?:more details|details|the specific language governing)",
    ),
    (
        "AllRights",
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    ),
    (
        "UnknownGrant",
        r"licensed under .{0,80}\b(?:license|[al]?gpl|cc by)\b|licensed under (?:[al]?gpl|cc by|bsd)\b",
    ),
    ("Copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}|^copyright\b"),
)

# Evaluated in order. Each rule consumes the sentences it matches, so a shorter rule cannot match them again.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "BsdPreamble BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs? NoLiability?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "BsdPreamble BsdSource BsdBinary BsdEndorsement AsIs? NoLiability?",
    ),
    LicenseRule("BSD-2-Clause", "BsdPreamble BsdSource BsdBinary AsIs? NoLiability?"),
    LicenseRule("MIT", "MitPermission MitNotice AsIs? NoLiability?"),
    LicenseRule("MIT-0", "MitPermission AsIs NoLiability?"),
    LicenseRule("ISC", "IscPermission AsIs? NoLiability?"),
    LicenseRule("Zlib", "AsIs NoLiability ZlibPermission"),
    LicenseRule("Unlicense", "UnlicenseRelease"),
    *(LicenseRule(name, f"Grant:{name}") for name, _ in NAMED_LICENSES),
    LicenseRule("LicenseRef-Public-Domain", "PublicDomain"),
    LicenseRule("LicenseRef-Unknown", "UnknownGrant"),
)

# Applied only when no other rule matches the text, since open licences often begin with the same phrases.
FALLBACK_RULES = (
    LicenseRule("LicenseRef-Unknown", "BsdPreamble"),
    LicenseRule("LicenseRef-Unknown", "MitPermission"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "AllRights"),
)

# Permitted-use categories, as (category, licence identifier pattern), ordered from most to least restrictive.
USE_CATEGORY_PATTERNS = (
    ("proprietary", r"All-Rights-Reserved"),
    ("unknown", r"Unknown"),
    ("restricted", r"^CC-BY.*-N[CD]-"),
    ("copyleft", r"GPL-|^[EM]PL-|^CC-BY-SA-"),
    ("permissive", r"^(?:Apache|BSD|BSL|CC-BY|ISC|MIT|Zlib)"),
    ("public_domain", r"^CC0|^Unlicense|Public-Domain"),
)
