"""Sentence-based license detection (German, Manabe and Inoue, 2010), using only built-in Spark expressions."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.planning import with_optimizer_barrier
from shelfrank.llm import license_catalogue as catalogue
from shelfrank.llm.corpus import texts

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:/?\*++/?|//++|#++|--++|;++|%++)"
_SENTENCE_END = (
    r"(?<!\b[vV]|\b[vV]er|\bInc|\bLtd)[.!?]\s"
    r"|(?<=\bmet):\s"
    r"|\n[ \t\r]*+\n"
    r"|\n(?=[ \t]*+(?:Copyright|SPDX|Licen[sc]e:|Licensed|Released|All [rR]ights|Permission|Redistribution))"
)
# Separates multiple licenses in one sentence, as in "MIT or Apache-2.0".
_CONJUNCTION_PATTERN = r" (?:and or|or|and) (?!later)(?:under )?(?:the )?"
_GRANT_PREFIX = "licensed under "
# Expand meaningful symbols to words. Collapse all other punctuation to one space, except dots in version numbers.
_PUNCTUATION_REPLACEMENTS = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"^\s*+licen[sc]e *+:", _GRANT_PREFIX),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\pL\pN.]+", " "),
    ("^ | $", ""),
)


def scan_licenses(
    documents: DataFrame, rules: Sequence[catalogue.LicenseRule] = catalogue.RULES
) -> DataFrame:
    """Return doc_id, ``licenses`` (sorted SPDX identifiers), their most restrictive ``use``, and ``sentence_ids``.

    The full text is split into sentences. Those containing legal terms are normalized and mapped to the IDs of
    known license sentences; the ID sequence is then matched against ``rules`` in order. The job is a single
    projection with no shuffle, and texts without legal terms short-circuit after one regex scan.

    Null, empty or unlicensed texts get no licenses and a ``use`` of ``none``. Licenses are deduplicated per row.
    Every input row produces an output row, even if its ID is null or duplicated. Other columns are ignored.
    """
    text = F.col("text")
    sentences = F.split(
        F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, ""), _SENTENCE_END
    )
    legal_sentences = F.when(
        _has_legal_stem(text), F.filter(sentences, _has_legal_stem)
    ).otherwise(F.array())
    steps = (
        ("sentences", F.transform(legal_sentences, _normalize_sentence)),
        ("sentence_ids", F.flatten(F.transform("sentences", _classify_sentence))),
        (
            "licenses",
            F.when(
                F.size("sentence_ids") > 0, _match_rules(F.col("sentence_ids"), rules)
            ).otherwise(F.array()),
        ),
    )
    scanned_df = texts(documents)
    for name, expr in steps:
        scanned_df = scanned_df.withColumn(name, with_optimizer_barrier(expr))
    use_cases = [
        F.when(F.exists("licenses", _regex_predicate(pattern)), use)
        for use, pattern in catalogue.USE_CATEGORY_PATTERNS
    ]
    default_use = F.when(F.size("licenses") > 0, "unknown").otherwise("none")
    return scanned_df.select(
        "doc_id",
        "licenses",
        F.coalesce(*use_cases, default_use).alias("use"),
        "sentence_ids",
    )


def _has_legal_stem(text: Column) -> Column:
    """Check for a legal word stem. A first-letter lookahead skips the full alternation at most positions."""
    stems = catalogue.LEGAL_STEMS
    initials = "".join(
        sorted({letter for stem in stems for letter in (stem[0], stem[0].upper())})
    )
    stem_pattern = "|".join(stem.replace(" ", r"[\s-]+") for stem in stems)
    return text.rlike(f"(?=[{initials}])(?iu:{stem_pattern})")


def _normalize_sentence(sentence: Column) -> Column:
    """Normalize a sentence to lowercase, space-separated words and version numbers with canonical phrasing."""
    normalized = F.lower(sentence)
    for pattern, replacement in (
        *_PUNCTUATION_REPLACEMENTS,
        *catalogue.PHRASE_NORMALIZATIONS,
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized


def _classify_sentence(sentence: Column) -> Column:
    """Return a grant ID per named license, else the first matching sentence ID, if any. Negations yield ``Denial``."""

    def match_grant(clause: Column) -> Column:
        licenses = catalogue.NAMED_LICENSES
        return F.coalesce(
            *(
                F.when(clause.rlike(f"^{pattern}(?: |$)"), f"Grant:{name}")
                for name, pattern in licenses
            )
        )

    grant_text = F.regexp_extract(sentence, f"{_GRANT_PREFIX}(.*)", 1)
    grant_ids = F.array_compact(
        F.transform(
            F.split(grant_text, f"{_CONJUNCTION_PATTERN}|{_GRANT_PREFIX}"), match_grant
        )
    )
    known_id = F.coalesce(
        *(
            F.when(sentence.rlike(pattern), name)
            for name, pattern in catalogue.SENTENCE_PATTERNS
        )
    )
    matches = _bind_once(
        grant_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(
            F.array_compact(F.array(known_id))
        ),
    )
    return F.when(
        sentence.rlike(catalogue.NEGATION_PATTERN), F.array(F.lit("Denial"))
    ).otherwise(matches)


def _match_rules(
    sentence_ids: Column, rules: Sequence[catalogue.LicenseRule]
) -> Column:
    """Apply the rules in order and return the matched licenses. Each rule consumes the sentence IDs it matches."""
    ordered_rules = [
        *((rule, False) for rule in rules),
        *((rule, True) for rule in catalogue.FALLBACK_RULES),
    ]
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("name"),
                F.lit(_rule_to_regex(rule)).alias("ids"),
                F.lit(is_fallback).alias("last"),
            )
            for rule, is_fallback in ordered_rules
        )
    )

    def build_state(remaining_ids: Column, licenses: Column) -> Column:
        return F.struct(remaining_ids.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        applies = (~rule["last"] | (F.size(acc["found"]) == 0)) & F.regexp_like(
            acc["rest"], rule["ids"]
        )
        remaining_ids = F.regexp_replace(acc["rest"], rule["ids"], F.lit("<>"))
        return F.when(
            applies,
            build_state(remaining_ids, F.array_append(acc["found"], rule["name"])),
        ).otherwise(acc)

    initial = build_state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        F.array().cast("array<string>"),
    )
    return F.array_sort(
        F.array_distinct(F.aggregate(rule_array, initial, apply_rule)["found"])
    )


def _rule_to_regex(rule: catalogue.LicenseRule) -> str:
    names = rule.sentences.split()
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' if name.endswith('?') else ''}"
        for name in names
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), func)[0]


def _regex_predicate(pattern: str) -> Callable[[Column], Column]:
    return lambda name: name.rlike(pattern)
