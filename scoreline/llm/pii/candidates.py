"""Candidate PII spans and the features used to classify them.

All patterns run in linear time and constant stack depth: they only match from the start of a run of their characters,
and their unbounded group quantifiers are possessive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreline.llm.pii.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32

# Context keywords that indicate each kind of PII, or a non-PII number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|inet6?|host|server|client|address|adresse|gateway",
    "card": "card|visa|mastercard|amex|cc|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|tél|téléphone|teléfono|móvil",
}
NON_PII_KEYWORDS = "order|invoice|isbn|ean|version|build|ref|reference|serial|tracking|ticket|id|total|price|sum|page|date"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10 for up to 19 digits. A valid number gives 0."""

    def add_digit(acc: Column, position: Column) -> Column:
        weighted = (
            F.ascii(F.substr(F.lpad(digits, 19, "0"), position, F.lit(1))) - ord("0")
        ) * (2 - position % 2)
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), add_digit) % 10


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
    )


def _is_ip_address(value: Column) -> Column:
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9])"
    return value.rlike(rf"^(?>{octet})(?:\[?\.\]?(?>{octet})){{3}}$")


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidates for one ``kind`` of PII.

    sign: a cheaper prefilter regex that matches every text that ``pattern`` matches.
    proof: an optional validator. Matches that pass are marked certain and those that fail are dropped. Without a
        validator, matches are scored by the model.
    """

    kind: str
    pattern: str
    sign: str
    proof: Callable[[Column], Column] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ ?|@ ?)"
_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) |\.)"
_DIGIT = "[0-9]"
_YEAR = r"(?:19|20)\d\d"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "@",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT, _is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGIT, _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    # Obfuscated email addresses: name [at] host [dot] org.
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}{_LABEL}{{1,63}}+(?:{_DOT}{_LABEL}{{1,63}}+){{1,5}}+",
        r"[ @\[({](?:(?<=@)|(?i:at[\])}]|dot |at [a-z0-9-]++ ?[.\[({]\S))",
    ),
    # IPv6 and defanged IPv4 addresses (dots in brackets).
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])", ":"
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}+(?:\[?\.\]?[0-9]{1,3}+){3}(?![0-9])", _DIGIT
    ),
    # Card numbers with any separator, including those next to other numbers.
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:\d{9,15}|([ ./-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
        _DIGIT,
    ),
    # North American phone numbers, then any short sequence of digit groups.
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        _DIGIT,
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9(+][0-9 ()./-]{6})(?<![0-9])\+?(?:[0-9]{1,4}[ .-]?)?(?:\([0-9]{1,5}\)[ .-]?)?"
        r"[0-9]{2,10}(?:[ ./-][0-9]{2,8}){0,4}(?![0-9])",
        _DIGIT,
    ),
)


def _extract_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Extract one generator's candidate spans with their offsets and context.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_spans(matches_and_gaps: Column) -> Column:
        matches = matches_and_gaps["values"]
        gaps = matches_and_gaps["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                F.lit(generator.proof is not None).alias("is_certain"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, generator.pattern))
        return let(F.struct(matches.alias("values"), gaps.alias("gaps")), build_spans)

    spans = let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)
    return (
        F.filter(spans, lambda span: generator.proof(span["value"]))
        if generator.proof
        else spans
    )


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, which may overlap. ``start`` and ``end`` are code point offsets."""
    prefilters = list(dict.fromkeys(gen.sign for gen in CANDIDATE_GENERATORS))
    prefiltered_texts = F.array(
        *(F.when(text.rlike(prefilter), text).otherwise("") for prefilter in prefilters)
    )
    return let(
        prefiltered_texts,
        lambda texts: F.concat(
            *(
                _extract_candidates(texts[prefilters.index(gen.sign)], gen)
                for gen in CANDIDATE_GENERATORS
            )
        ),
    )


def features(candidate: Column) -> Column:
    """Return a struct of small counts and flags describing a candidate's format and context."""
    value, before, after, kind = (
        candidate[field] for field in ("value", "before", "after", "kind")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def match_length(pattern: str) -> Column:
        return F.length(F.regexp_extract(value, pattern, 0))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\b\W*(?:\w+\W+){{0,2}}$")

    feature_columns = {
        **{f"is_{name}": kind == index for index, name in enumerate(KINDS)},
        "length": F.length(value),
        "n_digits": count_matches("[0-9]"),
        "n_groups": count_matches("[0-9]+"),
        "first_group": match_length("[0-9]+"),
        "last_group": match_length("[0-9]+$"),
        "leading_zeros": F.length(F.regexp_extract(value, r"^\(?(0*)", 1)),
        "n_dots": count_matches(r"\."),
        "n_dashes": count_matches("-"),
        "n_blanks": count_matches(" "),
        "n_colons": count_matches(":"),
        "has_brackets": value.rlike(r"[\[({]"),
        "has_plus": value.startswith("+"),
        "has_at_sign": value.contains("@"),
        "spells_dot": value.rlike(r"(?i)\bdot\b"),
        "skips_groups": value.contains("::"),
        "ends_in_domain": value.rlike(
            r"(?i)\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$"
        ),
        "begins_like_card": value.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
        "passes_luhn": _is_card_number(value),
        "is_ip_address": _is_ip_address(value),
        "holds_date": value.rlike(
            rf"^{_YEAR}[ ./-](?:[01]\d|{_YEAR})\b|^[0-3]?\d[./-][0-3]?\d[./-]{_YEAR}"
        ),
        "own_cue": F.array(*(is_preceded_by(CONTEXT_KEYWORDS[name]) for name in KINDS))[
            kind
        ],
        "other_cue": is_preceded_by(NON_PII_KEYWORDS),
        "is_amount": before.rlike("[$€£#] ?$")
        | after.rlike("^ ?(?:[%$€£]|(?:EUR|USD|kg|km|people|bytes)\\b)"),
        "glued_left": before.rlike(r"\w[./_-]?$"),
        "glued_right": after.rlike(r"^[.,:/_-]?\w"),
    }
    return F.struct(
        *(feature.cast("int").alias(name) for name, feature in feature_columns.items())
    )
