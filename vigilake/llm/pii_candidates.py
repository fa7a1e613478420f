"""Candidate span generation and feature extraction for the PII classifier.

Every pattern runs in time linear in the text and without recursion: quantifiers are possessive or
bounded, and a lookbehind keeps a failed match from being retried inside the same run of characters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.functions.logic import is_true
from vigilake.llm.expressions import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account")

_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 63
_BOUNDARY_TEMPLATE = r"(?<![0-9A-Za-z]){}(?![0-9A-Za-z])"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled).try_cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.length(digits).between(12, 19) & (luhn_remainder(digits) == 0)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: is_true(octet.try_cast("int") <= 255)
    )


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates by matching `pattern` in texts that pass the prefilter named by `sign`.

    Matches that satisfy `certain` are always treated as PII. Other matches are scored by the model
    if they satisfy `plausible`.
    """

    kind: str
    sign: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)
    plausible: Callable[[Column], Column] = lambda value: F.length(value) <= 128


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_is_ip
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        _digit_count_between(12, 19),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=_digit_count_between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "spelled",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at | ?@ ?)[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,4}",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        _BOUNDARY_TEMPLATE.format(r"(?<!:)(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}"),
    ),
    CandidateGenerator(
        "card",
        "digit",
        _BOUNDARY_TEMPLATE.format(
            r"[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        ),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        _BOUNDARY_TEMPLATE.format(
            r"(?=[+(0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)[ .-]?)?"
            r"[0-9]{1,12}+(?:[ ./-][0-9]{2,8}+){0,4}"
        ),
        plausible=_digit_count_between(7, 15),
    ),
    CandidateGenerator(
        "national_id",
        "digit",
        _BOUNDARY_TEMPLATE.format(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    ),
    CandidateGenerator(
        "bank_account",
        "digit",
        _BOUNDARY_TEMPLATE.format(
            r"[A-Z]{2}[0-9]{2}( ?)[A-Z0-9]{4}(?:\1[A-Z0-9]{4}){2,6}(?:\1[0-9]{1,3})?"
        ),
    ),
)

# Each pattern yields one feature: its match count in the span, left context or right context.
_SPAN_PATTERNS = (
    r"(?s).",
    r"[0-9]",
    r"[A-Za-z]",
    r"[0-9]++",
    r"\G[0-9]",
    r"[0-9](?=[0-9]{0,20}$)",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    "::|[0-9a-f]{3}:",
    r"[\[(]",
    r"^\+",
    r"^\(?0",
    r"^[3-6]",
    r"(?i)\bdot\b",
    r"(?i)\W(com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    r"^(19|20)\d\d\D\d\d\D\d\d\b|^\d\d?\D\d\d\D(19|20)\d\d\b",
    r"^\d{1,3}([ .]\d{3})+$",
    r"^\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]\d{4}$",
)
_LEFT_CONTEXT_PATTERNS = (
    r"[0-9]\W$",
    r"[0-9A-Za-z][./:=_-]$|[#$€£] ?$",
    r"(?i)\b(phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax)\b\D*$",
    r"(?i)\b(card|visa|mastercard|amex|karte|carte|tarjeta)\b\D*$",
    r"(?i)\b(ssn|social security|national id|taxpayer)\b\D*$",
    r"(?i)\b(e-?mail|mail|contact|write|reach)\b\D*$",
    r"(?i)\b(order|invoice|isbn|version|serial|tracking|sku|ref|total|price|page|build)\b\D*$",
)
_RIGHT_CONTEXT_PATTERNS = (r"^ [0-9]", r"^[./:-][0-9A-Za-z]")
N_FEATURES = (
    len(KINDS)
    + 1
    + len(_SPAN_PATTERNS)
    + len(_LEFT_CONTEXT_PATTERNS)
    + len(_RIGHT_CONTEXT_PATTERNS)
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans may overlap.

    Each has `start` and `end` in code points, `kind` as an index into `KINDS`, `certain` and
    `features`. Cheap prefilters skip most of the patterns for most texts.
    """
    obfuscation_markers = (
        "at]",
        "at)",
        "AT]",
        "AT)",
        "dot]",
        "dot)",
        " dot ",
        " DOT ",
        " @",
        "@ ",
    )
    prefilters = F.struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        reduce(or_, map(text.contains, obfuscation_markers)).alias("spelled"),
    )

    def run_generators(flags: Column) -> Column:
        matches = [
            F.when(flags[gen.sign], _find_matches(text, gen))
            for gen in CANDIDATE_GENERATORS
        ]
        return F.flatten(F.array_compact(F.array(*matches)))

    return F.transform(let(prefilters, run_generators), _extract_features)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches with their context, or null if its pattern does not match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            value = values[i]
            fields = {
                "start": end - F.length(value),
                "end": end,
                "kind": F.lit(KINDS.index(generator.kind)),
                "certain": generator.certain(value),
                "value": value,
                "before": F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                "after": F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)),
            }
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        matches = F.transform(prefix_scan(offset_deltas, add), build_match)
        return F.filter(
            matches,
            lambda match: match["certain"] | generator.plausible(match["value"]),
        )

    def locate_if_matched(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(
            F.size(values) > 0, let(gaps, lambda parts: locate_matches(values, parts))
        )

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_if_matched
    )


def _extract_features(match: Column) -> Column:
    patterns_by_field = {
        "value": _SPAN_PATTERNS,
        "before": _LEFT_CONTEXT_PATTERNS,
        "after": _RIGHT_CONTEXT_PATTERNS,
    }
    flags = [
        *(match["kind"] == kind for kind in range(len(KINDS))),
        _is_card(match["value"]),
    ]
    features = [flag.cast("int") for flag in flags] + [
        F.least(F.regexp_count(match[field], F.lit(pattern)), F.lit(_MAX_FEATURE_VALUE))
        for field, patterns in patterns_by_field.items()
        for pattern in patterns
    ]
    span_fields = [
        match[name].alias(name) for name in ("start", "end", "kind", "certain")
    ]
    return F.struct(
        *span_fields, F.when(~match["certain"], F.array(*features)).alias("features")
    )
