"""Regex-based generation of PII candidate spans, and the features used to classify them.

All patterns run in linear time with no stack growth on any input: quantifiers are possessive or bounded,
and a match cannot start in the middle of a character run where an attempt has just failed.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from pricemill.llm.expressions import bind, count_matches, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), operator.add) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. Matches are validated by ``test`` alone if set, and otherwise scored by the model."""

    kind: str
    pattern: str
    test: Callable[[Column], Column] | None = None
    needs_digit: bool = True


_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NO_ALNUM_BEFORE = r"(?<![0-9A-Za-z])"
_AREA_CODE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        needs_digit=False,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++){{1,4}}",
        needs_digit=False,
    ),
    CandidateGenerator(
        "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _NO_ALNUM_BEFORE
        + r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator("card", _NO_ALNUM_BEFORE + r"[0-9]{13,19}+(?![0-9A-Za-z])"),
    CandidateGenerator(
        "phone", _NO_ALNUM_BEFORE + _AREA_CODE + r"[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _NO_ALNUM_BEFORE + r"[0-9](?:[ ./-]?[0-9]){6,14}+(?![0-9A-Za-z])"
    ),
    CandidateGenerator(
        "national_id",
        _NO_ALNUM_BEFORE + r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)

# English, German, French and Spanish keywords that typically precede each PII kind or a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|adresse|host|client|server|from",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|text|telefon|handy|téléphone|tél|teléfono|móvil",
    "national_id": "ssn|social security|tax id|taxpayer",
    "secret": "token|secret|key|apikey|password|passwd|bearer|passwort|clé|clave",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|serial|part|tracking|ticket|version|build|commit|sha|sha1|sha256|md5|checksum|total|price"
    "|population|timestamp|mac|rechnung|bestellung|facture|commande|factura|pedido"
)
UNITS = "usd|eur|gbp|dollars|euros|bytes|km|kg|ms|people|views|units"


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text, with ``kind``, ``start``, ``end``, ``is_base`` and ``features``.

    ``kind`` is an index into ``PII_KINDS``, and offsets are in code points. Base (rule-based) matches have null
    ``features`` and are dropped if they fail validation. Spans from different generators may overlap.
    """

    def find_matching_generators(has_digit: Column) -> Column:
        generator_indices = [
            when(
                (has_digit | (not generator.needs_digit))
                & text.rlike(generator.pattern),
                index,
            )
            for index, generator in enumerate(CANDIDATE_GENERATORS)
        ]
        return array_compact(array(*generator_indices))

    matches = flatten(
        transform(
            bind(text.rlike("[0-9]"), find_matching_generators),
            lambda index: _find_matches(text, index),
        )
    )
    return array_compact(transform(matches, _build_candidate))


def _find_matches(text: Column, generator_index: Column) -> Column:
    """Return one generator's matches, deriving offsets and context from the gaps between them to avoid rescanning."""
    pattern = lit([generator.pattern for generator in CANDIDATE_GENERATORS])[
        generator_index
    ]
    kind = lit([PII_KINDS.index(generator.kind) for generator in CANDIDATE_GENERATORS])[
        generator_index
    ]

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                generator_index.alias("generator"),
                kind.alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    values = regexp_extract_all(text, pattern, 0)
    gaps = split(text, pattern)
    return bind(struct(values.alias("values"), gaps.alias("gaps")), build_matches)


def _build_candidate(match: Column) -> Column:
    validators = {
        index: generator.test
        for index, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.test
    }
    is_base = match["generator"].isin(*validators)
    is_valid = coalesce(
        *(
            when(match["generator"] == index, validator(match["value"]))
            for index, validator in validators.items()
        )
    )
    features = when(
        ~is_base,
        array(*(feature.cast("double") for feature in _extract_features(match))),
    )
    span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
    return when(
        ~is_base | is_valid,
        struct(*span_fields, is_base.alias("is_base"), features.alias("features")),
    )


def _extract_features(match: Column) -> list[Column]:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        match["generator"],
        length(value),
        count_matches(value, "[0-9]"),
        count_matches(value, "[0-9]+"),
        count_matches(value, "[A-Z]"),
        count_matches(value, "[g-z]"),
        *(
            count_matches(value, separator)
            for separator in (" ", r"\.", "-", "/", ":", r"[\[({]")
        ),
        F.ascii(value),
        _is_card(value),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(
            r"\A(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
        ),
        value.rlike(r"\A[1-9]\d{0,2}(?:[ .]\d{3}){1,8}\z"),
    ]
    context_features = [
        array(*(is_preceded_by(CONTEXT_KEYWORDS[kind]) for kind in PII_KINDS))[
            match["kind"]
        ],
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"[:=] ?[\"']?\z"),
        before.rlike(r"[0-9][.,/-]\z") | after.rlike(r"\A[.,/-][0-9]"),
        after.rlike(rf"(?i)\A ?(?:{UNITS})\b"),
    ]
    return format_features + context_features
