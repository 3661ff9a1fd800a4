"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score.

Everything is a column expression, so a scan needs no shuffle or Python UDF and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    isnotnull,
    least,
    lit,
    lpad,
    regexp_replace,
    replace,
    reverse,
    rpad,
    split,
    struct,
    transform,
    when,
)

from lapwright.llm.corpus import text_or_empty
from lapwright.llm.expressions import (
    split_characters,
    slice_fixed_width,
    encode_fixed_width,
    let,
    find_match_spans,
    redact_spans,
    total,
    apply_if_nonempty,
    drop_nested_spans,
)

CONTEXT_WEIGHT = 0.3

# ISO 13616 country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    return (
        total(
            transform(split_characters(reverse(_extract_digits(value))), weight_digit)
        )
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN, with or without spaces, passes the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split_characters(rotated), lit(0), update_remainder) == 1


def _passes_routing_checksum(value: Column) -> Column:
    weights = lit([3, 7, 1])
    return (
        total(
            transform(
                split_characters(value),
                lambda digit, index: digit.cast("int") * weights[index % 3],
            )
        )
        % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return when(F.length(_extract_digits(value)).between(16, 19), passes_luhn(value))


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A match of `pattern` that passes the `confirm` validator starts at `score`. A context word matching the
    `supporting` regex raises the score by `CONTEXT_WEIGHT`, and one matching the `opposing` regex lowers it. Matches
    of a `base` kind are reported regardless of score. `needs` is a cheap prefilter regex: texts that do not match it
    are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|sku"
    confirm: Callable[[Column], Column] = isnotnull
    base: bool = False
    needs: str = "[0-9]"


def _with_alnum_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


def _build_iban_pattern() -> str:
    """Build an IBAN regex with an exact length per country, so a trailing currency or number is not matched."""
    alternatives = (
        f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(alternatives)})"


_CARD_WORDS = "cards?|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_BANK_WORDS = "iban|bank|account|transfer|konto|compte|cuenta"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        supporting="e-?mail|contact|write|courriel|correo",
        opposing="ssh|scp|git",
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        supporting="ip|address|host|server|client",
        opposing="version|release|section",
        confirm=_is_ipv4_address,
        base=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_WORDS, confirm=_is_card, base=True
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_WORDS,
        confirm=_is_phone,
        base=True,
    ),
    Recognizer(
        "iban",
        _with_alnum_boundaries(_build_iban_pattern()),
        0.8,
        _BANK_WORDS,
        confirm=passes_mod_97,
    ),
    # Card numbers that are too short for the `card` recognizer, or adjacent to other numbers.
    Recognizer(
        "pan",
        _with_alnum_boundaries(
            "[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}|4[0-9]{12}"
        ),
        0.5,
        _CARD_WORDS,
        confirm=passes_luhn,
    ),
    # North American phone numbers without a country code, or next to other numbers.
    Recognizer(
        "nanp",
        _with_alnum_boundaries(r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"),
        0.5,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        _with_alnum_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        "ssn|social security",
        confirm=_is_issued_ssn,
    ),
    Recognizer(
        "routing",
        _with_alnum_boundaries("[0-9]{9}"),
        0.3,
        f"routing|aba|{_BANK_WORDS}",
        confirm=_passes_routing_checksum,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
) -> Column:
    """Return the PII spans in a text, sorted by start, as structs of `kind`, `start`, `end`, `score` and `base`.

    Scores are adjusted using the complete words within `context_chars` on either side. Spans of base kinds are always
    reported and may overlap. Other spans are dropped if they score below `min_score` or are nested in another span.
    """

    def find_candidates(prefilter: str, group: Sequence[Recognizer]) -> Column:
        matches = concat(
            *(_find_validated_matches(text, recognizer) for recognizer in group)
        )
        return when(text.rlike(prefilter), matches).otherwise(array())

    def adjust_score(span: Column, chars: Column) -> Column:
        adjustment = let(
            _extract_context(span, chars, context_chars),
            lambda context: _compute_context_adjustment(
                span["kind"], context, recognizers
            ),
        )
        return span.withField(
            "score", F.round(least(span["score"] + adjustment, lit(1.0)), 2)
        )

    def score_and_filter(spans: Column) -> Column:
        scored = let(
            encode_fixed_width(text),
            lambda chars: transform(spans, lambda span: adjust_score(span, chars)),
        )
        return drop_nested_spans(
            F.filter(scored, lambda span: span["base"] | (span["score"] >= min_score))
        )

    candidates = [
        find_candidates(prefilter, list(group))
        for prefilter, group in groupby(
            recognizers, lambda recognizer: recognizer.needs
        )
    ]
    return apply_if_nonempty(concat(*candidates), score_and_filter)


def _find_validated_matches(text: Column, recognizer: Recognizer) -> Column:
    return transform(
        F.filter(
            find_match_spans(text, recognizer.pattern),
            lambda match: recognizer.confirm(match["value"]),
        ),
        lambda match: struct(
            lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(recognizer.score).alias("score"),
            lit(recognizer.base).alias("base"),
        ),
    )


def _extract_context(span: Column, chars: Column, context_chars: int) -> Column:
    """Return the text within `context_chars` of a span.

    One extra character is read on each side to detect and drop truncated words.
    """
    before = lpad(
        slice_fixed_width(chars, span["start"] - context_chars - 1, span["start"]),
        context_chars + 1,
        " ",
    )
    after = rpad(
        slice_fixed_width(chars, span["end"], span["end"] + context_chars + 1),
        context_chars + 1,
        " ",
    )
    return regexp_replace(concat_ws(" ", before, after), r"(?U)^\w++|\b\w++\z", "")


def _compute_context_adjustment(
    kind: Column, context: Column, recognizers: Sequence[Recognizer]
) -> Column:
    def has_keyword(pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    signs = [
        when(
            kind == recognizer.kind,
            has_keyword(recognizer.supporting) - has_keyword(recognizer.opposing),
        )
        for recognizer in recognizers
    ]
    return coalesce(*signs) * CONTEXT_WEIGHT


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace the `pii` column with the result of `find_pii_spans` on each full text.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null or empty text has no spans.
    """
    return docs.withColumn(
        "pii", find_pii_spans(text_or_empty(), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Nulls and all other columns are unchanged."""
    return docs.withColumn(
        "text",
        redact_spans(
            col("text"), find_pii_spans(text_or_empty(), recognizers, min_score)
        ),
    )
