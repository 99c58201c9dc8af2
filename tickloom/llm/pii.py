"""PII detection: regexes find candidate spans, checksums validate them and context words adjust their score.

All logic uses built-in, row-level expressions, so there is no shuffle and no Python on the
executors. The patterns use possessive quantifiers and start only where a match is possible, so they
run in linear time with constant stack depth on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    exists,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tickloom.llm.corpus import null_to_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Matches of `pattern` are leftmost and non-overlapping; those that fail the `confirms` validator are
    dropped. The rest get the base `score`, raised by a `supporting` context word and lowered by an
    `opposing` one. Every match contains one of `hints`, so texts without any are skipped.
    """

    kind: str
    pattern: str
    hints: Sequence[str]
    confirms: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str] = ()


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `func` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def passes_luhn(match: Column) -> Column:
    """Return whether the match has 13 to 19 digits and a valid Luhn check digit."""

    def term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), term),
        lit(0),
        lambda a, b: a + b,
    )
    return when(_digit_count_between(13, 19)(match), total % 10 == 0).otherwise(False)


def passes_mod97(match: Column) -> Column:
    """Return whether an IBAN has a plausible length and valid mod-97 check digits."""

    def update_mod(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_DIGITS = tuple("0123456789")
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_CONTEXT_WORDS = ("order", "invoice", "serial", "isbn", "tracking", "part")

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=("@",),
        confirms=lambda match: lit(True),
        score=0.8,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        opposing=("ssh", "git"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        hints=_DIGITS,
        confirms=_has_valid_octets,
        score=0.7,
        supporting=("ip", "address", "host", "client", "login"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hints=_DIGITS,
        confirms=passes_luhn,
        score=0.75,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hints=("+",),
        confirms=_digit_count_between(9, 15),
        score=0.7,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
        hints=_DIGITS,
        confirms=passes_mod97,
        score=0.8,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # These two patterns are prone to false positives, so they need a supporting context word to reach MIN_SCORE.
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hints=("-",),
        confirms=_is_issuable_ssn,
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w+(.-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        hints=("-",),
        confirms=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column of the spans (`kind`, `start`, `end`, `score`) in `text` scoring at least `min_score`.

    Offsets are zero-based code points, end exclusive. Spans are ordered by recognizer, then by start,
    and different kinds may overlap. Rows are processed independently and all are kept, including duplicates.
    Null or empty text has no spans. Other columns pass through; an existing `pii` column is replaced.
    """
    spans = concat(
        *(
            _find_match_spans(null_to_empty("text"), recognizer)
            for recognizer in recognizers
        )
    )
    return docs.withColumn(
        "pii", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_match_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans, deriving offsets from the lengths of matches and gaps."""

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return when(recognizer.confirms(matches[index]), span)

        ends = _running_sums(
            transform(matches, lambda match, index: length(gaps[index]) + length(match))
        )
        return array_compact(transform(ends, build_span))

    def matches_to_spans(matches: Column) -> Column:
        parts = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )
        return when(size(matches) > 0, _let(parts, build_spans))

    has_hint = exists(lit(list(recognizer.hints)), lambda hint: contains(text, hint))
    return coalesce(
        when(
            has_hint,
            _let(
                regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans
            ),
        ),
        array(),
    )


def _running_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling; appending one at a time would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return _let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        "\n", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b").cast(
                "int"
            )
            if words
            else lit(0)
        )

    delta = CONTEXT_BONUS * contains_any(
        recognizer.supporting
    ) - CONTEXT_PENALTY * contains_any(recognizer.opposing)
    return F.round(least(recognizer.score + delta, lit(1.0)), 2)
