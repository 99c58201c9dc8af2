"""Tests for PII detection against reference regexes. All addresses and numbers here are synthetic."""

import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    sha256,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.pii import detect_pii


def extract_digits(match):
    return [int(character) for character in match if character in "0123456789"]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_summary(text):
    spans = {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
    }
    return *map(len, spans.values()), sha256(",".join(sum(spans.values(), [])).encode())


def collect_pii_spans(spark, *texts):
    rows = sorted(
        detect_pii(with_conflicting_columns(documents(spark, texts), "pii")).collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.pii]
        for row in rows
    ]


def test_base_pii_kinds_match_reference_regexes_on_random_text(spark, run_on):
    rng = random.Random(0)
    fragments = [*"a@.-+ _(😀é\n)0", "b.c", "x@y.z", "1.2.3.4", "256", "00000000000255"]
    fragments += ["4111 1111 1111 1111", "+49 30 1234567"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
    ]
    result_df = run_on(queries.personal_data, documents=documents(spark, texts))
    columns = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert collect_by_id(result_df, *columns) == dict(
        enumerate(map(plain_summary, texts))
    )


def test_cards_and_ibans_require_valid_checksums(spark):
    assert collect_pii_spans(
        spark,
        "4111-1111-1111-1111 or 4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
    ) == [
        [("card", "4111-1111-1111-1111", 0.75)],
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
    ]


def test_context_words_adjust_scores_and_are_required_for_low_confidence_kinds(spark):
    texts = [
        "Host 10.0.0.1",
        "version 10.0.0.1",
        "SSN: 219-09-9999",
        "219-09-9999",
        "ssn 000-09-9999",
    ]
    assert collect_pii_spans(
        spark, *texts, "call (212) 555-0100", "call" + " " * 50 + "(212) 555-0100"
    ) == [
        [("ip", "10.0.0.1", 1.0)],
        [("ip", "10.0.0.1", 0.5)],
        [("ssn", "219-09-9999", 0.6)],
        [],
        [],
        [("local_phone", "(212) 555-0100", 0.6)],
        [],
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "1" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "+1" + "(" * 500_000,
    ]
    spans = collect_pii_spans(spark, *long_runs, "é 1.1.1.1 " * 30_000)
    assert list(map(len, spans)) == [0, 0, 0, 1, 0, 30_000]
    assert set(spans[-1]) == {("ip", "1.1.1.1", 0.7)}
