"""Tests comparing column expressions with their plain Python equivalents."""

from datetime import datetime, timedelta, timezone

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests.build import INFINITY, NAN, INVALID_VECTORS, make_df, vector
from tickloom.functions import clock, ids
from tickloom.functions.prices import fits_price_type, format_two_decimals
from tickloom.functions.text import sentences, try_decode_utf8, words
from tickloom.functions.vectors import is_valid_vector


def evaluate(expression, sql_type, values):
    return [
        row[0]
        for row in make_df(f"value {sql_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_time_arithmetic_ignores_session_time_zone():
    in_dst_gap = datetime(2026, 3, 8, 2, 30, 59, 999999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 30)
    timestamps = [in_dst_gap, before_epoch]

    def evaluate_on_timestamps(expression):
        return evaluate(expression, "timestamp_ntz", timestamps)

    assert evaluate_on_timestamps(clock.epoch_micros("value")) == [
        (ts - clock.UNIX_EPOCH) // clock.MICROSECOND for ts in timestamps
    ]
    assert evaluate_on_timestamps(clock.floor_time("value", clock.HOUR)) == [
        datetime(2026, 3, 8, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert (
        evaluate_on_timestamps(clock.from_instant(clock.to_instant("value")))
        == timestamps
    )
    assert evaluate_on_timestamps(clock.format_to_second("value")) == [
        "2026-03-08 02:30:59",
        "1969-12-31 23:59:30",
    ]
    assert evaluate_on_timestamps(clock.format_to_minute("value")) == [
        "2026-03-08 02:30",
        "1969-12-31 23:59",
    ]
    tz_aware = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_on_timestamps(clock.timestamp_literal(tz_aware))[0] == datetime(
        2026, 1, 1, 10
    )


def test_fits_price_type_agrees_with_decimal_cast():
    limit = 9_999_999_999.995
    prices = [
        0.0,
        limit,
        -limit,
        np.nextafter(limit, 0),
        -np.nextafter(limit, 0),
        1e10,
        NAN,
        INFINITY,
        -INFINITY,
    ]
    expected = evaluate(
        col("value").try_cast("decimal(12,2)").isNotNull(), "double", prices
    )
    assert evaluate(fits_price_type("value"), "double", prices) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-9e18, 9e18).filter(bool), min_size=50))
@example([3.125, 3.135, -2.675, 2.005, 2.995, 9.999, 1234567.875, 99999999999900.09375])
def test_format_two_decimals_rounds_exact_binary_value(numbers):
    assert evaluate(format_two_decimals(col("value")), "double", numbers) == [
        f"{number:.2f}" for number in numbers
    ]


def test_id_packing_round_trips():
    fields_by_id = {
        135168: (0, 1, 1, 0),
        4194443271: (1000, 1, 2, 7),
        2**63 - 1: (2**41 - 1, 31, 31, 4095),
    }
    producer_cols = ids.id_datacenter("value"), ids.id_machine("value")
    fields = struct(
        ids.id_unix_ms("value") - ids.ID_EPOCH_MS,
        *producer_cols,
        ids.id_sequence("value"),
    )
    assert evaluate(fields, "bigint", fields_by_id) == list(fields_by_id.values())
    assert evaluate(
        ids.pack_id(ids.id_slot("value"), *producer_cols), "bigint", fields_by_id
    ) == list(fields_by_id)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("a.ñ \t\r\n\x1c\x85\xa0 ​᠎﻿。📈"), min_size=50))
@example(
    [
        "\nOne.\nTwo,\nstill two.\n",
        "Up 3.5 percent",
        "Really? Yes!",
        "a.. .b",
        " ... ",
        "",
        "x" + " 📈y" * 100_000,
    ]
)
def test_sentences_are_split_on_periods_and_stripped(texts):
    expected = [list(filter(None, map(str.strip, text.split(".")))) for text in texts]
    assert evaluate(sentences("value"), "string", texts) == expected


def test_words_are_lowercase_alphanumeric_tokens():
    assert evaluate(words("value"), "string", ["Año_2 ЖУК, año!", "?!", None]) == [
        ["año", "2", "жук", "año"],
        [],
        None,
    ]


def test_try_decode_utf8_returns_null_for_invalid_bytes():
    # The malformed byte sequences are synthetic.
    bodies = [
        b"",
        "﻿é".encode(),
        b"\xe9",
        "a".encode("utf-16"),
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        None,
    ]
    assert evaluate(try_decode_utf8("value"), "binary", bodies) == [
        "",
        "﻿é",
        None,
        None,
        None,
        None,
        None,
    ]


def test_valid_vectors_are_full_length_finite_and_nonzero():
    vectors = [vector(1.0), vector(0.0, -1e-30), *INVALID_VECTORS]
    assert evaluate(is_valid_vector("value"), "array<float>", vectors) == [
        True,
        True,
        *[False] * len(INVALID_VECTORS),
    ]
