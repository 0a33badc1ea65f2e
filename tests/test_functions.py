"""Test column expressions against exact Python arithmetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import collect_sorted_tuples
from viewledger.functions.exact import from_cents, ratio, to_cents
from viewledger.functions.text import address, normalize_enum, collate_insensitive
from viewledger.functions.times import (
    age_in_years,
    from_micros,
    in_month,
    timestamp_literal,
    to_micros,
    wall_clock,
)


def _evaluate(spark, values, expression) -> list:
    """Evaluate an expression on column ``x`` for each value, returning results in input order."""
    input_df = spark.range(1).select(
        F.posexplode(F.array(*map(F.lit, values))).alias("place", "x")
    )
    return [
        result
        for _, result in collect_sorted_tuples(
            input_df.select("place", expression.alias("result"))
        )
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 2**63 - 1)),
        min_size=20,
        max_size=40,
    )
)
def test_ratio_matches_exact_quotient_rounded_half_up(spark, pairs):
    just_below_midpoint = (5 * 10**16 - 1, 10**18)
    pairs = [*pairs, (2300, 80), (-2300, 80), just_below_midpoint]
    expected_tenths = [
        int(math.copysign(1, a)) * math.floor(Fraction(10 * abs(a), b) + Fraction(1, 2))
        for a, b in pairs
    ]
    actual = _evaluate(
        spark,
        [list(pair) for pair in pairs],
        ratio(F.col("x")[0], F.col("x")[1], 22, 1),
    )
    assert actual == [Decimal(value) / 10 for value in expected_tenths]


def test_ratio_returns_null_for_zero_denominator(spark):
    assert _evaluate(spark, [10], ratio(F.col("x"), 0, 14, 2)) == [None]


def test_cents_round_trip(spark):
    amounts = [Decimal("0.01"), Decimal("29.90"), Decimal("-99999999.99")]
    assert _evaluate(spark, amounts, from_cents(to_cents(F.col("x")))) == amounts


def test_collation_ignores_only_case_accents_and_trailing_spaces(spark):
    texts = [
        "Ação  ",
        "ACAO",
        "ação",
        " acao",
        "a cao",
        "acao\t",
        "ΟΔΌΣ",
        "οδος",
        "東京",
        None,
    ]
    texts += ["Straße", "STRASSE", "Søren", "Soren", "Łódź", "Lodz"]
    indexed_df = spark.createDataFrame(list(enumerate(texts)), "number int, x string")
    groups = (
        indexed_df.groupBy(collate_insensitive("x"))
        .agg(F.sort_array(F.collect_list("number")).alias("members"))
        .collect()
    )
    expected = [
        [0, 1, 2],
        [3],
        [4],
        [5],
        [6, 7],
        [8],
        [9],
        [10, 11],
        [12, 13],
        [14, 15],
    ]
    assert sorted(row.members for row in groups) == expected


def test_normalizes_enums_and_ip_addresses(spark):
    assert _evaluate(spark, ["web ", " web"], normalize_enum("x")) == ["WEB", " WEB"]
    assert _evaluate(spark, [" 2001:DB8::1 ", "  ", None], address("x")) == [
        "2001:db8::1",
        None,
        None,
    ]


def test_age_in_years_truncates_toward_zero(spark):
    birth_dates = [
        date(2008, 6, 30),
        date(2008, 7, 1),
        date(2031, 11, 17),
        date(2026, 7, 1),
    ]
    assert _evaluate(spark, birth_dates, age_in_years("x", date(2026, 6, 30))) == [
        18,
        17,
        -5,
        0,
    ]
    leap_day = [date(2000, 2, 29)]
    assert _evaluate(spark, leap_day, age_in_years("x", date(2001, 2, 28))) == [0]
    assert _evaluate(spark, leap_day, age_in_years("x", date(2001, 3, 1))) == [1]


def test_in_month_uses_half_open_interval(sliced):
    timestamps = [
        datetime(2025, 12, 1),
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
        datetime(2024, 12, 9),
    ]
    assert _evaluate(sliced, map(wall_clock, timestamps), in_month("x", 2025, 12)) == [
        True,
        True,
        False,
        False,
    ]


def test_timestamp_in_session_dst_gap_round_trips(sliced):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 250)
    assert _evaluate(
        sliced, [wall_clock(dst_gap_time)], from_micros(to_micros("x"))
    ) == [dst_gap_time]
    tz_aware_time = (dst_gap_time + timedelta(hours=3)).replace(
        tzinfo=timezone(timedelta(hours=3))
    )
    assert _evaluate(
        sliced,
        [wall_clock(dst_gap_time)],
        to_micros("x") == F.unix_micros(timestamp_literal(tz_aware_time)),
    ) == [True]
