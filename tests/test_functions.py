"""Test column expressions against known values and pure-Python reference implementations."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from salesmart.functions import dates, fields, numbers, segments, spelling, text
from salesmart.functions.measures import LineMeasures
from tests.support import evaluate


def assert_expression_cases(spark, expression, cases: dict, schema: str) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, schema), strict=True))
        == cases
    )


def round_half_away_from_zero(value: Fraction) -> int:
    return int(
        (Decimal(value.numerator) / value.denominator).to_integral_value(ROUND_HALF_UP)
    )


def test_parse_int_date_accepts_only_valid_dates(spark):
    def expected(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = product(
        (1000, 1900, 2000, 2023, 2024, 9999), [*range(14), 99], [*range(33), 99]
    )
    cases = {int(f"{y}{m:02}{d:02}"): expected(y, m, d) for y, m, d in date_parts}
    cases |= dict.fromkeys([None, 0, -20240131, 9990101, 2024011, 202401311, -(2**31)])
    assert_expression_cases(spark, dates.parse_int_date(F.col("n")), cases, "n int")


def test_complete_months_requires_reaching_same_day_of_month(spark):
    def expected(start, end):
        if end < start:
            return -expected(end, start)
        return (
            (end.year - start.year) * 12
            + end.month
            - start.month
            - (end.day < start.day)
        )

    days = [
        date(2023, 12, 28) + timedelta(offset)
        for offset in (*range(5), *range(30, 66), 427)
    ]
    cases = {pair: expected(*pair) for pair in product(days, days)}
    cases[date(2023, 1, 31), date(2023, 2, 28)] = 0
    cases[None, date(2023, 2, 28)] = None
    assert_expression_cases(
        spark, dates.complete_months(F.col("a"), F.col("b")), cases, "a date, b date"
    )


def test_age_increments_on_birthday(spark):
    cases = {
        (date(2000, 1, 15), date(2026, 1, 15)): 26,
        (date(2000, 1, 16), date(2026, 1, 15)): 25,
        (date(2000, 2, 29), date(2025, 2, 28)): 24,
    }
    assert_expression_cases(
        spark, dates.complete_years(F.col("a"), F.col("b")), cases, "a date, b date"
    )


def test_divide_rounded_rounds_half_away_from_zero(spark):
    pairs = product([*range(-9, 10), 2**62 + 1], range(-4, 5))
    cases = {
        (a, b): round_half_away_from_zero(Fraction(a, b)) if b else None
        for a, b in pairs
    }
    assert_expression_cases(
        spark, numbers.divide_rounded(F.col("a"), F.col("b")), cases, "a long, b long"
    )


def test_format_percent(spark):
    cases = {
        (19, 200): "9.5000%",
        (-1, 3200): "-0.0313%",
        (1, -3): "-33.3333%",
        (-1, 10**9): "0.0000%",
        (2**62, 2**62): "100.0000%",
        (5, 0): None,
        (None, 5): None,
    }
    assert_expression_cases(
        spark, numbers.format_percent(F.col("a"), F.col("b")), cases, "a long, b long"
    )


def test_repaired_measures_match_exact_arithmetic(spark):
    def expected(sales, quantity, price):
        if price:
            exact_price = Fraction(abs(price))
        else:
            exact_price = (
                Fraction(sales, quantity) if sales is not None and quantity else None
            )
        if exact_price is not None and quantity is not None:
            amount = quantity * abs(exact_price)
        else:
            amount = sales if (sales or 0) > 0 else None
        is_invalid = (
            min(sales or 0, quantity or 0, price or 0) <= 0 or sales != quantity * price
        )
        return (
            amount,
            None if exact_price is None else round_half_away_from_zero(exact_price),
            is_invalid,
        )

    values = [None, 0, 1, 2, 3, 5, 10, -2, -5, 2**31 - 1, -(2**31)]
    cases = {line: expected(*line) for line in product(values, repeat=3)}
    measures = LineMeasures("s", "q", "p")
    expression = F.struct(
        measures.repaired_sales(), measures.repaired_price(), measures.is_faulty()
    )
    assert_expression_cases(spark, expression, cases, "s int, q int, p int")


def test_decode_values_ignores_only_case_and_surrounding_spaces(spark):
    cases = {
        " m ": "Male",
        "MALE": "Male",
        "a.": "Dot",
        "ab": "n/a",
        "M\t": "n/a",
        "M\n": "n/a",
    }
    cases |= {"": "n/a", None: "n/a"}
    labels = {"M": "Male", "MALE": "Male", "A.": "Dot"}
    assert_expression_cases(
        spark, text.decode_values(F.col("code"), labels), cases, "code string"
    )


def test_normalize_key_strips_prefix_once(spark):
    cases = {
        "NASKN1": "KN1",
        "nasKN1": "KN1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
    }
    assert_expression_cases(
        spark,
        text.normalize_key(F.col("key"), prefix="NAS"),
        cases | {None: None},
        "key string",
    )


def test_coalesce_unknown_prefers_known_primary_value(spark):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        ("n/a", None): "n/a",
    }
    assert_expression_cases(
        spark,
        text.coalesce_unknown(F.col("a"), F.col("b")),
        cases,
        "a string, b string",
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {
                "7": 7,
                "+07": 7,
                " -12 ": -12,
                "-2147483648": -(2**31),
                "0" * 30 + "1": 1,
            },
            ["", " ", "+", "12.50", "1e3", "\t1", "1 2", "12abc", "2147483648", "١٢"],
        ),
        (LongType(), {"4000000000": 4_000_000_000}, ["9223372036854775808"]),
        (
            DateType(),
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "",
                "2023-02-29",
                "0000-00-00",
                "0000-01-01",
                "2024",
                "2024-1-1",
                "2024-01-01T00",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, valid, invalid):
    cases = valid | dict.fromkeys(invalid)
    assert_expression_cases(
        spark, fields.parse_field(F.col("field"), data_type), cases, "field string"
    )


def test_customer_segment_boundaries(spark):
    cases = {
        (12, 5001): "VIP",
        (12, 5000): "Regular",
        (11, 9999): "New",
        (11, None): "New",
    }
    cases[12, None] = None
    assert_expression_cases(
        spark, segments.customer_segment(F.col("a"), F.col("b")), cases, "a int, b long"
    )


@pytest.mark.parametrize(
    ("band", "members"),
    [
        (
            segments.cost_range,
            {
                "Below 100": [-1, 99],
                "100-500": [100, 500],
                "500-1000": [501, 1000],
                "Above 1000": [1001, None],
            },
        ),
        (
            segments.age_group,
            {
                "Under 20": [19],
                "20-29": [20, 29],
                "40-49": [49],
                "50 and above": [50, None],
            },
        ),
        (
            segments.product_segment,
            {
                "High Performer": [50_001],
                "Mid Range": [50_000, 1],
                "Low Performer": [-10_000, None],
            },
        ),
        (
            lambda revenue: segments.product_segment(revenue, mid_threshold=10_000),
            {"Mid Range": [10_001], "Low Performer": [10_000, 1]},
        ),
    ],
)
def test_band_boundaries(spark, band, members):
    cases = {value: label for label, values in members.items() for value in values}
    assert_expression_cases(spark, band(F.col("value")), cases, "value long")


def test_spelling_is_normalized_across_scripts(spark):
    cases = {
        " Ría-Elü\t": "riaelu",
        "Éva": "eva",
        "ЁЛКА": "елка",
        "山田": "山田",
        "?!": "",
    }
    assert_expression_cases(
        spark, spelling.normalize_spelling(F.col("name")), cases, "name string"
    )


def test_names_within_one_edit_share_a_typo_signature(spark):
    similar = ["marlow", "marlwo", "marlo", "amarlow", "merlow"]
    dissimilar = ["merlaw", "marl", "wolram"]
    cases = {
        ("marlow", candidate): candidate in similar
        for candidate in similar + dissimilar
    }
    signatures = [spelling.typo_signatures(F.col(name)) for name in "ab"]
    assert_expression_cases(
        spark, F.arrays_overlap(*signatures), cases, "a string, b string"
    )
