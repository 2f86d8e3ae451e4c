"""Tests for column expressions: numbers, dates, keys, sums, scores and periods."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, keys, numbers, periods, scores, sums
from tallyhouse.runtime import local_frame
from tests.support import brute_force
from tests.support.compare import collect_rows

INFINITY = float("inf")


def evaluate_column_function(spark, function, values, data_type="string"):
    df = local_frame(spark, [(value,) for value in values], f"x {data_type}")
    return [
        result for (result,) in collect_rows(df.select(function("x").alias("result")))
    ]


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_separator_variants_parse_to_same_number(spark):
    variants = [
        "2.480,75",
        "2,480.75",
        "2480,75",
        "2 480,75",
        "2480.75",
        "\xa02480,75\t",
        "2_480.75",
        "2.48075e3",
    ]
    assert set(
        evaluate_column_function(spark, numbers.parse_locale_number, variants)
    ) == {2480.75}


def test_separator_before_three_digits_is_thousands_separator(spark):
    cases = {
        "2,375": 2375,
        "0.375": 375,
        "1,234,567": 1234567,
        "1.234,567": 1234567,
        "-1.234,5": -1234.5,
    }
    cases |= {
        ".375": 0.375,
        "1.2345": 1.2345,
        "1,23,456": 1.23456,
        "1.234e2": 123.4,
        "5.": 5,
    }
    assert_function_results(spark, numbers.parse_locale_number, cases)


def test_number_parser_returns_null_for_invalid_input_and_accepts_infinity(spark):
    invalid = [
        None,
        "",
        "abc",
        "7%",
        "$5",
        "7d",
        "1f",
        "0x1p3",
        "nan",
        "1\xa0234,56",
        "1__0",
        "_1",
        "1e",
        ".",
        "1\n2",
    ]
    assert_function_results(
        spark,
        numbers.parse_locale_number,
        dict.fromkeys(invalid) | {"inf": INFINITY, "-InFiNiTy": -INFINITY},
    )


def test_number_parser_matches_reference_on_random_strings(spark):
    rng = random.Random(1)
    tokens = [
        *"0123456789",
        "123",
        "000",
        *"..,,",
        *" _e+-",
        "\t",
        "\x00",
        "inf",
        "inity",
        *"xdfn",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(30_000)]
    assert_function_results(
        spark,
        numbers.parse_locale_number,
        {text: brute_force.parse_number(text) for text in texts},
    )


def test_long_strings_are_parsed_without_truncation(spark):
    texts = ["0_" * 15_000 + "7", " " * 30_000 + "7", "0" * 30_000 + "x", "1" * 30_000]
    assert evaluate_column_function(spark, numbers.parse_locale_number, texts) == [
        7,
        7,
        None,
        INFINITY,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**14), 10**14), min_size=1, max_size=100))
def test_formatted_amounts_round_trip(spark, cents):
    us_formatted = [f"{Decimal(amount) / 100:,.2f}" for amount in cents]
    variants = us_formatted + [
        text.translate(str.maketrans(",.", ".,")) for text in us_formatted
    ]
    assert (
        evaluate_column_function(spark, numbers.parse_locale_number, variants)
        == [amount / 100 for amount in cents] * 2
    )


def test_explicit_decimal_separator_overrides_inference(spark):
    assert_function_results(
        spark,
        lambda x: numbers.parse_locale_number(x, ","),
        {"2,375": 2.375, "2.375": 2375, "1.000,125": 1000.125},
    )
    assert_function_results(
        spark,
        lambda x: numbers.parse_locale_number(x, "."),
        {"2,375": 2375, "0.375": 0.375, "7d": None},
    )
    with pytest.raises(ValueError, match="decimal mark"):
        numbers.parse_locale_number("x", ";")


def test_numeric_cell_skips_text_parsing(spark):
    cells = [
        {"num": 0.125, "text": "9"},
        {"num": float("nan"), "text": "0.125"},
        {"num": None, "text": None},
        None,
    ]
    assert evaluate_column_function(
        spark, numbers.cell_value, cells, "struct<num: double, text: string>"
    ) == [0.125, 125, None, None]


def test_parse_date_accepts_only_year_first_or_month_first_formats(spark):
    cases = {
        " 2025-03-04 ": datetime(2025, 3, 4),
        "03/04/2025": datetime(2025, 3, 4),
        "3/4/2025 23:59:59": datetime(2025, 3, 4, 23, 59, 59),
        "2024-02-29T01:02:03": datetime(2024, 2, 29, 1, 2, 3),
        "2023-09-03 00:30:00": datetime(2023, 9, 3, 0, 30),
    }
    invalid = [
        None,
        "",
        "27/03/2025",
        "2023-02-29",
        "2025-3-4",
        "2025-03-04 10:00",
        "2025-03-04 24:00:00",
        "2025-03",
    ]
    invalid += [
        "2025-03-04 10:00:60",
        "3/4/2025T10:00:00",
        "2025-03-04\n",
        "\t2025-03-04",
        "2025-03-04T10:00:00Z",
    ]
    assert_function_results(spark, dates.parse_date, cases | dict.fromkeys(invalid))


def test_parse_date_accepts_only_years_1678_to_2261(spark):
    parsed = evaluate_column_function(
        spark, dates.parse_date, [f"{year:04d}-01-01" for year in range(3000)]
    )
    assert [timestamp.year for timestamp in parsed if timestamp] == list(
        range(1678, 2262)
    )


def test_date_keys_round_trip(spark):
    days = [date(1678, 1, 1), date(2261, 12, 31)] + [
        date(2023, 1, 1) + timedelta(n) for n in range(731)
    ]
    assert evaluate_column_function(spark, dates.date_to_key, days, "date") == [
        int(f"{day:%Y%m%d}") for day in days
    ]
    assert (
        evaluate_column_function(
            spark, lambda x: dates.key_to_date(dates.date_to_key(x)), days, "date"
        )
        == days
    )
    assert_function_results(
        spark, dates.key_to_date, dict.fromkeys([None, 0, 20230229, 20231301]), "int"
    )


def test_calendar_attributes_use_iso_weekdays(spark):
    days = local_frame(
        spark, [(date(2024, 2, 26) + timedelta(n),) for n in range(7)], "day date"
    )
    rows = collect_rows(days.select(*dates.calendar_attributes("day")))
    assert [row[4:] for row in rows] == [
        (weekday, weekday >= 6) for weekday in range(1, 8)
    ]
    assert rows[3][:4] == (2024, 1, 2, 29)


def test_elapsed_days_are_floored(spark):
    end_time = datetime(2023, 9, 4)
    deltas = [timedelta(hours=hours) for hours in (0, 23, 24, 60, -24, -25)] + [
        timedelta(microseconds=-1)
    ]
    cases = {end_time - delta: delta.days for delta in deltas} | {None: None}
    assert_function_results(
        spark,
        lambda x: dates.elapsed_days(x, dates.timestamp_literal(end_time)),
        cases,
        "timestamp_ntz",
    )


def test_product_number_extracts_trailing_ascii_digits(spark):
    cases = {
        "PRD_0084": 84,
        "prd-66": 66,
        "A7B8": 8,
        "0": 0,
        "P" + "0" * 40 + "5": 5,
        f"P{2**63 - 1}": 2**63 - 1,
    }
    assert_function_results(
        spark,
        keys.product_number,
        cases | dict.fromkeys([None, "", "LEGACY", "P7 ", "P7\n", "P٧", f"P{2**63}"]),
    )


def test_formats_product_codes_and_store_labels(spark):
    codes = {7: "PRD_0007", 12345: "PRD_12345", -5: "PRD_-005", None: None}
    assert_function_results(
        spark, lambda x: keys.fill_product_code(F.lit(None), x), codes, "bigint"
    )
    assert_function_results(
        spark, keys.store_label, {7: "Store 7", 1_000_000: "Store 1000000"}, "bigint"
    )


def test_ids_are_truncated_toward_zero_or_null_when_invalid(spark):
    invalid_cases = dict.fromkeys([2.0**63, -1e19, INFINITY, float("nan")])
    assert_function_results(
        spark,
        keys.number_to_id,
        {2.7: 2, -2.7: -2, -(2.0**63): -(2**63)} | invalid_cases,
        "double",
    )
    assert_function_results(
        spark,
        keys.text_to_id,
        {"007": 7} | dict.fromkeys([" 7", "-7", "7.0", "7\n", str(2**63)]),
    )
    assert_function_results(spark, keys.foreign_key, {None: 0, 2.7: 2}, "double")


def test_exact_total_avoids_floating_point_error(spark):
    groups = {
        "parts": [0.1, 0.2],
        "whole": [0.3],
        "cancelled": [0.1, 0.2, -0.3],
        "mixed sizes": [999_999.99, 123_456_789.01, -124_456_788.7],
        "missing": [None],
        "huge": [1e300, 1.0],
        "infinite": [INFINITY, 1.0],
    }
    df = local_frame(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    totals = dict(df.groupBy("name").agg(sums.exact_total("x")).collect())
    assert [totals[name] for name in groups] == [
        0.3,
        0.3,
        0.0,
        0.3,
        0.0,
        1e300,
        INFINITY,
    ]


def test_sums_preserve_precision_beyond_nine_decimal_places(spark):
    groups = [
        [4e-10],
        [1.0000000001],
        [6e-10, 6e-10],
        [1.2e-9],
        [0.1234567890123, -0.1],
        [0.0234567890123],
        [-1e-30],
    ]
    df = local_frame(
        spark,
        [(n, x) for n, values in enumerate(groups) for x in values],
        "n int, x double",
    )
    partial_sums = df.groupBy("n", "x").agg(sums.decimal_sum("x").alias("sums"))
    totals = dict(
        partial_sums.groupBy("n")
        .agg(sums.decimal_sum_value(sums.merge_decimal_sums("sums")))
        .collect()
    )
    assert [totals[n] for n in range(len(groups))] == pytest.approx(
        list(map(sum, groups)), rel=1e-14, abs=0
    )
    assert (totals[2], totals[4]) == (totals[3], totals[5])


def test_ties_get_same_score_and_null_gets_lowest_score(spark):
    thresholds = [1, 1, 1.4, 2.6]
    assert_function_results(
        spark,
        lambda x: scores.quantile_score(x, thresholds),
        {1: 1, 2: 4, 5: 5, None: 1},
        "int",
    )
    assert_function_results(
        spark,
        lambda x: scores.quantile_score(x, thresholds, low_is_good=True),
        {1: 5, 2: 2, 5: 1, None: 1},
        "int",
    )


def test_segment_lower_bounds_are_inclusive(spark):
    labels = ["At Risk"] * 3 + ["Regular"] * 3 + ["Loyal"] * 3 + ["VIP"] * 4
    assert_function_results(
        spark, scores.segment_label, dict(enumerate(labels, 3)), "int"
    )


def test_month_maps_to_period_label_at_each_grain(spark):
    def build_period_labels(month):
        return F.array(
            *[
                periods.period_label(periods.period_code(month, grain))
                for grain in periods.Grain
            ]
        )

    cases = {
        202303: ["2023-03", "2023-Q1", "2023", "ALL"],
        202310: ["2023-10", "2023-Q4", "2023", "ALL"],
    }
    assert_function_results(spark, build_period_labels, cases, "int")
