"""Tests for column functions against hand-computed values and pure-Python equivalents."""

import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from holdfast.functions import csv_text, parsing, text
from holdfast.functions.totals import AggregateSpec
from holdfast.sources.small import create_small_table
from tests import plain_csv
from tests.support import assert_same_rows, records


def applied(spark, column, values, sql_type="string"):
    """Evaluate a column expression for each value of input column ``x`` and return the results."""
    result_df = create_small_table(spark, zip(values), f"x {sql_type}").select(
        column.alias("y")
    )
    return [row["y"] for row in records(result_df)]


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_timestamps_are_parsed_as_utc(spark):
    cases = {
        "2025-02-14": utc(2025, 2, 14),
        "2025-02-14 01:49:13": utc(2025, 2, 14, 1, 49, 13),
        "2025-02-14T01:49:13.663947Z": utc(2025, 2, 14, 1, 49, 13, 663947),
        "2025-02-14 01:49:13.5": utc(2025, 2, 14, 1, 49, 13, 500000),
        "2025-02-14 01:49:13+05:30": utc(2025, 2, 13, 20, 19, 13),
        "2025-02-14 23:00:00-08:00": utc(2025, 2, 15, 7),
        "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
    }
    assert applied(spark, parsing.parse_timestamp("x"), cases) == list(cases.values())


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "now",
        "2025",
        "2025-2-14",
        "2025-02-30",
        "0000-01-01",
        "2025-02-14\n",
        None,
    ]
    inputs += [
        "2025-02-14 24:00:00",
        "2025-02-14 01:49",
        "2025-02-14 01:49:13 UTC",
        " 2025-02-14",
    ]
    assert applied(spark, parsing.parse_timestamp("x"), inputs) == [None] * len(inputs)


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        "40": 40.0,
        " 40 ": 40.0,
        "-2.5": -2.5,
        "1.2e2": 120.0,
        ".5": 0.5,
        "+7.": 7.0,
    }
    cases |= dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "5s", "5d", "0x1p3", "12,5", ".", None]
    )
    assert applied(spark, parsing.parse_number("x"), cases) == list(cases.values())


def test_utc_day_before_and_after_unix_epoch(spark):
    timestamps = [
        utc(2025, 1, 1),
        utc(2025, 1, 1, 23, 59, 59),
        utc(1969, 12, 31, 23, 59, 59, 5),
    ]
    days = applied(spark, parsing.utc_day("x"), timestamps, "timestamp")
    assert days == [date(2025, 1, 1), date(2025, 1, 1), date(1969, 12, 31)]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_number_formatting_matches_python(spark, decimals):
    values = [i / 2000 for i in range(-300, 6000)] + [1234567.5, 1e15 + 0.5, 1e-9]
    formatted = applied(
        spark, text.format_fixed_point(F.col("x"), decimals), values, "double"
    )
    assert formatted == [f"{value:.{decimals}f}" for value in values]
    formatted = applied(
        spark, text.percent(F.col("x"), decimals), values[:-2], "double"
    )
    assert formatted == [f"{value:.{decimals}%}" for value in values[:-2]]


def test_normalise_text_trims_unicode_whitespace_and_lowercases(spark):
    long_gap = "a" + " " * 100_000 + "b"
    cases = {"\t\xa0ÉLÈVE x \n": "élève x", " ": "", None: "", long_gap: long_gap}
    assert applied(spark, text.normalise_text("x"), cases) == list(cases.values())


def test_template_substitution_is_not_recursive(spark):
    rendered = text.render_template(
        "{a} and {b}, {unknown}", a=F.col("x"), b=F.lit("B")
    )
    assert applied(spark, rendered, ["{b} $1 \\"]) == ["{b} $1 \\ and B, {unknown}"]


def test_csv_parsing_matches_reference_reader(spark):
    # Fuzz input built from CSV special characters, so most of it is malformed.
    rng = random.Random(3)
    alphabet = ['"', '"', ",", ",", "\n", "\r\n", "\r", "a", " ", "\\", "é😀", "﻿"]
    inputs = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(4000)]
    parsed = applied(spark, F.transform(csv_text.records("x"), csv_text.fields), inputs)
    assert parsed == [plain_csv.parse_records(content) for content in inputs]


def test_strip_trailing_cr_removes_only_line_ending_cr(spark):
    cases = {"a\r": "a", "é\r\r": "é\r", '"a\r"': '"a\r"', "\r": "", "": ""}
    assert applied(spark, csv_text.strip_trailing_cr("x"), cases) == list(
        cases.values()
    )


def test_parses_very_long_csv_fields(spark):
    field = 'a,"\n' * 200_000
    content = 'x,"{}",y\n'.format(field.replace('"', '""'))
    parsed = applied(
        spark, F.transform(csv_text.records("x"), csv_text.fields), [content]
    )
    assert parsed == [[["x", field, "y"]]]


def test_distinguishes_unclosed_quotes_from_literal_quotes(spark):
    cases = {
        'a,"b': True,
        '"a""': True,
        '5" disk,"b': True,
        '"a",b"': False,
        'a,"b"': False,
    }
    assert applied(spark, csv_text.ends_inside_quotes("x"), cases) == list(
        cases.values()
    )


def test_merged_partial_aggregates_match_full_aggregation(spark):
    spec = AggregateSpec(
        {"evens": "id % 2 = 0"}, {"mass": "id"}, {"low": "id"}, {"high": "id"}
    )
    df = spark.range(3, 50)
    partials_df = df.groupBy(F.expr("id % 7")).agg(*spec.of_rows())
    expected_rows = [{"evens": 23, "mass": 1222, "low": 3, "high": 49}]
    assert_same_rows(df.agg(*spec.of_rows()), expected_rows)
    assert_same_rows(partials_df.agg(*spec.merged()), expected_rows)
    assert_same_rows(df.select(*spec.of_each_row()).agg(*spec.merged()), expected_rows)
