"""Unit tests for column expressions. All malformed input is synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import classes, dates, measures, parsing, text
from tallyhouse.models.calendar import build_date_dimension
from tallyhouse.operators.frames import create_local_df
from tests.support import collect_sorted


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = create_local_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(collect_sorted(df.select("value", column_fn("value").alias("result"))))
        == cases
    )


def aggregate(spark, agg_fn, amounts, num_partitions: int = 1):
    df = create_local_df(spark, [(amount,) for amount in amounts], "amount double")
    return df.repartition(num_partitions).agg(agg_fn("amount")).first()[0]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2025-01-02T23:59:59.999": date(2025, 1, 2),
    }
    invalid_inputs = (
        "2023-02-29",
        "2025-13-02",
        "0000-01-01",
        "2024",
        "2024-3-1",
        "03/11/2024",
        "2024-03-11x",
        "",
        None,
    )
    assert_maps(spark, parsing.parse_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_whole_accepts_only_integers(spark):
    invalid_inputs = ("12.0", "1e3", "n/a", "12\n", "9" * 30, "", None)
    assert_maps(
        spark,
        parsing.parse_whole,
        {"12": 12, " -3 ": -3, "+7": 7} | dict.fromkeys(invalid_inputs),
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    invalid_inputs = (
        "$5",
        "5,10",
        "750ml",
        "1e3",
        "NaN",
        "Infinity",
        "5d",
        "(1.00)",
        "",
        None,
    )
    assert_maps(
        spark,
        parsing.parse_decimal,
        {"12.50": 12.5, " -3 ": -3.0} | dict.fromkeys(invalid_inputs),
    )


def test_cleaning_trims_outer_whitespace_and_preserves_inner(spark):
    assert_maps(
        spark,
        text.cleaned,
        {"\t café  au\tlait\r\n": "CAFÉ  AU\tLAIT", " \f": "", None: None},
    )


@pytest.mark.parametrize("gap", ["  ", "\t", "\n", "\f", "\r", " \t "])
def test_name_key_collapses_whitespace(spark, gap):
    assert_maps(
        spark,
        text.name_key,
        {f"{gap}old{gap}mill co{gap}": "OLD MILL CO", "tidy name": "TIDY NAME"},
    )


def test_legal_suffixes_are_removed_as_whole_words(spark):
    cases = {
        "Foo, Inc. Bar LLC": "FOO BAR",
        "LLCO INC": "LLCO",
        "Incorporated": "",
        "zinc_corp": "ZINC_CORP",
    }
    assert_maps(spark, text.without_legal_suffix, cases)


def test_primary_name_extracts_first_delimited_name(spark):
    assert_maps(
        spark,
        text.primary_name,
        {"a ltd. / b;c": "A", "a|b": "A", "/b": "", "a\nb": "A\nB"},
    )


def test_non_positive_amounts_are_classified_as_returns(spark):
    assert_maps(
        spark,
        classes.transaction_type,
        {5.0: "SALE", 0.0: "RETURN", -5.0: "RETURN", None: "SALE"},
        "double",
    )


def test_churn_stage_upper_bounds_are_inclusive(spark):
    stages = {None: 0, 0: 1, 30: 1, 31: 2, 60: 2, 61: 3, 90: 3, 91: 4}
    statuses = (
        "NO_ACTIVITY",
        "ACTIVE",
        "AT_RISK_30_60",
        "AT_RISK_60_90",
        "CHURNED_90_PLUS",
    )
    assert_maps(spark, classes.churn_stage, stages, "int")
    assert_maps(
        spark,
        classes.churn_status,
        {days: statuses[stage] for days, stage in stages.items()},
        "int",
    )


def test_day_boundaries_use_utc_regardless_of_session_timezone(spark):
    day = date(2024, 3, 10)
    assert_maps(spark, dates.utc_midnight, {day: datetime(2024, 3, 10)}, "date")
    assert_maps(
        spark,
        lambda column: dates.to_utc_date(dates.utc_midnight(column)),
        {day: day},
        "date",
    )
    assert_maps(
        spark,
        lambda column: dates.format_utc_timestamp(dates.utc_midnight(column)),
        {day: "2024-03-10 00:00:00+00"},
        "date",
    )


def test_week_numbers_match_the_standard_library(spark):
    for day, week, iso_week in collect_sorted(
        build_date_dimension(spark), "date_day", "week_of_year", "iso_week"
    ):
        assert (week, iso_week) == (int(day.strftime("%U")), day.isocalendar().week)


@pytest.mark.parametrize(("digits", "places"), [(3, 2), (8, 2), (12, 2), (14, 8)])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(
    spark, digits, places
):
    rng = random.Random(digits)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-places)
        for _ in range(2000)
    ]
    sums = {
        aggregate(spark, measures.exact_sum, map(float, amounts), num_partitions)
        for num_partitions in (1, 7)
    }
    assert sums == {float(sum(amounts))}


@pytest.mark.parametrize(
    "amounts", [(0.1, 0.2, -0.3), (987654321098.12, 0.07, -987654321098.19)]
)
def test_offsetting_sales_and_returns_sum_to_exactly_zero(spark, amounts):
    assert aggregate(spark, measures.exact_sum, amounts) == 0
    assert aggregate(spark, measures.concentration, amounts) is None


def test_sums_handle_null_and_very_large_amounts(spark):
    assert aggregate(spark, measures.exact_sum, [None]) is None
    assert aggregate(spark, measures.total, [None]) == 0
    assert aggregate(spark, measures.exact_sum, [1e40, 1.5]) == 1e40


def test_concentration_is_the_sum_of_squared_shares(spark):
    assert aggregate(
        spark, measures.concentration, [50.0, 30.0, 20.0, None]
    ) == pytest.approx(0.38)


def test_top_name_by_amount_skips_null_names_and_breaks_ties_by_name(spark):
    df = create_local_df(
        spark,
        [(None, 9.0), ("b", 5.0), ("a", 5.0), ("", 1.0)],
        "name string, amount double",
    )
    assert df.agg(measures.top_name_by_amount("name", col("amount"))).first()[0] == "a"
