"""Edge-case tests for row-level column expressions."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcast.functions import dates, deals, numeric, text
from funnelcast.functions.sql import quote
from funnelcast.functions.states import STATE_NAMES, state_code


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, column_type: str, values) -> list:
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in frame(f"x {column_type}", [(value,) for value in values])
            .select(column)
            .collect()
        ]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts an expression maps each dictionary key to its value."""

    def assert_mapping(expression, column_type: str, expected: dict) -> None:
        assert dict(zip(expected, apply(expression, column_type, expected))) == expected

    return assert_mapping


def test_quote_round_trips_special_characters(spark):
    texts = [
        "",
        "it's",
        'a "b"',
        "back\\slash\\",
        "line\nbreak",
        "${spark.master}",
        "50%_",
        "\\%",
        "\U0001f600",
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


def test_parse_counts_accepts_finite_decimals_and_defaults_to_zero(check):
    valid_cases = {
        "0": 0,
        "7": 7,
        " 12 ": 12,
        "3.0": 3,
        "-1e1": -10,
        ".5": 0.5,
        "7.": 7,
        "+3": 3,
    }
    invalid_values = [
        None,
        "",
        "-",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "1f",
        "0x10",
        "\t2",
        "2\n",
        "1 2",
        "e5",
    ]
    check(
        text.parse_counts(["x"])[0],
        "string",
        valid_cases | dict.fromkeys(invalid_values, 0),
    )


def test_clean_category_trims_unicode_whitespace_and_preserves_case(check):
    padded = "\t\N{NO-BREAK SPACE}co op\N{IDEOGRAPHIC SPACE}\n"
    check(
        text.clean_category("x"),
        "string",
        {padded: "co op", "Civic ": "Civic", "  ": "", None: "Unknown"},
    )


def test_parses_boolean_flags(check):
    check(
        text.parse_boolean_flag("x"),
        "string",
        {"TRUE": 1, "on": 1, "Off": 0, "n": 0, " true": None, "2": None, None: None},
    )


def test_normalizes_state_codes(check):
    known = {" ca ": "CA", "California\t": "CA", "district of columbia": "DC"}
    unrecognized = dict.fromkeys(["Ontario", "N.Y.", "NEW  YORK", "PR"], "OTHER")
    check(
        state_code("x"),
        "string",
        known
        | unrecognized
        | dict.fromkeys([None, " ", "-", "n/a", "none"], "Unknown"),
    )
    assert len(STATE_NAMES) == 51


def test_amount_buckets_include_upper_bound(check):
    expected = {
        None: "$0",
        0: "$0",
        -1: "1-5K",
        5000: "1-5K",
        5000.01: "5K-100K",
        750000: "100K-750K",
        750001: "750K+",
    }
    check(deals.amount_bucket("x"), "double", expected)


def test_is_owner_inactive_requires_known_inactive_human(frame):
    flags = [
        (is_active, is_non_human)
        for is_active in (0, 1, None)
        for is_non_human in (0, 1, None)
    ]
    owners_df = frame("owner_is_active int, owner_is_non_human int", flags)
    assert [
        row[0] for row in owners_df.select(deals.is_owner_inactive()).collect()
    ] == [True] + [False] * 8


def test_model_route_and_scoring_age(check):
    check(
        deals.model_route("x"),
        "int",
        {0: "suspect", 1: "suspect", 2: "prospect_plus", None: "prospect_plus"},
    )
    check(deals.scoring_age(365, "x"), "int", {None: 0, -4: 0, 47: 47, 9000: 365})


def test_fiscal_year_starts_in_february(frame):
    days = [date(2025, 12, 31) + timedelta(days=offset) for offset in range(400)]
    close_dates_df = frame(
        "x timestamp_ntz",
        [(datetime(day.year, day.month, day.day, 23, 59),) for day in days],
    )
    periods_df = close_dates_df.select(
        dates.fiscal_year("x").alias("year"), dates.fiscal_quarter("x").alias("quarter")
    )
    labels = dict(
        zip(
            days,
            (
                row[0]
                for row in periods_df.select(
                    dates.quarter_label("year", "quarter")
                ).collect()
            ),
        )
    )
    boundary_dates = [
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 7, 31),
        date(2026, 8, 1),
    ]
    assert [labels[day] for day in boundary_dates] == [
        "FY25Q4",
        "FY26Q1",
        "FY26Q2",
        "FY26Q3",
    ]
    assert labels == {day: dates.quarter_name(day) for day in days}
    assert dates.quarter_start(date(2026, 1, 31), -1) == date(2025, 8, 1)


def test_probability_bins_include_upper_bound(check):
    check(
        numeric.probability_bin("x"),
        "double",
        {0: 1, 0.1: 1, 0.3: 3, 0.1 + 0.2: 4, 0.7: 7, 1: 10},
    )
    check(
        numeric.score_bucket("x"),
        "double",
        {0: 1, 0.01: 1, 0.25: 4, 0.5: 5, 0.51: 6, 1: 7},
    )


def test_binary_search_counts_smaller_elements(check):
    check(
        numeric.count_below("array(1, 3, 3, 8)", "x", 4),
        "int",
        {0: 0, 1: 0, 2: 1, 3: 1, 4: 3, 8: 3, 9: 4},
    )


def test_digamma_satisfies_harmonic_number_identity(apply):
    expected = np.r_[0, np.cumsum(1 / np.arange(1, 500))] - np.euler_gamma
    np.testing.assert_allclose(
        apply(numeric.digamma("x"), "bigint", range(1, 501)), expected, atol=2e-8
    )
