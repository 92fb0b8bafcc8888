from __future__ import annotations

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from courtledger import Season
from courtledger.functions import display, numbers, text
from courtledger.pages.reports import GAME_LOG_HEADINGS, format_as_report
from tests.support import frame


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a SQL expression for each input value of column x."""

    def evaluate_expr(expr: str, data_type: str, inputs) -> list:
        df = frame(spark, f"x {data_type}", [{"x": value} for value in inputs])
        return [row[0] for row in df.selectExpr(expr).collect()]

    return evaluate_expr


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_rounding_matches_decimal_round_half_up(evaluate, places):
    fractions = [[a, b] for a in range(-1200, 1200) for b in (7, 8, 20, 200, 2000)]
    step = Decimal(1).scaleb(-places)
    expected = [
        float((Decimal(a) / b).quantize(step, ROUND_HALF_UP)) for a, b in fractions
    ]
    assert (
        evaluate(numbers.round_half_up("x[0] / x[1]", places), "array<long>", fractions)
        == expected
    )


def test_rounding_tolerates_only_floating_point_error(evaluate):
    inputs = [110.25 - 110.2, 0.0499999, 1e9 + 0.25, None]
    assert evaluate(numbers.round_half_up("x", 1), "double", inputs) == [
        0.1,
        0.0,
        1e9 + 0.3,
        None,
    ]


def test_rounding_never_returns_negative_zero(evaluate):
    assert (
        math.copysign(1, *evaluate(numbers.round_half_up("x", 1), "double", [-0.01]))
        == 1
    )


def test_minutes_played_matches_python_rounding(evaluate):
    durations = [
        (minutes, seconds) for minutes in range(-3, 70) for seconds in range(-5, 100)
    ]
    inputs = [f"{minutes}:{seconds:02d}" for minutes, seconds in durations]
    expected = [round(minutes + seconds / 60, 1) for minutes, seconds in durations]
    assert evaluate(text.minutes_played("x"), "string", inputs) == expected
    assert evaluate(text.has_played("x"), "string", inputs) == [
        value > 0 for value in expected
    ]


def test_minutes_parsing_edge_cases(evaluate):
    cases = {
        " 7:05 ": ("ok", 7.1),
        "+7 : 30": ("ok", 7.5),
        "18:45:xx": ("ok", 18.8),
        "999999999:0": ("ok", 999999999.0),
        None: ("missing", None),
        "": ("missing", None),
        "12": ("missing", None),
        "17:": ("malformed", None),
        "31.0:12": ("malformed", None),
        "1234567890:00": ("malformed", None),
        "12:30\n": ("malformed", None),
        "１２:３０": ("malformed", None),
    }
    parse_expr = f"struct({text.minutes_status('x')}, {text.minutes_played('x')})"
    assert evaluate(parse_expr, "string", cases) == list(cases.values())


def test_win_loss_record_parses_only_when_both_parts_are_numeric(evaluate):
    valid = ["50-32", " 50 - 32 ", "50-32-1"]
    invalid = ["50", "50–32", "50-", "x-3", "-5-3", None]
    parse_expr = f"struct({text.parse_wins('x')}, {text.parse_losses('x')})"
    assert (
        evaluate(parse_expr, "string", valid + invalid)
        == [(50, 32)] * 3 + [(None, None)] * 6
    )


def test_formats_month_and_zone_labels(evaluate):
    month_expr = f"struct({text.month_key('x')}, {text.month_label('x')})"
    assert evaluate(month_expr, "date", [date(2025, 12, 31)]) == [
        ("2025-12", "Dec 2025")
    ]
    zones = ["Mid-Range", "mid-range", None]
    assert evaluate(text.zone_label("x"), "string", zones) == ["Mid", "mid-range", None]


def test_percent_difference_is_relative_to_second_value(evaluate):
    cases = {
        (110.0, 100.0, True): ("a", "+10.0%", "-10.0%"),
        (100.0, 110.0, True): ("b", "-9.1%", "+9.1%"),
        (110.0, 100.0, False): ("b", "-10.0%", "+10.0%"),
        (-1.0, -4.0, True): ("a", "+75.0%", "-75.0%"),
        (5.0, 0.0, True): ("a", "+0.0%", "-0.0%"),
        (3.0, 3.0, True): (None, None, None),
        (None, 0.0, True): (None, None, None),
    }
    comparison_expr = f"struct({', '.join(display.compare_values('x.a', 'x.b', 'x.higher').values())})"
    data_type = "struct<a double, b double, higher boolean>"
    assert evaluate(comparison_expr, data_type, cases) == list(cases.values())


def test_format_one_decimal_matches_python_formatting(evaluate):
    rng = random.Random(1)
    inputs = [n / 1000 * 100 for n in range(-50, 1000)] + [n / 100 for n in range(2000)]
    inputs += [rng.uniform(0, 1e7) for _ in range(200)]
    formatted = evaluate(numbers.format_one_decimal("x"), "double", inputs)
    assert formatted == [f"{value:.1f}" for value in inputs]


def test_report_formats_cells_by_column_name_and_type(spark):
    df = frame(
        spark,
        "id long, `WIN%` double, min double, wins long, game_date date",
        [
            {
                "id": 1,
                "WIN%": 0.475,
                "min": 18.0,
                "wins": 1234,
                "game_date": date(2026, 1, 2),
            },
            {"id": 2, "WIN%": 47.5, "min": 1500.25},
            {"id": 3, "WIN%": 1.0, "min": math.nan},
        ],
    )
    report_df = format_as_report(df, GAME_LOG_HEADINGS, keep=["id"])
    assert report_df.columns == ["id", "WIN%", "MIN", "wins", "Date"]
    assert report_df.collect() == [
        (1, "47.5%", "18", "1234", "2026-01-02"),
        (2, "47.5%", "1500.2", "—", "—"),
        (3, "100.0%", "—", "—", "—"),
    ]


def test_season_months_span_year_boundary():
    season = Season("x", date(2025, 11, 30), date(2026, 1, 1))
    assert season.months == [date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1)]
    assert season.day_count == 33
