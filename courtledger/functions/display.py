"""Display formatting for report cells and side-by-side comparisons."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, StructField

from courtledger.functions.columns import identifier
from courtledger.functions.numbers import format_one_decimal, null_if_nan

EMPTY_CELL = "—"
# A floating-point column is a percentage if its lowercase name contains one of these.
PERCENTAGE_MARKERS = ("%", "pct", "rate", "win")


def format_cell(field: StructField) -> str:
    """Format a column's values as report text based on its name and type.

    Percentages up to 1.0 are treated as fractions, and larger ones as already scaled. Other
    floating-point values get one decimal place, or none if they are whole numbers.
    """
    value = identifier(field.name)
    if not isinstance(field.dataType, (DoubleType, FloatType)):
        return f"coalesce(CAST({value} AS STRING), '{EMPTY_CELL}')"
    value = null_if_nan(value)
    if any(marker in field.name.lower() for marker in PERCENTAGE_MARKERS):
        text = (
            format_one_decimal(f"IF({value} <= 1, {value} * 100, {value})") + " || '%'"
        )
    else:
        integer_text = f"format_number({value} + 0D, '0')"
        text = (
            f"IF({value} = rint({value}), {integer_text}, {format_one_decimal(value)})"
        )
    return f"coalesce({text}, '{EMPTY_CELL}')"


def compare_values(a: str, b: str, higher_is_better: str) -> dict[str, str]:
    """Return expressions for the better side and each side's signed delta as a percentage of ``b``.

    All three are null if the values are equal or either is null. The delta is 0 if ``b`` is 0.
    """
    a_is_better = f"IF({a} <> {b}, ({a} > {b}) = {higher_is_better}, NULL)"
    pct_diff = (
        format_one_decimal(f"IF({b} = 0, 0D, abs(({a} - {b}) / {b}) * 100)") + " || '%'"
    )

    def build_case_expr(if_a: str, if_b: str) -> str:
        return (
            f"CASE {a_is_better} WHEN true THEN '{if_a}' WHEN false THEN '{if_b}' END"
        )

    return {
        "better": build_case_expr("a", "b"),
        "delta_a": f"{build_case_expr('+', '-')} || {pct_diff}",
        "delta_b": f"{build_case_expr('-', '+')} || {pct_diff}",
    }
