"""SQL expressions for rounding and division."""

from __future__ import annotations

# Floating-point summation error can push an exact tie just below the rounding boundary. Values are
# shifted away from zero by this tolerance, which exceeds that error but is far smaller than any
# real difference between two averages.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-15


def null_if_nan(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def round_half_up(value: str, places: int) -> str:
    """Round to ``places`` decimals with ties away from zero, regardless of summation order."""
    scale = 10**places
    scaled = f"({value}) * {scale * (1 + _RELATIVE_TOLERANCE)}D + signum({value}) * {_ABSOLUTE_TOLERANCE}D"
    # Adding zero turns -0.0 into 0.0.
    return f"(rint({scaled}) / {scale}D + 0D)"


def ratio(dividend: str, divisor: str) -> str:
    """Divide two expressions, returning null if the divisor is 0."""
    return f"try_divide({dividend}, {divisor})"


def mean(value: str, places: int = 1) -> str:
    """Compute the rounded mean of a group's non-null values."""
    return round_half_up(f"avg({value})", places)


def round_to_tenth(value: str) -> str:
    """Round a double's exact binary value to one decimal place, ties to even, matching Python.

    Multiplying by 10 can introduce a rounding error that creates a false tie. Multiplying by 8 and
    by 2 is exact, so those products recover the error, whose sign breaks the tie.
    """
    scaled = f"({value}) * 10"
    rounding_error = f"({value}) * 2 - ({scaled} - ({value}) * 8)"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return f"(rint({scaled} + IF({is_tie}, signum({rounding_error}) / 4, 0D)) / 10)"


def format_one_decimal(value: str) -> str:
    """Format a double with one decimal place, rounding its exact binary value with ties to even."""
    return f"format_number({value}, '0.0')"
