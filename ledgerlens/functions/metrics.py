"""Exact ratio, rounding and calendar helpers shared by every domain.

Business figures here are rounded half-up (away from zero) on the exact value, not on a binary
approximation of it. Counts and money are exact in Spark (integers and decimals), so ratios of them
are computed with decimal integer arithmetic and only the final, rounded figure becomes a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type for exact ratios: 32 integer digits and 6 places is enough for money sums and counts.
_EXACT = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimals a and positive b, as decimal(38,0)."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def round_ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half-up to ``scale`` places, as a double.

    ``num`` and ``den`` must be exact (integers or decimals with at most 6 places). The result is
    NULL when either side is NULL or ``den`` is 0, never an error or NaN.
    """
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    twice = 2 * factor * 10 ** scale
    scaled = _floor_div(F.abs(n) * F.lit(twice) + F.abs(d), F.abs(d) * F.lit(2))
    value = F.signum(n) * F.signum(d) * scaled.cast("double") / F.lit(float(10 ** scale))
    return F.when(d != 0, value)


def ratio_money(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half-up to 2 places as an exact decimal, for shares of money that must add up again.

    The rules of ``round_ratio`` hold: exact inputs, NULL on a zero denominator.
    """
    n, d = _col(num).cast(_EXACT), _col(den).cast(_EXACT)
    cents = _floor_div(F.abs(n) * F.lit(200) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -cents).otherwise(cents)
    return F.when(d != 0, (signed * F.lit(Decimal("0.01"))).cast("decimal(38,2)"))


def pct(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half-up to ``scale`` places; NULL on a zero denominator."""
    return round_ratio(num, den, scale=scale, factor=100)


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a decimal exactly, or a double by its shortest decimal form, half-up; as a double."""
    return F.round(_col(value), scale).cast("double")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months between two dates, ignoring the day of month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def count_where(condition: Column) -> Column:
    """Rows for which ``condition`` is true (NULL counts as false); 0 on empty input."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
