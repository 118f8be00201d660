"""Column expressions shared by the analyses.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands in for a missing dimension value.
MISSING_TEXT = "N/A"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c: str | Column) -> Column:
    """A money or quantity value with null and NaN read as 0."""
    x = col_of(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def dimension(c: str | Column) -> Column:
    """A text dimension with null read as 'N/A'; any other text kept as is."""
    return F.coalesce(col_of(c).cast("string"), F.lit(MISSING_TEXT))


#: Amounts are added up in millionths, so sums do not depend on the order of the rows.
UNITS = 1_000_000
#: Amounts from here on are no real sales; they are added as they are.
HUGE = 1e12


def total(c: str | Column) -> Column:
    """The sum of an amount, rounded once at the end: equal amounts in any order give equal sums.

    Whole numbers and millionths are added up as integers.
    """
    x = col_of(c).cast("double")
    usual, huge = F.when(F.abs(x) < HUGE, x), F.sum(F.when(F.abs(x) >= HUGE, x))
    whole, parts = F.sum(F.floor(usual)), F.sum(F.rint((usual - F.floor(usual)) * UNITS).cast("bigint"))
    exact = (whole.cast("decimal(20,0)") + parts.cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("double")
    return F.coalesce(exact + huge, exact, huge)


def _in_units(x: Column) -> Column:
    units = F.rint(x * UNITS)
    return F.when((F.abs(units) < 2**53) & (units / UNITS == x), units)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or null.

    Amounts with up to six decimals are divided as integers, so that equal
    ratios are equal numbers: 0.3 / 3 is 0.1.
    """
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.coalesce(F.try_divide(_in_units(num), _in_units(den)), F.try_divide(num, den))


def exactly(c: str | Column) -> Column:
    """An amount as a decimal, for comparing products; null if it is no real amount."""
    return col_of(c).try_cast("decimal(28,6)")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when den is not positive (the monthly order value rule)."""
    den = col_of(den)
    return F.when(den > 0, ratio(num, den)).otherwise(F.lit(0.0))


def relative_change(last: str | Column, base: str | Column) -> Column:
    """(last - base) / base, null unless base is positive."""
    last, base = col_of(last), col_of(base)
    return F.when(base > 0, (last - base) / base)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, keeping microseconds."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)

