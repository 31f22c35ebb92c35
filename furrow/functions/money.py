"""Exact decimal money arithmetic.

Spark divides wide decimals to six places and then rounds, which can double-round a percentage (12.344999996 becomes
12.345 and then 12.35). These helpers work in integer cents so the rounding is exact and halves go away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """Cast to the report money type."""
    return c.cast(MONEY)


def _cents(c: Column) -> Column:
    return (c.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def ratio_rounded(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round_half_away_from_zero(scale * num / den, places) computed exactly; NULL when den is NULL or 0.

    Both inputs are money (two decimals). With a = num in cents and b = den in cents, the value scaled by
    10**places is scale * 10**places * a / b, and rounding half away from zero is
    sign * floor((2 * scale * 10**places * |a| + |b|) / (2 * |b|)).
    """
    a = _cents(num)
    b = _cents(den)
    factor = F.lit(2 * scale * 10**places).cast("decimal(20,0)")
    q_floor = _int_div(factor * F.abs(a) + F.abs(b), F.lit(2) * F.abs(b))
    signed = F.when((F.signum(a) * F.signum(b)) < 0, -q_floor).otherwise(q_floor)
    out = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(b.isNull() | (b == 0) | a.isNull(), F.lit(None).cast(f"decimal(38,{places})")).otherwise(out)


def _int_div(x: Column, y: Column) -> Column:
    """Integer division of non-negative whole decimals, exact (no floating point)."""
    x = x.cast("decimal(38,0)")
    y = y.cast("decimal(38,0)")
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def percent(num: Column, den: Column, places: int) -> Column:
    """100 * num / den rounded half away from zero to ``places``; NULL when den is NULL or 0."""
    return ratio_rounded(num, den, places, scale=100)
