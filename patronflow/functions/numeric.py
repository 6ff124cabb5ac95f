"""Exact decimal ratios and means with half-up rounding.

Rates on the platform are percentages rounded half up. Spark's decimal division
rounds its quotient at a fixed scale before any outer ``round``, which can move
a value that sits just below a rounding boundary. These helpers scale both
operands to integers and round once, with integral division, so the result is
the exact ratio rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT = "decimal(27,2)"


def _unscaled(c: Column, scale: int) -> Column:
    """``c`` times 10**scale as an integral decimal (exact for values of that scale)."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast("decimal(38,0)")


def half_up_ratio(
    num: Column,
    den: Column,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 100,
    places: int = 2,
    result_type: str | None = None,
    nonzero: bool = False,
) -> Column:
    """``num * factor / den`` rounded half up (away from zero) to ``places``.

    NULL unless ``den > 0``, or unless ``den != 0`` with ``nonzero``.
    ``num_scale`` and ``den_scale`` are the decimal scales of the operands (0 for
    counts, 2 for money). A NULL numerator gives NULL.
    """
    scale = max(num_scale, den_scale)
    n, d = _unscaled(num, scale) * F.lit(factor * 10**places), _unscaled(den, scale)
    sign, size = (F.signum(n) * F.signum(d), F.abs(d)) if nonzero else (F.signum(n), d)
    q = sign.cast("long") * F.call_function("div", F.abs(n) * 2 + size, size * 2)
    out = (q.cast("decimal(38,0)") / F.lit(10**places)).cast(result_type or f"decimal(27,{places})")
    return F.when(den != 0 if nonzero else den > 0, out)


def half_up_pct(
    num: Column, den: Column, *, num_scale: int = 0, den_scale: int = 0, nonzero: bool = False
) -> Column:
    """Percentage ``num / den * 100`` at 2 decimals, NULL without a positive (or, with ``nonzero``, any) denominator."""
    return half_up_ratio(num, den, num_scale=num_scale, den_scale=den_scale, nonzero=nonzero)


def cents(amount: Column) -> Column:
    """A single amount in ``decimal(10,2)`` as whole cents.

    Sums of cents are exact as well and take a fraction of the time of wide
    decimals. A long holds the sum of 900 million of the largest amounts.
    """
    return (amount * 100).cast("long")


def from_cents(total: Column, result_type: str) -> Column:
    """Whole cents as an amount."""
    return (total.cast("decimal(20,0)") / 100).cast(result_type)


def half_up_pct_of_counts(part: Column, whole: Column) -> Column:
    """``half_up_pct`` of two counts, NULL unless ``whole > 0``.

    Counts of rows leave room in a long for the whole calculation, which takes
    a fraction of the time of wide decimals; sums of amounts need ``half_up_pct``.
    """
    q = F.signum(part).cast("long") * F.call_function("div", F.abs(part) * 20_000 + whole, whole * 2)
    return F.when(whole > 0, from_cents(q, PCT))


def half_up_pct_of_amounts(part: Column, whole: Column) -> Column:
    """``half_up_pct`` of two single amounts in ``decimal(10,2)``, NULL unless ``whole > 0``."""
    return half_up_pct_of_counts(cents(part), cents(whole))


def half_up_mean(total: Column, count: Column, *, scale: int, places: int, result_type: str) -> Column:
    """Mean from a sum of ``scale``-decimal values and a row count, rounded half up."""
    return half_up_ratio(
        total, count, num_scale=scale, den_scale=0, factor=1, places=places, result_type=result_type
    )

