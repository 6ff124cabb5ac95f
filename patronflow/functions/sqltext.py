"""Text snippets for the plain-SQL statements of the jobs.

Several jobs carry a plain relational statement of what they compute, written
for an embedded SQL engine over the raw tables. It serves as an independent
check of the DataFrame code. These helpers spell the exact integer forms of
half-up rounding and calendar arithmetic in that dialect.
"""

from __future__ import annotations


def half_up(num: str, den: str, *, places: int = 2, factor: int = 100, nonzero: bool = False) -> str:
    """``num * factor / den`` rounded half up, for integer expressions.

    NULL unless den > 0, or unless den <> 0 with ``nonzero``.
    """
    n = f"(CAST({num} AS HUGEINT) * {factor * 10**places})"
    d = f"CAST({den} AS HUGEINT)"
    cond = f"{d} <> 0" if nonzero else f"{d} > 0"
    return (
        f"(CASE WHEN {cond} THEN CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
        f" AS DOUBLE) / {10**places} END)"
    )


def pct(num: str, den: str, *, nonzero: bool = False) -> str:
    """Half-up percentage at 2 decimals as DECIMAL(27,2)."""
    return f"CAST({half_up(num, den, nonzero=nonzero)} AS DECIMAL(27,2))"


def cents(x: str) -> str:
    """A 2-decimal money expression as integer cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def whole_days(a: str, b: str) -> str:
    return f"date_sub('day', {a}, {b})"


def whole_months(a: str, b: str) -> str:
    e = f"(CAST({b} AS DATE) - CAST(CAST({b} AS TIME) < CAST({a} AS TIME) AS INTEGER))"
    return f"(date_diff('month', CAST({a} AS DATE), {e}) - CAST(day({e}) < day({a}) AS INTEGER))"


def mean(x: str, *, scale: int, places: int) -> str:
    """Half-up mean of a ``scale``-decimal column over its non-NULL rows, as DOUBLE."""
    total = f"CAST(SUM({x}) * {10**scale} AS HUGEINT)"
    return f"({half_up(total, f'COUNT({x})', places=places - scale, factor=1)} / {10**scale})"
