"""Shares, rounding and cost arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hourly cluster rate used to price runs when no other rate is given, in EUR.
DEFAULT_EUR_PER_HOUR = 2.50


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def percent_of(part: Column | str, whole: Column | str, empty_value: float | None = None) -> Column:
    """Unrounded ``part * 100 / whole``; ``empty_value`` when ``whole`` is 0."""
    pct = F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double"))
    if empty_value is None:
        return pct
    return F.coalesce(pct, F.lit(float(empty_value)))


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact ``floor(numerator / denominator)`` for long columns, denominator > 0.

    A double quotient is within one of the answer; the remainder then corrects
    it with exact long arithmetic.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    q0 = F.floor(n.cast("double") / d.cast("double")).cast("long")
    r = n - q0 * d
    return F.when(r < 0, q0 - 1).when(r >= d, q0 + 1).otherwise(q0)


def percent_half_up(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``part * 100 / whole`` rounded half-up to ``digits`` decimals, exactly.

    Rounding is done on integers, ``floor((2 * part * 100 * 10^d + whole) /
    (2 * whole))``, so a tie such as 0.125 always goes up and no binary
    fraction can push a value across a rounding boundary. Counts must be
    non-negative. NULL when ``whole`` is 0 or NULL.
    """
    scale = 100 * 10**digits
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    units = floor_div(p * F.lit(2 * scale) + w, w * F.lit(2))
    return F.when(w > 0, units.cast("double") / F.lit(float(10**digits)))


def run_cost(seconds: Column | str, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> Column:
    """Cost of a run of ``seconds`` at an hourly rate: ``seconds / 3600 * rate``."""
    return _c(seconds) / F.lit(3600.0) * F.lit(float(eur_per_hour))
