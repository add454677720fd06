"""Numeric helpers shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(n: str, d: str) -> Column:
    """100 * n / d rounded half away from zero to two places, NULL when d is 0.

    Computed in exact integer arithmetic (``(20000 n + d) div 2d`` hundredths) so
    that no intermediate rounding of the quotient can move the result; both
    arguments are non-negative counts.
    """
    hundredths = F.expr(f"(CAST({n} AS BIGINT) * 20000 + {d}) div (2 * CAST({d} AS BIGINT))")
    return F.when(F.col(d) != 0, hundredths.cast("double") / F.lit(100.0))


def mean(total: Column, count: Column) -> Column:
    """Unrounded mean as a double.

    The quotient is taken as a decimal of 20 places, so that equal means are equal doubles
    whatever the sums and counts that they come from."""
    return (total.cast("decimal(28,10)") / count.cast("decimal(14,0)")).cast("double")
