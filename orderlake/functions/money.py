"""Exact money arithmetic.

Amounts arrive as doubles. Each is rounded half up to whole cents and summed as a
decimal, so totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderlake.schemas import MONEY

_WIDE = "decimal(38,0)"


def cents(amount: Column, dtype=MONEY) -> Column:
    """An amount rounded half up to cents; null for null, NaN and infinite values."""
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when(finite, amount).cast(dtype)


def ratio_half_up(num: Column, num_scale: int, den: Column, den_scale: int,
                  out_scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up (away from zero) to ``out_scale`` places.

    ``num`` and ``den`` are decimals (or integers) with the given scales. The division
    runs on unscaled integers, so exactly one rounding happens. Null when ``den`` is
    zero or null.
    """
    shift = out_scale + den_scale - num_scale
    n = (num * F.lit(10 ** num_scale)).cast(_WIDE) * F.lit(factor)
    d = (den * F.lit(10 ** den_scale)).cast(_WIDE)
    if shift >= 0:
        n = n * F.lit(10 ** shift)
    else:
        d = d * F.lit(10 ** (-shift))
    negative = (n < 0) != (d < 0)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    unscaled = F.when(negative, -magnitude).otherwise(magnitude)
    scaled = unscaled.cast(_WIDE) / F.lit(10 ** out_scale)
    return F.when(d != 0, scaled.cast(f"decimal(38,{out_scale})"))
