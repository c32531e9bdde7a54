"""Exact integer forms of the planning formulas.

Dividing first and rounding up afterwards can add a unit: ceil(31 / 60 * 60) is 32 in binary
floating point and MOQ rounding can turn that unit into a whole extra lot.  Every formula here
multiplies before it divides and uses integer division, so results are exact for any input.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    """Columns pass through, strings name columns, other values become literals."""
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def int_div(num, den) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(num), _col(den))


def ceil_div(num, den) -> Column:
    """ceil(num / den) for num >= 0 and den > 0, in integers."""
    num, den = _col(num), _col(den)
    return int_div(num + den - 1, den)


def nonzero(c) -> Column:
    """NULL for zero, so that ``max``/``avg`` skip values that mean "not set"."""
    return F.nullif(_col(c), F.lit(0))


def shortfall_units(demand_units, demand_days, extra_units, position, lookback) -> Column:
    """max(0, ceil(demand_units * demand_days / lookback + extra_units - position)), exactly.

    ``demand_units`` is the lookback quantity; everything is scaled by ``lookback`` so only
    one integer division remains.
    """
    n = _col(lookback).cast("long")
    scaled = _col(demand_units) * _col(demand_days) + (_col(extra_units) - _col(position)) * n
    return F.when(scaled > 0, ceil_div(scaled, n)).otherwise(F.lit(0).cast("long"))


def round_up_to_multiple(qty, lot) -> Column:
    """Round a non-negative quantity up to a multiple of a positive lot; other lots leave it."""
    qty, lot = _col(qty), _col(lot)
    return F.when(qty <= 0, F.lit(0).cast("long")).when(
        lot > 0, ceil_div(qty, lot) * lot
    ).otherwise(qty)


def round_ratio(num, den, scale: int, precision: int = 24) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as decimal(precision, scale).

    ``num`` and ``den`` must be integral Columns and ``den`` > 0 (NULL otherwise).
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    factor = 10 ** scale
    k = F.signum(num).cast("long") * int_div(F.abs(num) * (2 * factor) + den, den * 2)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    value = (k.cast(T.DecimalType(precision, 0)) * unit).cast(T.DecimalType(precision, scale))
    return F.when(den > 0, value)


def scaled_long(dec, scale: int) -> Column:
    """A decimal with at most ``scale`` places as the integer dec * 10^scale."""
    return (_col(dec) * F.lit(10 ** scale)).cast("long")
