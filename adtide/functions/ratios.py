"""Exact KPI ratios.

Every ratio in the library is ``factor * num / den`` rounded half away from zero to a fixed
number of places, computed on the exact quotient. Spark's decimal division rounds its result
to a limited scale first, so a second rounding could land on the wrong side of a tie. We take
Spark's quotient as a candidate and correct it by at most one unit in the last place with an
integer test that needs only multiplication:

    R is right  <=>  (2R - 1) * |D|  <=  2 * 10^places * |N|  <  (2R + 1) * |D|

where N, D are num and den scaled to integers (inputs carry at most 6 decimal places) and R
is the candidate's magnitude in units of 10^-places. All of it stays in JVM expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INPUT_SCALE = 6
_INT = "decimal(38,0)"
_WORK = "decimal(38,6)"


def _lit_dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_INT)


def exact_ratio(
    num: Column,
    den: Column,
    places: int,
    out_type: str,
    factor: int = 1,
    positive_divisor: bool = False,
) -> Column:
    """``round_half_away(factor * num / den, places)`` cast to ``out_type``.

    NULL when an operand is NULL or the divisor is 0 (or not positive when
    ``positive_divisor``). Inputs may be integers or decimals with up to 6 places.
    """
    n = num.cast(_WORK) * F.lit(Decimal(factor)).cast("decimal(10,0)")
    d = den.cast(_WORK)
    d_ok = (d > 0) if positive_divisor else (d != 0)
    candidate = F.round(F.try_divide(n, d), places)
    unit = 10**places
    scale = 10**_INPUT_SCALE
    n_int = F.abs(n * _lit_dec(scale)).cast(_INT)
    d_int = F.abs(d * _lit_dec(scale)).cast(_INT)
    r_int = F.abs(candidate * _lit_dec(unit)).cast(_INT)
    lhs = n_int * _lit_dec(2 * unit)
    two = _lit_dec(2)
    one = _lit_dec(1)
    upper = (r_int * two + one) * d_int
    lower = (r_int * two - one) * d_int
    fixed = (
        F.when(lhs >= upper, r_int + one)
        .when(lhs < lower, r_int - one)
        .otherwise(r_int)
    )
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    magnitude = fixed * F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    value = F.when(n == 0, F.lit(0)).otherwise(magnitude * sign)
    return F.when(d_ok & n.isNotNull(), value.cast(out_type)).cast(out_type)
