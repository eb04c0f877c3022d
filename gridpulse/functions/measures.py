"""Exact sums and means, and the two rounding conventions of the reports.

Floating-point addition is not associative, so a plain ``sum`` of doubles
changes in its last bits with the shuffle layout and the partition count.
Reports round those sums to 1 or 2 decimals, where a last-bit change can flip
a digit. The helpers here add decimals instead, which gives an exact,
order-independent total that is converted to double once, at the end.

Two rounding conventions exist:

* ``half_up`` rounds the decimal value half away from zero (SQL ``ROUND``).
* ``half_even`` scales, rounds to the nearest integer with ties to even and
  scales back, the convention of NumPy's ``round`` used for the stored
  asset-month metrics and the fleet KPIs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Holds doubles with all their digits from 0.1 on, and totals up to 20 digits before the point.
EXACT = DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Sum through :data:`EXACT`, as a double; null when every value is null."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def exact_mean(c) -> Column:
    """Mean through :data:`EXACT`; null if every value is null."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def half_up(c, digits: int) -> Column:
    """Round half away from zero on the decimal value (SQL ``ROUND``)."""
    return F.round(_col(c), digits)


def half_even(c, digits: int) -> Column:
    """Scale, round to nearest with ties to even, scale back (NumPy style)."""
    factor = float(10**digits)
    return F.rint(_col(c) * factor) / factor
