"""One rule for unusually large debits, exact at its threshold.

A debit is unusual when it lies above the mean plus z population deviations of
its group's positive debits. Over n debits with sum s and sum of squares q that
is n*x - s > z * sqrt(n*q - s*s). Amounts are whole paise, so both sides come
from exact sums, and a debit at the threshold, or one of a row of equal debits,
is never flagged by rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative room for the one rounding of the square root; far below a paisa.
TOLERANCE = 1e-12


def _paise(debit: str) -> Column:
    return F.when(F.col(debit) > 0, (F.col(debit) * 100).cast("decimal(18,0)"))


def debit_sums(debit: str) -> list[Column]:
    """Aggregates debit_n, debit_s and debit_q: count, sum and sum of squares in paise."""
    x = _paise(debit)
    return [F.count(x).alias("debit_n"), F.sum(x).alias("debit_s"), F.sum(x * x).alias("debit_q")]


def is_unusual(debit: str, z: float, n: str = "debit_n", s: str = "debit_s", q: str = "debit_q") -> Column:
    """Whether ``debit`` exceeds the threshold of the group with these sums; never NULL."""
    count, total = F.col(n).cast("decimal(12,0)"), F.col(s).cast("decimal(25,0)")
    above = (count * _paise(debit) - total).cast("double")
    spread = (count * F.col(q).cast("decimal(38,0)") - total * total).cast("double")
    return F.coalesce(above > F.lit(z * (1 + TOLERANCE)) * F.sqrt(F.greatest(spread, F.lit(0.0))), F.lit(False))
