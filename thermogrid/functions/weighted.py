"""Weighted means as plain aggregate expressions.

Both forms are built from SUM/MAX only, so Spark runs them as partial (map-side) plus final hash aggregation:
a key holding a third of all rows is reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermogrid.functions.values import col_of


def weighted_mean_skip_missing(x: str | Column, w: str | Column) -> Column:
    """Mean of x weighted by w over rows where x is known.

    Rows with NULL x leave both numerator and denominator. NULL when no row is left or the weights sum to 0.
    """
    x, w = col_of(x), col_of(w)
    known = x.isNotNull()
    num = F.sum(F.when(known, x * w))
    den = F.sum(F.when(known, w))
    return F.try_divide(num, den)


def weighted_mean_strict(x: str | Column, w: str | Column) -> Column:
    """Mean of x weighted by w where any unknown that matters makes the result unknown.

    NULL when a weight is NULL, when some x is NULL with a non-zero weight, or when the weights sum to 0.
    Rows with weight 0 do not contribute (their x may be NULL).
    """
    x, w = col_of(x), col_of(w)
    poisoned = F.max((w.isNull() | (x.isNull() & (w != 0))).cast("int"))
    num = F.coalesce(F.sum(F.when(w != 0, x * w)), F.lit(0.0))
    den = F.sum(w).cast("double")
    return F.when(poisoned == 0, F.try_divide(num, den))
