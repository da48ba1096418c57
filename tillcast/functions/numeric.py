"""Numeric column helpers.

Spark's ``round`` rounds half away from zero for decimals and doubles, which
is the rounding every report here uses (``bround`` would round half to even).
Means of money are taken over a wide decimal so that the result is rounded
once, from the exact mean, and not first to the default ``avg`` scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for sums of 10^20 and exact to 10 places.
EXACT = "decimal(30,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal or integer column, exact to 10 places; NULLs ignored."""
    return F.avg(_col(c).cast(EXACT))


def rounded_mean(c: str | Column, places: int, to_type: str) -> Column:
    """Mean rounded half away from zero to ``places``, cast to ``to_type``."""
    return F.round(exact_mean(c), places).cast(to_type)


def rounded_share(total: str | Column, count: str | Column, places: int, to_type: str) -> Column:
    """A mean from its stored sum and count, rounded as ``rounded_mean`` does; NULL for a count of 0."""
    return F.round(F.try_divide(_col(total).cast("decimal(28,4)"), _col(count).cast("decimal(10,0)")), places).cast(to_type)


def pearson_r(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    NULL when fewer than two pairs exist or either side is constant.  That is
    told by the smallest and largest value: merged partial sums can leave a
    tiny variance where there is none.  Clamped to [-1, 1] against rounding drift.
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    r = F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))
    paired = xd.isNotNull() & yd.isNotNull()
    for side in (xd, yd):
        value = F.when(paired, side)
        r = F.when(F.min(value) < F.max(value), r)
    # greatest/least skip NULLs, so clamp only a non-null r.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
