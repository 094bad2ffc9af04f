"""Joins where a NULL key matches a NULL key.

Entity keys may be NULL (an unknown vendor is still a vendor), so joins
between tables keyed by entity use null-safe equality.  Spark plans
``<=>`` as an ordinary hash or sort-merge equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_nullsafe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the result keeps one copy of each key.

    Both sides' keys are renamed before the join, so the condition refers
    to columns by unique names even when one side derives from the other.
    The result has the left side's columns (keys in place, taken from the
    left) followed by the right side's other columns, which must not clash
    with the left's.
    """
    lk = left.select(*[F.col(c).alias(f"_lk_{c}") if c in keys else F.col(c) for c in left.columns])
    rk = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_lk_{k}").eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    joined = lk.join(rk, cond, how)
    return joined.select(*[F.col(f"_lk_{c}").alias(c) if c in keys else F.col(c) for c in left.columns],
                         *[c for c in right.columns if c not in keys])
