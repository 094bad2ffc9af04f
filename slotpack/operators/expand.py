"""Turning packed arrays back into dated rows.

``days`` chooses which slots come back:

* ``active``: slots whose row count is above zero (the default);
* ``calendar``: every real day of the month, idle days as zeros;
* ``all``: all 31 slots; padding slots decode into the previous month.

The expansion is a generator (``posexplode`` of zipped arrays) over each
row on its own, so it needs no shuffle, and filters on the entity keys
pass through it to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpack.functions.calendar import days_in_month, slot_date
from slotpack.spec import CompactSpec

DAYS = ("active", "calendar", "all")


def expand(compact: DataFrame, spec: CompactSpec, days: str = "active",
           measures=None, keep_slot: bool = False) -> DataFrame:
    """One row per entity-month and selected slot, dated last day minus slot.

    Output: keys, month, date, then the slot's elements named by each
    measure's expanded name.  ``measures`` limits which arrays are read.
    """
    if days not in DAYS:
        raise ValueError(f"days must be one of {DAYS}")
    ms = list(measures) if measures else list(spec.measures)
    if spec.count not in ms:
        ms = [spec.count, *ms]
    zipped = F.arrays_zip(*[F.col(m.array).alias(m.expanded) for m in ms])
    rows = compact.select(*spec.keys, spec.month_col,
                          F.posexplode(zipped).alias("_slot", "_v"))
    if days == "active":
        rows = rows.where(F.col("_v")[spec.count.expanded] > 0)
    elif days == "calendar":
        rows = rows.where(F.col("_slot") < days_in_month(spec.month_col))
    cols = [*spec.keys, spec.month_col,
            slot_date(spec.month_col, "_slot").alias(spec.date_col)]
    if keep_slot:
        cols.append(F.col("_slot").cast("int").alias(spec.slot_col))
    cols += [F.col("_v")[m.expanded].alias(m.expanded) for m in ms]
    return rows.select(*cols)
