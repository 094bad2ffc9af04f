"""Dense 31-slot grids: every slot of every observed entity-month.

The grid is built by grouping each entity-month's (at most 31) summary
rows into a slot map and exploding the 31 slots against it -- one shuffle
and no join, and a NULL entity keeps its own values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpack.functions.arrays import slot_spine
from slotpack.functions.calendar import is_padding, slot_date
from slotpack.spec import CompactSpec


def slot_calendar(months: DataFrame, month_col: str = "activity_month",
                  slot_col: str = "reverse_day_index") -> DataFrame:
    """Each distinct non-NULL month x slots 0..30 with its date and padding flag."""
    m = months.select(month_col).where(F.col(month_col).isNotNull()).distinct()
    return (m.select(month_col, F.explode(slot_spine()).alias(slot_col))
             .select(month_col, slot_col,
                     slot_date(month_col, slot_col).alias("slot_date"),
                     is_padding(month_col, slot_col).alias("is_padding")))


def dense_grid(summary: DataFrame, spec: CompactSpec) -> DataFrame:
    """31 rows per observed entity-month; measures NULL where the slot had no rows."""
    entry = F.struct(F.col(spec.slot_col).cast("int").alias("slot"),
                     F.struct(*[F.col(m.daily) for m in spec.measures]).alias("v"))
    grouped = (summary.where(F.col(spec.month_col).isNotNull())
                      .groupBy(*spec.keys, spec.month_col)
                      .agg(F.map_from_entries(F.collect_list(entry)).alias("_slots")))
    rows = grouped.select(*spec.keys, spec.month_col, "_slots",
                          F.explode(slot_spine()).alias(spec.slot_col))
    return rows.select(*spec.keys, spec.month_col, spec.slot_col,
                       *[F.try_element_at(F.col("_slots"), F.col(spec.slot_col))[m.daily]
                         .alias(m.daily) for m in spec.measures])


def zero_fill(grid: DataFrame, spec: CompactSpec) -> DataFrame:
    """Activity flag plus typed measures with NULL replaced by zero."""
    n = F.col(spec.count.daily)
    return grid.select(
        *spec.keys, spec.month_col, spec.slot_col,
        F.when(n.isNotNull() & (n > 0), F.lit(1)).otherwise(F.lit(0)).alias(spec.flag_grid),
        *[F.coalesce(F.col(m.daily).cast(m.dtype), F.lit(m.zero).cast(m.dtype)).alias(m.grid)
          for m in spec.measures])
