"""Packing daily rows into one row per entity-month of 31-slot arrays.

Plan: raw rows -> partial/final aggregate on (keys, month, slot) -> one
shuffle of the (small) daily rows on (keys, month) -> collect at most 31
slot entries per group -> ``transform`` over slots 0..30 reading a
slot map.  No join, no global sort, no Python.  A group never holds more
than 31 entries however hot an entity is, because the day aggregation
runs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpack.functions.arrays import flags_from_counts, lookup_array
from slotpack.functions.calendar import reverse_day_index
from slotpack.operators.daily import daily_summary
from slotpack.spec import CompactSpec


def compact_columns(spec: CompactSpec) -> list[str]:
    """Column order of a packed table: keys, month, flags, then one array per measure."""
    return [*spec.keys, spec.month_col, spec.flags_array, *[m.array for m in spec.measures]]


def pack_summary(summary: DataFrame, spec: CompactSpec) -> DataFrame:
    """Pack a daily summary (one row per keys, month and slot) into arrays.

    Rows with a NULL month are left out.  Each array has 31 non-NULL
    elements; slots without a row and NULL sums hold zero, and the flag is 1
    where the row count is above zero.
    """
    entry = F.struct(
        F.col(spec.slot_col).cast("int").alias("slot"),
        F.struct(*[F.col(m.daily).alias(m.array) for m in spec.measures]).alias("v"),
    )
    grouped = (summary.where(F.col(spec.month_col).isNotNull())
               .groupBy(*spec.keys, spec.month_col)
               .agg(F.map_from_entries(F.collect_list(entry)).alias("_slots")))
    arrays = {m.array: lookup_array(F.col("_slots"), m.array, m.dtype) for m in spec.measures}
    counts = arrays[spec.count.array]
    return grouped.select(
        *spec.keys, spec.month_col,
        flags_from_counts(counts).alias(spec.flags_array),
        *[arrays[m.array].alias(m.array) for m in spec.measures],
    )


def pack(raw: DataFrame, spec: CompactSpec) -> DataFrame:
    """Compact raw events: one row per entity-month with aligned 31-slot arrays.

    Events with a NULL time are left out; NULL entity keys are ordinary
    entities.
    """
    timed = raw.where(F.col(spec.time_col).isNotNull())
    return pack_summary(daily_summary(timed, spec), spec)


def pack_daily(daily: DataFrame, spec: CompactSpec) -> DataFrame:
    """Pack a daily fact (one row per entity and date) into arrays.

    Used on a daily fact that is already materialised (the stored table,
    or a checkpoint), so a job that needs both the daily and the packed
    fact aggregates the raw events once.  Day rows without a date are left
    out.
    """
    dated = daily.where(F.col(spec.date_col).isNotNull()).withColumn(
        spec.slot_col, reverse_day_index(spec.date_col))
    return pack_summary(dated, spec)


def unpack_slots(compact: DataFrame, spec: CompactSpec, measures=None) -> DataFrame:
    """One row per compact row and slot 0..30 with the slot's elements."""
    ms = list(measures or spec.measures)
    zipped = F.arrays_zip(*[F.col(m.array).alias(m.array) for m in ms])
    return (compact.select(*spec.keys, spec.month_col,
                           F.posexplode(zipped).alias("_slot", "_v"))
                   .select(*spec.keys, spec.month_col,
                           F.col("_slot").cast("int").alias(spec.slot_col),
                           *[F.col("_v")[m.array].alias(m.array) for m in ms]))
