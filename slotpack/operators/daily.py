"""Calendar columns and the daily roll-up.

The daily fact has one row per entity and calendar day with the row count
and the spec's measures.  Aggregation is partial (map-side) before the
shuffle, so a hot entity is reduced to one row per day per task before it
moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotpack.functions.calendar import event_date, month_start, reverse_day_index
from slotpack.spec import CompactSpec, Measure


def with_calendar(df: DataFrame, spec: CompactSpec) -> DataFrame:
    """Add the event date, its month's 1st and the reverse day index.

    All three are NULL when the event time is NULL.
    """
    date = event_date(spec.time_col, utc=spec.utc_time)
    return df.withColumns({
        spec.date_col: date,
        spec.month_col: month_start(date),
        spec.slot_col: reverse_day_index(date),
    })


def measure_agg(m: Measure) -> Column:
    """The daily aggregate of one measure, named as in the daily fact."""
    if m.agg == "count":
        expr = F.count(F.lit(1))
    elif m.agg == "sum":
        expr = F.sum(m.source)
    elif m.agg == "count_distinct":
        expr = F.count_distinct(m.source)
    else:
        raise ValueError(f"unknown aggregate {m.agg}")
    if m.dtype == "bigint":
        expr = expr.cast("bigint")
    return expr.alias(m.daily)


def daily_fact(df: DataFrame, spec: CompactSpec) -> DataFrame:
    """One row per entity and event date with the count and measure totals.

    NULL entity keys and NULL dates (NULL event time) are ordinary groups.
    Sums skip NULLs and are NULL when every input is NULL.
    """
    date = event_date(spec.time_col, utc=spec.utc_time)
    return (df.groupBy(*spec.keys, month_start(date).alias(spec.month_col),
                       date.alias(spec.date_col))
              .agg(*[measure_agg(m) for m in spec.measures]))


def daily_summary(df: DataFrame, spec: CompactSpec) -> DataFrame:
    """The daily measures keyed by month and reverse day index instead of date."""
    date = event_date(spec.time_col, utc=spec.utc_time)
    return (df.groupBy(*spec.keys, month_start(date).alias(spec.month_col),
                       reverse_day_index(date).alias(spec.slot_col))
              .agg(*[measure_agg(m) for m in spec.measures]))
