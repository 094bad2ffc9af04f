"""Checking packed tables against their sources and against their own rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotpack.functions.arrays import slot_spine
from slotpack.functions.calendar import days_in_month, month_start
from slotpack.operators.daily import daily_fact
from slotpack.spec import SLOTS, CompactSpec

TOLERANCE = 0.005


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _differs(spec: CompactSpec, left: str, right: str, tol: float) -> Column:
    """True when any measure of the two prefixed sides differs."""
    out = []
    for m in spec.measures:
        a, b = F.col(f"{left}{m.expanded}"), F.col(f"{right}{m.expanded}")
        out.append(a != b if m.dtype == "bigint" else F.abs(a - b) > tol)
    return _any(out)


def _outer_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on columns that are NULL-safe equal; keys are coalesced."""
    lk = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys],
                     *[c for c in left.columns if c not in keys], F.lit(True).alias("_in_l"))
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys], F.lit(True).alias("_in_r"))
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    j = lk.join(rk, cond, "full_outer")
    return j.select(*[F.when(F.col("_in_l"), F.col(f"_l_{k}")).otherwise(F.col(f"_r_{k}")).alias(k)
                      for k in keys],
                    *[c for c in j.columns if not c.startswith(("_l_", "_r_"))])


def _prefixed(df: DataFrame, spec: CompactSpec, src_names: dict[str, str], prefix: str,
              keys: list[str]) -> DataFrame:
    return df.select(*keys, *[F.coalesce(F.col(src_names[m.expanded]).cast(m.dtype),
                                         F.lit(m.zero).cast(m.dtype)).alias(f"{prefix}{m.expanded}")
                              for m in spec.measures])


def reconcile_daily(expanded_active: DataFrame, daily: DataFrame, spec: CompactSpec,
                    tol: float = TOLERANCE) -> DataFrame:
    """Entity-dates where the active-day expansion and the daily fact disagree.

    ``missing``: a daily row without an expanded row (every NULL-date daily
    row is one); ``extra``: the reverse; ``different``: counts differ or a
    double measure differs by more than ``tol``.  Daily NULL sums read as 0.
    """
    keys = [*spec.keys, spec.date_col]
    d = _prefixed(daily, spec, {m.expanded: m.daily for m in spec.measures}, "d_", keys)
    c = _prefixed(expanded_active, spec, {m.expanded: m.expanded for m in spec.measures}, "c_", keys)
    j = _outer_on_keys(d, c, keys)
    status = (F.when(F.col("_in_r").isNull(), "missing")
               .when(F.col("_in_l").isNull(), "extra")
               .when(_differs(spec, "d_", "c_", tol), "different"))
    n = spec.count.expanded
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select(*keys, "status",
                     F.when(F.col("_in_l"), F.col(f"d_{n}")).alias(f"daily_{n}"),
                     F.when(F.col("_in_r"), F.col(f"c_{n}")).alias(f"compact_{n}")))


def reconcile_raw(raw: DataFrame, calendar_rows: DataFrame, spec: CompactSpec,
                  tol: float = TOLERANCE) -> DataFrame:
    """A status for every entity-month, comparing raw events with the calendar expansion.

    Dates absent on one side compare with zeros.  Raw rows without a time
    give one 'unplaced' row per entity with a NULL month.
    """
    return reconcile_raw_daily(daily_fact(raw, spec), calendar_rows, spec, tol)


def reconcile_raw_daily(daily: DataFrame, calendar_rows: DataFrame, spec: CompactSpec,
                        tol: float = TOLERANCE) -> DataFrame:
    """``reconcile_raw`` given the raw events' daily fact (NULL dates included)."""
    keys = [*spec.keys, spec.date_col]
    r = _prefixed(daily, spec, {m.expanded: m.daily for m in spec.measures}, "r_", keys)
    c = _prefixed(calendar_rows, spec, {m.expanded: m.expanded for m in spec.measures}, "c_", keys)
    j = _outer_on_keys(r, c, keys)
    filled = j.select(*keys, *[F.coalesce(F.col(f"{p}{m.expanded}"), F.lit(m.zero).cast(m.dtype))
                               .alias(f"{p}{m.expanded}")
                               for p in ("r_", "c_") for m in spec.measures])
    n = spec.count.expanded
    per_month = (filled.groupBy(*spec.keys, month_start(spec.date_col).alias(spec.month_col))
                       .agg(F.sum(f"r_{n}").cast("bigint").alias("raw_trips"),
                            F.sum(f"c_{n}").cast("bigint").alias("compact_trips"),
                            F.sum(F.when(_differs(spec, "r_", "c_", tol), 1).otherwise(0))
                             .cast("int").alias("mismatched_days")))
    status = (F.when(F.col(spec.month_col).isNull(), "unplaced")
               .when(F.col("mismatched_days") == 0, "ok").otherwise("mismatch"))
    return per_month.select(
        *spec.keys, spec.month_col, "raw_trips",
        F.when(F.col(spec.month_col).isNull(), F.lit(0).cast("bigint"))
         .otherwise(F.col("compact_trips")).alias("compact_trips"),
        F.when(F.col(spec.month_col).isNull(), F.lit(0))
         .otherwise(F.col("mismatched_days")).cast("int").alias("mismatched_days"),
        status.alias("status"))


def reconcile_monthly_totals(raw: DataFrame, totals: DataFrame, spec: CompactSpec,
                             amount_source: str, amount_total: str,
                             tol: float = TOLERANCE) -> DataFrame:
    """Month totals from the arrays against month totals from raw events."""
    keys = [*spec.keys, spec.month_col]
    n = spec.count.expanded
    r = (raw.where(F.col(spec.time_col).isNotNull())
            .groupBy(*spec.keys, month_start(F.to_date(spec.time_col)).alias(spec.month_col))
            .agg(F.count(F.lit(1)).alias("raw_trips"),
                 F.coalesce(F.sum(amount_source), F.lit(0.0)).alias("raw_total_amount")))
    c = totals.select(*keys, F.col(n).alias("compact_trips"),
                      F.col(amount_total).alias("compact_total_amount"))
    j = _outer_on_keys(r, c, keys)
    out = j.select(*keys,
                   F.coalesce("raw_trips", F.lit(0).cast("bigint")).alias("raw_trips"),
                   F.coalesce("compact_trips", F.lit(0).cast("bigint")).alias("compact_trips"),
                   F.coalesce("raw_total_amount", F.lit(0.0)).alias("raw_total_amount"),
                   F.coalesce("compact_total_amount", F.lit(0.0)).alias("compact_total_amount"))
    ok = ((F.col("raw_trips") == F.col("compact_trips")) &
          (F.abs(F.col("raw_total_amount") - F.col("compact_total_amount")) <= tol))
    return out.withColumn("status", F.when(ok, "ok").otherwise("mismatch"))


def compact_diff(before: DataFrame, after: DataFrame, spec: CompactSpec,
                 tol: float = TOLERANCE) -> DataFrame:
    """Entity-months added, removed or changed between two builds.

    ``changed_slots`` counts slots where any array differs by more than
    ``tol`` (31 for added or removed rows).
    """
    keys = [*spec.keys, spec.month_col]
    arrays = [spec.flags_array, *[m.array for m in spec.measures]]
    b = before.select(*keys, *[F.col(a).alias(f"b_{a}") for a in arrays])
    a_ = after.select(*keys, *[F.col(a).alias(f"a_{a}") for a in arrays])
    j = _outer_on_keys(b, a_, keys)

    def slot_differs(s):
        return _any([F.abs(F.coalesce(F.get(F.col(f"b_{a}"), s).cast("double"), F.lit(0.0)) -
                           F.coalesce(F.get(F.col(f"a_{a}"), s).cast("double"), F.lit(0.0))) > tol
                     for a in arrays])

    changed = F.size(F.filter(slot_spine(), slot_differs))
    status = (F.when(F.col("_in_l").isNull(), "added")
               .when(F.col("_in_r").isNull(), "removed")
               .when(changed > 0, "changed"))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select(*keys, "status",
                     F.when(F.col("status") == "changed", changed)
                      .otherwise(F.lit(SLOTS)).cast("int").alias("changed_slots")))


def invariant_violations(compact: DataFrame, spec: CompactSpec) -> DataFrame:
    """One row per packed row and structural rule it breaks.

    Rules: length, null_element, padding_nonzero, flag_mismatch,
    negative_count, empty_month, duplicate_key.
    """
    from pyspark.sql import Window

    keys = [*spec.keys, spec.month_col]
    arrays = [spec.flags_array, *[m.array for m in spec.measures]]
    counts, flags = F.col(spec.count.array), F.col(spec.flags_array)
    ndays = days_in_month(spec.month_col)

    length = _any([F.coalesce(F.size(a) != SLOTS, F.lit(True)) for a in arrays])
    null_el = _any([F.exists(a, lambda x: x.isNull()) for a in arrays])
    padding = _any([F.exists(F.slice(a, ndays + 1, SLOTS),
                             lambda x: F.coalesce(x.cast("double") != 0, F.lit(False)))
                    for a in arrays])
    flag_bad = F.exists(F.sequence(F.lit(0), F.greatest(F.size(counts), F.size(flags)) - 1),
                        lambda s: ~F.coalesce(F.get(flags, s) ==
                                              F.when(F.get(counts, s) > 0, 1).otherwise(0),
                                              F.lit(False)))
    negative = F.exists(counts, lambda x: x < 0)
    empty = ~F.exists(counts, lambda x: x > 0)
    dup = F.col("_copies") > 1
    rules = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in [
        ("length", length), ("null_element", null_el), ("padding_nonzero", padding),
        ("flag_mismatch", flag_bad), ("negative_count", negative), ("empty_month", empty),
        ("duplicate_key", dup)]])
    counted = compact.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return (counted.select(*keys, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
                   .distinct())
