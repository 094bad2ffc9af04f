"""Analyses over packed rows and their expansions.

Totals come straight from the arrays with higher-order functions (no
explode, no shuffle).  Day-level analyses run on expanded rows; their
windows are partitioned by entity (or entity-month), so a window
partition holds one entity's days -- bounded by the calendar, not by the
number of raw events behind them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotpack.functions.arrays import array_total, count_positive, slot_spine
from slotpack.functions.calendar import days_in_month, slot_date
from slotpack.operators.pack import pack_summary, unpack_slots
from slotpack.spec import CompactSpec


def total_name(m) -> str:
    """Column name of a measure's monthly total."""
    return m.expanded if m.dtype == "bigint" else f"total_{m.expanded}"


def monthly_totals(compact: DataFrame, spec: CompactSpec) -> DataFrame:
    """Per packed row: active days and the total of every measure array."""
    return compact.select(
        *spec.keys, spec.month_col,
        count_positive(spec.count.array).alias("active_days"),
        *[array_total(m.array, m.dtype).alias(total_name(m)) for m in spec.measures],
    )


def totals_rollup(totals: DataFrame, key: str, count_col: str, amount_col: str) -> DataFrame:
    """Entity-year, entity and grand totals in one result, told apart by ``level``.

    Uses ``ROLLUP`` with ``grouping_id`` so a NULL entity stays an ordinary
    entity distinct from the rolled-up rows.
    """
    g = (totals.withColumn("year", F.year("activity_month"))
               .rollup(key, "year")
               .agg(F.grouping_id().alias("_gid"),
                    F.sum("active_days").cast("bigint").alias("active_days"),
                    F.sum(count_col).cast("bigint").alias(count_col),
                    F.sum(amount_col).alias(amount_col)))
    level = (F.when(F.col("_gid") == 0, "vendor_year")
              .when(F.col("_gid") == 1, "vendor").otherwise("all"))
    return g.select(level.alias("level"), key, F.col("year").cast("int").alias("year"),
                    "active_days", count_col, amount_col)


def shifted_compare(totals: DataFrame, spec: CompactSpec, months: int,
                    cols: dict[str, str]) -> DataFrame:
    """Attach, per entity-month, the named columns of the month ``months`` earlier.

    ``cols`` maps a column to the name of its earlier-month copy.  The
    earlier month must exist exactly; a gap gives NULL.  ``totals`` has one
    row per entity-month, so a window holds one entity's months.
    """
    number = F.year(spec.month_col) * 12 + F.month(spec.month_col)
    earlier = Window.partitionBy(*spec.keys).orderBy(number).rangeBetween(-months, -months)
    return totals.select("*", *[F.first(c).over(earlier).alias(n) for c, n in cols.items()])


def month_over_month(totals: DataFrame, spec: CompactSpec) -> DataFrame:
    """Trips and takings against the same entity's previous calendar month."""
    j = shifted_compare(totals, spec, 1, {"trip_count": "prev_trip_count",
                                          "total_total_amount": "prev_total_amount"})
    change = F.col("trip_count") - F.col("prev_trip_count")
    pct = F.when(F.col("prev_trip_count") != 0,
                 change / F.col("prev_trip_count").cast("double"))
    return j.select(*spec.keys, spec.month_col, "trip_count", "prev_trip_count",
                    change.cast("bigint").alias("trip_change"), pct.alias("trip_change_pct"),
                    "total_total_amount", "prev_total_amount")


def year_over_year(totals: DataFrame, spec: CompactSpec) -> DataFrame:
    """Trips against the same entity's month twelve months earlier."""
    j = shifted_compare(totals, spec, 12, {"trip_count": "prior_year_trip_count"})
    change = F.col("trip_count") - F.col("prior_year_trip_count")
    pct = F.when(F.col("prior_year_trip_count") != 0,
                 change / F.col("prior_year_trip_count").cast("double"))
    return j.select(*spec.keys, spec.month_col, "trip_count", "prior_year_trip_count",
                    change.cast("bigint").alias("yoy_change"), pct.alias("yoy_change_pct"))


def iso_weekday(date: Column | str) -> Column:
    """ISO day of week, 1 = Monday .. 7 = Sunday."""
    return (F.weekday(F.col(date) if isinstance(date, str) else date) + 1).cast("int")


def week_start(date: Column | str) -> Column:
    """The Monday on or before the date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_sub(date, F.weekday(date))


def weekday_profile(active: DataFrame, spec: CompactSpec) -> DataFrame:
    """Active days, trips and trips per active day per entity and ISO weekday."""
    n = spec.count.expanded
    return (active.groupBy(*spec.keys, iso_weekday(spec.date_col).alias("weekday"))
                  .agg(F.count(F.lit(1)).alias("active_days"), F.sum(n).cast("bigint").alias(n))
                  .withColumn("avg_trips_per_active_day",
                              F.col(n) / F.col("active_days").cast("double")))


def weekly_totals(active: DataFrame, spec: CompactSpec, amounts=("fare_amount", "total_amount")) -> DataFrame:
    """Active days, trips and the named amounts per entity and Monday-starting week."""
    n = spec.count.expanded
    return (active.groupBy(*spec.keys, week_start(spec.date_col).alias("week_start"))
                  .agg(F.count(F.lit(1)).cast("int").alias("active_days"),
                       F.sum(n).cast("bigint").alias(n),
                       *[F.sum(a).alias(f"total_{a}") for a in amounts]))


def active_day_streaks(active: DataFrame, spec: CompactSpec) -> DataFrame:
    """Longest run of consecutive active dates per entity, and the number of runs.

    Gaps and islands: within one entity, ``unix_date(date) - row_number``
    is constant along a run.
    """
    w = Window.partitionBy(*spec.keys).orderBy(spec.date_col)
    runs = (active.select(*spec.keys, spec.date_col)
                  .withColumn("_island", F.unix_date(spec.date_col) - F.row_number().over(w))
                  .groupBy(*spec.keys, "_island")
                  .agg(F.min(spec.date_col).alias("s"), F.max(spec.date_col).alias("e"),
                       F.count(F.lit(1)).cast("int").alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.unix_date("s")).alias("neg_start"),
                          F.col("s"), F.col("e")))
    return (runs.groupBy(*spec.keys)
                .agg(best.alias("_b"), F.count(F.lit(1)).alias("run_count"))
                .select(*spec.keys, F.col("_b.n").alias("streak_days"),
                        F.col("_b.s").alias("streak_start"), F.col("_b.e").alias("streak_end"),
                        "run_count"))


def first_last_active(compact: DataFrame, spec: CompactSpec) -> DataFrame:
    """First and last active dates and active-day count, read from the arrays."""
    counts = F.col(spec.count.array)
    active_slots = F.filter(slot_spine(), lambda s: F.get(counts, s) > 0)
    return compact.select(
        *spec.keys, spec.month_col,
        slot_date(spec.month_col, F.array_max(active_slots)).alias("first_active_date"),
        slot_date(spec.month_col, F.array_min(active_slots)).alias("last_active_date"),
        F.size(active_slots).cast("int").alias("active_days"),
    )


def idle_days(compact: DataFrame, spec: CompactSpec, out: str = "idle_date") -> DataFrame:
    """Every real day of each packed month whose row count is zero."""
    counts = F.col(spec.count.array)
    idle = F.filter(F.sequence(F.lit(0), days_in_month(spec.month_col) - 1),
                    lambda s: F.get(counts, s) == 0)
    return (compact.select(*spec.keys, spec.month_col, F.explode(idle).alias("_s"))
                   .select(*spec.keys, spec.month_col,
                           slot_date(spec.month_col, "_s").alias(out)))


def silent_days(compact: DataFrame, spec: CompactSpec, out: str = "silent_date") -> DataFrame:
    """Idle days between each entity-month's first and last active day."""
    counts = F.col(spec.count.array)
    active_slots = F.filter(slot_spine(), lambda s: F.get(counts, s) > 0)
    inner = F.filter(F.sequence(F.array_min(active_slots), F.array_max(active_slots)),
                     lambda s: F.get(counts, s) == 0)
    return (compact.select(*spec.keys, spec.month_col, F.explode(inner).alias("_s"))
                   .select(*spec.keys, spec.month_col, slot_date(spec.month_col, "_s").alias(out)))


def active_days_distribution(compact: DataFrame, spec: CompactSpec) -> DataFrame:
    """Number of packed rows per count of active days."""
    return (compact.groupBy(count_positive(spec.count.array).alias("active_days"))
                   .agg(F.count(F.lit(1)).alias("entity_months")))


def trailing_mean(calendar: DataFrame, spec: CompactSpec, measure: str, days: int = 7,
                  out: str = "trend_7d") -> DataFrame:
    """Mean of ``measure`` over the entity's rows dated within the last ``days`` days.

    A range window on the day number crosses month ends; absent days are
    skipped, so the divisor is the number of rows present.
    """
    w = (Window.partitionBy(*spec.keys).orderBy(F.unix_date(spec.date_col))
               .rangeBetween(-(days - 1), 0))
    return calendar.select(*spec.keys, spec.date_col, measure,
                           F.avg(F.col(measure).cast("double")).over(w).alias(out))


def month_anomalies(calendar: DataFrame, spec: CompactSpec, measure: str, z: float = 2.0) -> DataFrame:
    """Days more than ``z`` population deviations from their entity-month mean.

    For integer measures and an integral ``z``**2 the test is made in exact
    integer arithmetic: with n days, S the sum and Q the sum of squares,
    |x - S/n| > z * sd  <=>  (n*x - S)**2 > z**2 * (n*Q - S**2), and
    sd > 0  <=>  n*Q - S**2 > 0.  A day that lies exactly on the boundary is
    then never flagged, whatever the floating-point rounding.  The mean,
    deviation and z-score are reported as doubles.
    """
    w = Window.partitionBy(*spec.keys, spec.month_col)
    x = F.col(measure).cast("double")
    scored = (calendar.withColumn("month_mean", F.avg(x).over(w))
                      .withColumn("month_std", F.stddev_pop(x).over(w)))
    z2 = z * z
    if dict(calendar.dtypes)[measure] in ("bigint", "int") and float(z2).is_integer():
        xi = F.col(measure).cast("decimal(38,0)")
        scored = scored.withColumns({
            "_n": F.count(F.lit(1)).over(w).cast("decimal(38,0)"),
            "_s1": F.sum(xi).over(w).cast("decimal(38,0)"),
            "_s2": F.sum(xi * xi).over(w).cast("decimal(38,0)")})
        spread = F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")
        dev = F.col("_n") * xi - F.col("_s1")
        flagged = (spread > 0) & (dev * dev > F.lit(int(z2)).cast("decimal(38,0)") * spread)
    else:
        flagged = ((F.col("month_std") > 0) &
                   (F.abs(x - F.col("month_mean")) > F.lit(z) * F.col("month_std")))
    return (scored.where(flagged)
                  .select(*spec.keys, spec.month_col, spec.date_col, measure, "month_mean",
                          "month_std",
                          ((x - F.col("month_mean")) / F.col("month_std")).alias("z_score")))


def ewma(calendar: DataFrame, spec: CompactSpec, measure: str, alpha: float = 0.3,
         out: str = "ewma") -> DataFrame:
    """Exponentially weighted moving average along each entity's present days.

    The recurrence runs per entity with ``applyInPandas``; one group is one
    entity's daily series, whose length is bounded by the calendar span.
    """
    keys = list(spec.keys)
    src = calendar.select(*keys, spec.date_col, F.col(measure).cast("bigint").alias(measure))
    schema = T.StructType([*src.schema.fields, T.StructField(out, T.DoubleType())])

    date_col = spec.date_col  # plain values only: the function is shipped to workers

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date_col, kind="mergesort")
        pdf[out] = pdf[measure].astype("float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return pdf

    return src.groupBy(*keys).applyInPandas(smooth, schema)


def share_of_day(active: DataFrame, spec: CompactSpec) -> DataFrame:
    """Each entity's share of all rows counted on its date.

    Day totals are aggregated first (one row per date) and joined back.
    """
    n = spec.count.expanded
    totals = active.groupBy(spec.date_col).agg(F.sum(n).cast("bigint").alias("day_total"))
    return (active.select(*spec.keys, spec.date_col, n)
                  .join(totals, spec.date_col)
                  .select(*spec.keys, spec.date_col, n, "day_total",
                          (F.col(n) / F.col("day_total").cast("double")).alias("share")))


def top_days(active: DataFrame, spec: CompactSpec, k: int = 5) -> DataFrame:
    """Each entity's ``k`` busiest days, ties broken by the earlier date."""
    n = spec.count.expanded
    w = Window.partitionBy(*spec.keys).orderBy(F.col(n).desc(), F.col(spec.date_col).asc())
    return (active.select(*spec.keys, spec.date_col, n)
                  .withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select(*spec.keys, "rank", spec.date_col, n))


def fleet_rollup(compact: DataFrame, spec: CompactSpec) -> DataFrame:
    """Slot-by-slot sum of all entities' packed rows into one row per month.

    Rows are unpacked to slots, summed per (month, slot) with partial
    aggregation, and packed again with no entity key.
    """
    slots = unpack_slots(compact, spec)
    summary = (slots.groupBy(spec.month_col, spec.slot_col)
                    .agg(*[F.sum(m.array).cast(m.dtype).alias(m.daily) for m in spec.measures]))
    return pack_summary(summary, spec.with_keys())


def compaction_ratio(raw: DataFrame, spec: CompactSpec) -> DataFrame:
    """Raw, daily and packed row counts per month and the daily-to-packed ratio.

    All three counts come from one daily aggregation of the raw events:
    raw rows are the summed day counts, daily rows the day rows, packed
    rows the entity-months.  Events without a time are left out.
    """
    from slotpack.operators.daily import daily_fact

    n = spec.count.daily
    d = daily_fact(raw.select(*spec.keys, spec.time_col), spec.only()).where(
        F.col(spec.month_col).isNotNull())
    per_entity = d.groupBy(*spec.keys, spec.month_col).agg(
        F.count(F.lit(1)).alias("_d"), F.sum(n).alias("_r"))
    return (per_entity.groupBy(spec.month_col)
                      .agg(F.sum("_r").cast("bigint").alias("raw_rows"),
                           F.sum("_d").cast("bigint").alias("daily_rows"),
                           F.count(F.lit(1)).alias("compact_rows"))
                      .withColumn("daily_per_compact",
                                  F.col("daily_rows") / F.col("compact_rows").cast("double")))
