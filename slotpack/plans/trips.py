"""Taxi trip jobs: each takes a session and the folder holding the trip tables.

Every job reads whole tables (``taxi_trips`` and, where named, the
dimension or late-delivery tables) and returns a DataFrame; nothing is
collected.  Jobs that store tables live in ``slotpack.plans.batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.functions.arrays import format_series, parse_series
from slotpack.functions.calendar import month_start
from slotpack.operators import approx, forecast, graph, grid, quality, reconcile, series
from slotpack.operators.daily import daily_fact, daily_summary, with_calendar
from slotpack.operators.expand import expand
from slotpack.operators.joins import join_nullsafe
from slotpack.operators.pack import compact_columns, pack
from slotpack.sources.files import read_parquet, read_trips, table_path
from slotpack.spec import TAXI, TAXI_ZONE


def trips(spark: SparkSession, root: str, name: str = "taxi_trips") -> DataFrame:
    """A trip table of a data folder, checked against the raw schema."""
    return read_trips(spark, table_path(root, name))


def compact(spark: SparkSession, root: str) -> DataFrame:
    """The packed vendor-month fact built from the trip files."""
    return pack(trips(spark, root), TAXI)


def active_days(spark: SparkSession, root: str) -> DataFrame:
    """The packed fact expanded to days with trips."""
    return expand(compact(spark, root), TAXI, "active")


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """The packed fact expanded to every real day of its months."""
    return expand(compact(spark, root), TAXI, "calendar")


# -- calendar, summary, grid ------------------------------------------------

def trip_calendar_columns(spark, root):
    """Every trip row with its trip date, activity month and reverse day index."""
    return with_calendar(trips(spark, root), TAXI)


def daily_slot_summary(spark, root):
    """Trip count and eight sums per vendor, month and reverse day index."""
    return daily_summary(trips(spark, root), TAXI)


def dense_day_grid(spark, root):
    """All 31 slots of every observed vendor-month; NULL measures on empty slots."""
    return grid.dense_grid(daily_summary(trips(spark, root), TAXI), TAXI)


def zero_filled_grid(spark, root):
    """The dense grid with the activity flag and typed zeros for missing values."""
    return grid.zero_fill(dense_day_grid(spark, root), TAXI)


def slot_calendar(spark, root):
    """Each month present in the trips x slots 0..30, dated, with padding marked."""
    t = trips(spark, root).select(month_start(F.to_date(TAXI.time_col)).alias("activity_month"))
    return grid.slot_calendar(t)


# -- expansion ----------------------------------------------------------------

def expand_active_days(spark, root):
    """One dated row per vendor and day with trips, decoded from the packed arrays."""
    return active_days(spark, root)


def expand_calendar_days(spark, root):
    """Every real day of each stored vendor-month; idle days as zeros."""
    return calendar_days(spark, root)


def expand_all_slots(spark, root):
    """All 31 slots of each packed row, padding slots decoding into the previous month."""
    return expand(compact(spark, root), TAXI, "all")


def date_range_drilldown(spark, root, start: str = "2019-12-15", end: str = "2020-03-15"):
    """Calendar rows between two dates (inclusive), across month ends.

    Packed rows are pruned to the months the range touches before expanding.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    c = compact(spark, root).where(F.col("activity_month").between(F.trunc(lo, "MM"), hi))
    rows = expand(c, TAXI, "calendar", measures=[TAXI.measure("fare_amount"),
                                                 TAXI.measure("total_amount")])
    return (rows.where(F.col("trip_date").between(lo, hi))
                .select("vendorID", "trip_date", "trip_count", "fare_amount", "total_amount"))


# -- reconciliation -----------------------------------------------------------

def reconcile_compact_daily(spark, root):
    """Vendor-dates where the packed fact's active days disagree with the daily fact.

    The two sides are built separately from the raw trips, which reads them
    twice; a shared step could hide its own errors.
    """
    return reconcile.reconcile_daily(expand(compact(spark, root), TAXI, "active"),
                                     daily_fact(trips(spark, root), TAXI), TAXI)


def reconcile_compact_raw(spark, root):
    """A status per vendor-month comparing raw trips with the packed fact's calendar days."""
    return reconcile.reconcile_raw_daily(daily_fact(trips(spark, root), TAXI),
                                         expand(compact(spark, root), TAXI, "calendar"), TAXI)


def reconcile_monthly_totals(spark, root):
    """Month trip counts and totals: packed arrays against raw trips."""
    t = trips(spark, root)
    totals = series.monthly_totals(pack(t, TAXI), TAXI)
    return reconcile.reconcile_monthly_totals(t, totals, TAXI, "totalAmount", "total_total_amount")


def compact_table_diff(spark, root):
    """Vendor-months that a late delivery adds to or changes in the packed fact."""
    before = trips(spark, root)
    after = before.unionByName(trips(spark, root, "late_trips"))
    return reconcile.compact_diff(pack(before, TAXI), pack(after, TAXI), TAXI)


# -- strings --------------------------------------------------------------------

def _str_name(array_name: str) -> str:
    return array_name[: -len("_array")] + "_str"


def series_strings(spark, root):
    """Each packed array as a comma-separated string in slot order."""
    c = compact(spark, root)
    arrays = [(TAXI.flags_array, "int")] + [(m.array, m.dtype) for m in TAXI.measures]
    return c.select("vendorID", "activity_month",
                    *[format_series(a, t).alias(_str_name(a)) for a, t in arrays])


def series_strings_roundtrip(spark, root):
    """The comma-separated strings parsed back into typed 31-slot arrays."""
    s = series_strings(spark, root)
    arrays = [(TAXI.flags_array, "int")] + [(m.array, m.dtype) for m in TAXI.measures]
    return s.select("vendorID", "activity_month",
                    *[parse_series(_str_name(a), t).alias(a) for a, t in arrays])


# -- totals and comparisons ------------------------------------------------------

def monthly_totals(spark, root):
    """Active days and the total of every measure per vendor-month, from the arrays."""
    return series.monthly_totals(compact(spark, root), TAXI)


def monthly_totals_rollup(spark, root):
    """Vendor-year, vendor and grand totals of trips, takings and active days."""
    return series.totals_rollup(monthly_totals(spark, root), "vendorID", "trip_count",
                                "total_total_amount")


def month_over_month_change(spark, root):
    """Each vendor-month against the same vendor's previous calendar month."""
    return series.month_over_month(monthly_totals(spark, root), TAXI)


def year_over_year_change(spark, root):
    """Each vendor-month against the same vendor's month a year earlier."""
    return series.year_over_year(monthly_totals(spark, root), TAXI)


def vendor_dimension_join(spark, root):
    """Packed rows with vendor attributes, joined before any expansion."""
    dim = read_parquet(spark, table_path(root, "dim_vendor")).select(
        "vendorID", "vendor_name", "vendor_code")
    return compact(spark, root).join(dim, "vendorID", "left").select(
        *compact_columns(TAXI), "vendor_name", "vendor_code")


def fleet_compact_rollup(spark, root):
    """All vendors' packed rows summed slot by slot into one row per month."""
    return series.fleet_rollup(compact(spark, root), TAXI)


def vendor_zone_compact(spark, root):
    """Trips packed on the two-column key (vendor, pickup zone)."""
    return pack(trips(spark, root), TAXI_ZONE)


def borough_daily_rollup(spark, root):
    """Trips and fares per pickup borough and day, from the vendor-zone packed rows."""
    vz = vendor_zone_compact(spark, root)
    rows = expand(vz, TAXI_ZONE, "active")
    zones = read_parquet(spark, table_path(root, "taxi_zones")).select(
        F.col("locationId").alias("puLocationId"), "borough")
    return (rows.join(zones, "puLocationId", "left")
                .groupBy("borough", "trip_date")
                .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                     F.sum("fare_amount").alias("total_fare_amount"),
                     F.sum("total_amount").alias("total_total_amount")))


# -- day-level analyses ------------------------------------------------------------

def vendor_daily_share(spark, root):
    """Each vendor's share of all trips on every day."""
    return series.share_of_day(active_days(spark, root), TAXI)


def busiest_days_topk(spark, root, k: int = 5):
    """Each vendor's k busiest days, ties to the earlier date."""
    return series.top_days(active_days(spark, root), TAXI, k)


def weekday_profile(spark, root):
    """Active days and trips per vendor and ISO weekday."""
    return series.weekday_profile(active_days(spark, root), TAXI)


def weekly_totals(spark, root):
    """Trips and takings per vendor and Monday-starting week."""
    return series.weekly_totals(active_days(spark, root), TAXI)


def active_day_streaks(spark, root):
    """Each vendor's longest run of consecutive days with trips."""
    return series.active_day_streaks(active_days(spark, root), TAXI)


def first_last_active_day(spark, root):
    """First and last day with trips and the active-day count per vendor-month."""
    return series.first_last_active(compact(spark, root), TAXI)


def idle_days_in_active_months(spark, root):
    """Real days without trips inside each stored vendor-month."""
    return series.idle_days(compact(spark, root), TAXI)


def active_days_distribution(spark, root):
    """How many vendor-months have each number of active days."""
    return series.active_days_distribution(compact(spark, root), TAXI)


def daily_trend(spark, root, days: int = 7):
    """Trailing seven-day mean of daily trips on every calendar day."""
    return series.trailing_mean(calendar_days(spark, root), TAXI, "trip_count", days)


def daily_anomalies(spark, root, z: float = 2.0):
    """Days more than z population deviations from the vendor-month mean."""
    return series.month_anomalies(calendar_days(spark, root), TAXI, "trip_count", z)


def ewma_daily_trips(spark, root, alpha: float = 0.3):
    """Exponentially weighted moving average of each vendor's daily trips."""
    return series.ewma(calendar_days(spark, root), TAXI, "trip_count", alpha)


def daily_trip_forecast(spark, root, first_day: str = "2021-01-01", since: str = "2019-01-01"):
    """Each vendor's expected trips on every day of the month that starts on ``first_day``."""
    return forecast.weekday_forecast(calendar_days(spark, root), TAXI, "trip_count", first_day, since).select(
        "vendorID", "trip_date", F.col("forecast").alias("forecast_trips"))


def weekday_seasonal_forecast_accuracy(spark, root):
    """How far the previous month's weekday means miss each vendor-month's daily trips."""
    return forecast.same_weekday_accuracy(calendar_days(spark, root), TAXI, "trip_count").select(
        "vendorID", "activity_month", "days", F.col("actual").alias("actual_trips"),
        F.col("forecast").alias("forecast_trips"), "mean_absolute_error", "relative_error")


def learned_day_anomalies(spark, root):
    """Robust per-vendor, per-weekday model of daily trips; every day scored."""
    return forecast.robust_day_scores(calendar_days(spark, root), TAXI, "trip_count")


def compaction_ratio_by_month(spark, root):
    """Raw, daily and packed row counts per month and the daily-to-packed ratio."""
    return series.compaction_ratio(trips(spark, root), TAXI)


# -- quality -------------------------------------------------------------------------

def duplicate_trip_rows(spark, root):
    """Exact repeated trip rows per vendor-month."""
    t = trips(spark, root)
    return quality.repeated_rows(t, t.columns, ["vendorID"], TAXI.time_col)


def total_amount_mismatch(spark, root):
    """Trips whose stated total differs from the sum of its fare components."""
    return quality.total_mismatch(trips(spark, root))


def late_batch_affected_months(spark, root):
    """Vendor-months a late delivery touches, with trip counts before and in it."""
    late = trips(spark, root, "late_trips").where(F.col(TAXI.time_col).isNotNull())
    month = month_start(F.to_date(TAXI.time_col)).alias("activity_month")
    batch = late.groupBy("vendorID", month).agg(F.count(F.lit(1)).alias("late_trips"))
    existing = (trips(spark, root).where(F.col(TAXI.time_col).isNotNull())
                .groupBy("vendorID", month).agg(F.count(F.lit(1)).alias("existing_trips")))
    j = join_nullsafe(batch, existing, ["vendorID", "activity_month"], "left")
    return j.select("vendorID", "activity_month", "late_trips",
                    F.coalesce("existing_trips", F.lit(0).cast("bigint")).alias("existing_trips"))


# -- estimates and graph ------------------------------------------------------------------

def approx_daily_fare_quantiles(spark, root):
    """Median and 90th percentile fare per vendor and day, bounded rank error."""
    t = trips(spark, root).where(F.col(TAXI.time_col).isNotNull())
    t = t.withColumn("trip_date", F.to_date(TAXI.time_col))
    return approx.approx_quantiles(t, ["vendorID", "trip_date"], "fareAmount",
                                   count_name="fare_count")


def approx_top_pickup_zones(spark, root, k: int = 10):
    """The ten busiest pickup zones of each month."""
    t = trips(spark, root).where(F.col(TAXI.time_col).isNotNull())
    t = t.withColumn("activity_month", month_start(F.to_date(TAXI.time_col)))
    return approx.top_values(t, ["activity_month"], "puLocationId", k).select(
        "activity_month", "puLocationId", "approx_trips")


def sampled_monthly_trip_estimate(spark, root, fraction: float = 0.1, seed: int = 17):
    """Monthly trips and takings per vendor estimated from a 10% Bernoulli sample."""
    t = trips(spark, root).where(F.col(TAXI.time_col).isNotNull())
    t = t.withColumn("activity_month", month_start(F.to_date(TAXI.time_col)))
    return approx.sampled_totals(t, ["vendorID", "activity_month"], fraction,
                                 {"est_fare_amount": "fareAmount",
                                  "est_total_amount": "totalAmount"}, seed)


def zone_flow_pagerank(spark, root):
    """PageRank of taxi zones over the pickup -> drop-off trip graph."""
    edges = graph.weighted_edges(trips(spark, root), "puLocationId", "doLocationId")
    return graph.pagerank(edges, node_col="locationId").select(
        F.col("locationId").cast("int").alias("locationId"), "rank")
