"""Analyses checked against brute-force pandas computations and their stated laws."""

import math
from datetime import timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_equal
from slotpack.operators.pack import pack
from slotpack.plans import telemetry, trips
from slotpack.sources.files import read_trips, table_path
from slotpack.spec import TAXI


@pytest.fixture(scope="module")
def raw_pdf(sf001):
    return pq.read_table(table_path(sf001, "taxi_trips")).to_pandas()


def test_quantiles_within_rank_bounds(spark, sf001, raw_pdf):
    got = {(r.vendorID, r.trip_date): r for r in trips.approx_daily_fare_quantiles(spark, sf001).collect()}
    df = raw_pdf[raw_pdf.tpepPickupDateTime.notna() & raw_pdf.fareAmount.notna()].copy()
    df["d"] = df.tpepPickupDateTime.dt.date
    groups = df.groupby([df.vendorID.astype("Int64"), "d"], dropna=False).fareAmount
    assert len(got) == groups.ngroups
    for (v, d), fares in groups:
        r = got[(None if pd.isna(v) else int(v), d)]
        vals = np.sort(fares.to_numpy())
        n = len(vals)
        assert r.fare_count == n
        for q, est in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_zones_meet_heavy_hitter_bounds(spark, sf001, raw_pdf):
    got = trips.approx_top_pickup_zones(spark, sf001).collect()
    df = raw_pdf[raw_pdf.tpepPickupDateTime.notna()].copy()
    df["m"] = df.tpepPickupDateTime.dt.to_period("M").dt.start_time.dt.date
    counts = df.groupby(["m", df.puLocationId.astype("Int64")], dropna=False).size()
    by_month = {}
    for r in got:
        by_month.setdefault(r.activity_month, {})[r.puLocationId] = r.approx_trips
    for m, zones in counts.groupby(level=0):
        n = zones.sum()
        chosen = by_month[m]
        assert len(chosen) <= 10
        exact = {(None if pd.isna(z) else int(z)): c for (_, z), c in zones.items()}
        for z, c in exact.items():
            if c >= 0.05 * n:
                assert z in chosen
        for z, c in chosen.items():
            assert abs(c - exact[z]) <= 0.01 * n


def test_pagerank_matches_power_iteration(spark, sf001, raw_pdf):
    got = {r.locationId: r.rank for r in trips.zone_flow_pagerank(spark, sf001).collect()}
    e = raw_pdf.dropna(subset=["puLocationId", "doLocationId"])
    nodes = sorted(set(e.puLocationId.astype(int)) | set(e.doLocationId.astype(int)))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (u, v), c in e.groupby(["puLocationId", "doLocationId"]).size().items():
        w[idx[int(u)], idx[int(v)]] += c
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * ((r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
                                 + r[out == 0].sum() / n)
        done = np.abs(nxt - r).sum() < 1e-15
        r = nxt
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_ewma_matches_recurrence(spark, odd):
    rows = trips.ewma_daily_trips(spark, odd).collect()
    series = {}
    for r in rows:
        series.setdefault(r.vendorID, []).append(r)
    for rs in series.values():
        rs.sort(key=lambda r: r.trip_date)
        prev = None
        for r in rs:
            want = r.trip_count if prev is None else 0.3 * r.trip_count + 0.7 * prev
            assert abs(r.ewma - want) < 1e-9
            prev = want
    assert len(rows) == trips.expand_calendar_days(spark, odd).count()


def test_fleet_rollup_equals_keyless_pack(spark, sf001):
    got = trips.fleet_compact_rollup(spark, sf001).collect()
    keyless = pack(read_trips(spark, table_path(sf001, "taxi_trips")), TAXI.with_keys())
    rows_equal([tuple(r) for r in got], [tuple(r) for r in keyless.collect()])


def test_array_totals_equal_raw_sums(spark, odd):
    tot = {(r.vendorID, r.puLocationId, r.activity_month): r
           for r in trips.vendor_zone_compact(spark, odd).select(
               "vendorID", "puLocationId", "activity_month",
               F.aggregate("daily_trip_counts_array", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"),
               F.aggregate("daily_fare_amounts_array", F.lit(0.0), lambda a, x: a + x).alias("fare")).collect()}
    raw = (read_trips(spark, table_path(odd, "taxi_trips")).where("tpepPickupDateTime IS NOT NULL")
           .groupBy("vendorID", "puLocationId", F.trunc(F.to_date(TAXI.time_col), "MM").alias("m"))
           .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fareAmount"), F.lit(0.0)).alias("fare"))
           .collect())
    assert len(raw) == len(tot)
    for r in raw:
        t = tot[(r.vendorID, r.puLocationId, r.m)]
        assert t.n == r.n and abs(t.fare - r.fare) < 1e-6


def test_telemetry_compact_law(spark, odd):
    packed = telemetry.telemetry_compact(spark, odd).select(
        "device_id", "activity_month",
        F.aggregate("daily_reading_counts_array", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"),
        F.aggregate("daily_reading_sums_array", F.lit(0.0), lambda a, x: a + x).alias("s"))
    daily = telemetry.telemetry_daily_fact(spark, odd).where("reading_date IS NOT NULL").groupBy(
        "device_id", "activity_month").agg(F.sum("reading_count").alias("n"),
                                           F.coalesce(F.sum("total_reading"), F.lit(0.0)).alias("s"))
    rows_equal([tuple(r) for r in packed.collect()], [tuple(r) for r in daily.collect()])


def test_series_strings_round_trip(spark, odd):
    back = trips.series_strings_roundtrip(spark, odd)
    packed = trips.compact(spark, odd)
    rounded = packed.select("vendorID", "activity_month", TAXI.flags_array,
                            *[F.col(m.array) if m.dtype == "bigint"
                              else F.transform(m.array, lambda x: F.round(x, 2)).alias(m.array)
                              for m in TAXI.measures])
    rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in rounded.collect()], places=9)
    s = trips.series_strings(spark, odd).collect()
    for r in s:
        for v in r[2:]:
            assert v.count(",") == 30 and "E" not in v


def test_rollup_levels_add_up(spark, sf001):
    rows = trips.monthly_totals_rollup(spark, sf001).collect()
    total = [r for r in rows if r.level == "all"][0]
    vendors = [r for r in rows if r.level == "vendor"]
    assert sum(r.trip_count for r in vendors) == total.trip_count
    assert total.vendorID is None and total.year is None
    years = [r for r in rows if r.level == "vendor_year"]
    assert sum(r.active_days for r in years) == total.active_days


def test_month_over_month_needs_the_adjacent_month(spark, sf001):
    rows = trips.month_over_month_change(spark, sf001).collect()
    have = {(r.vendorID, r.activity_month): r.trip_count for r in rows}
    for r in rows:
        m = r.activity_month
        prev = (m.replace(year=m.year - 1, month=12) if m.month == 1 else m.replace(month=m.month - 1))
        assert r.prev_trip_count == have.get((r.vendorID, prev))


def test_diff_of_identical_builds_is_empty(spark, sf001):
    from slotpack.operators.reconcile import compact_diff
    c = trips.compact(spark, sf001)
    assert compact_diff(c, c, TAXI).count() == 0
    changed = trips.compact_table_diff(spark, sf001).collect()
    assert changed and all(r.status in ("added", "changed") for r in changed)
    assert all(r.changed_slots == 31 for r in changed if r.status == "added")


def test_borough_rollup_matches_raw(spark, odd):
    got = {(r.borough, r.trip_date): r.trip_count for r in trips.borough_daily_rollup(spark, odd).collect()}
    zones = spark.read.parquet(table_path(odd, "taxi_zones")).select(
        F.col("locationId").alias("puLocationId"), "borough")
    raw = (read_trips(spark, table_path(odd, "taxi_trips")).where("tpepPickupDateTime IS NOT NULL")
           .join(zones, "puLocationId", "left")
           .groupBy("borough", F.to_date(TAXI.time_col).alias("d")).count().collect())
    assert {(r.borough, r.d): r["count"] for r in raw} == got


def test_seasonal_forecast_accuracy_equals_plain_python(spark, sf0001):
    days = {(r["vendorID"], r["trip_date"]): r["trip_count"] for r in trips.calendar_days(spark, sf0001).collect()}
    months = {(v, d.replace(day=1)) for v, d in days}
    expected = {}
    for v, m in months:
        before = (m - timedelta(1)).replace(day=1)
        if (v, before) not in months:
            continue
        own = [(d, n) for (w, d), n in days.items() if w == v and d.replace(day=1) == m]
        past = [(d, n) for (w, d), n in days.items() if w == v and d.replace(day=1) == before]
        ahead = {k: mean(n for d, n in past if d.weekday() == k) for k in range(7)}
        missed, actual = sum(abs(ahead[d.weekday()] - n) for d, n in own), sum(n for _, n in own)
        expected[v, m] = (len(own), actual, sum(ahead[d.weekday()] for d, _ in own), missed / len(own), missed / actual)
    got = {(r[0], r[1]): tuple(r)[2:] for r in trips.weekday_seasonal_forecast_accuracy(spark, sf0001).collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_are_as_good_as_the_seasonal_ones(spark, scale):
    root = data_dir(scale)
    seasonal = {r["vendorID"]: r["mean_absolute_error"] * r["days"] for r in
                trips.weekday_seasonal_forecast_accuracy(spark, root).where("activity_month = '2020-12-01'").collect()}
    ahead = {(r[0], r[1]): r[2] for r in trips.daily_trip_forecast(spark, root, "2020-12-01").collect()}
    actual = trips.calendar_days(spark, root).where("activity_month = '2020-12-01'").collect()
    missed = sum(abs(ahead[r["vendorID"], r["trip_date"]] - r["trip_count"]) for r in actual if r["vendorID"] in seasonal)
    assert missed <= 1.1 * sum(seasonal.values())
