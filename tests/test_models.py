"""Forecast, learned day scores and sampled estimates: held-out accuracy and brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from slotpack.operators import forecast
from slotpack.plans import trips
from slotpack.spec import TAXI


def test_forecast_beats_simpler_guesses_on_a_held_out_month(spark, sf001):
    days = trips.calendar_days(spark, sf001).select("vendorID", "trip_date", "trip_count").toPandas()
    days["trip_date"] = days.trip_date.astype("datetime64[s]")
    got = trips.daily_trip_forecast(spark, sf001, first_day="2020-12-01").toPandas()
    got["trip_date"] = got.trip_date.astype("datetime64[s]")
    j = got.merge(days, on=["vendorID", "trip_date"])
    assert len(j) >= 31
    past = days[(days.trip_date >= "2019-01-01") & (days.trip_date < "2020-12-01")]
    mean = j.vendorID.map(past.groupby("vendorID").trip_count.mean())
    error = (j.forecast_trips - j.trip_count).abs().mean()
    assert error < j.trip_count.mean()
    assert error <= 1.25 * (mean - j.trip_count).abs().mean()


def test_forecast_has_every_day_for_every_vendor_with_history(spark, sf001):
    rows = trips.daily_trip_forecast(spark, sf001).toPandas()
    vendors = trips.calendar_days(spark, sf001).where(
        "trip_date BETWEEN '2019-01-01' AND '2020-12-31'").select("vendorID").distinct().count()
    assert len(rows) == 31 * vendors and (rows.forecast_trips >= 0).all()


def test_constant_history_is_forecast_at_that_level(spark):
    days = spark.sql("SELECT 1 vendorID, d trip_date, 7L trip_count FROM "
                     "(SELECT explode(sequence(date'2020-03-01', date'2020-04-30')) d) "
                     "UNION ALL SELECT 1, date'2088-01-01', 900L")
    got = forecast.weekday_forecast(days, TAXI, "trip_count", "2021-01-01", "2019-01-01")
    assert {r["forecast"] for r in got.collect()} == {7.0} and got.count() == 31


def test_sampled_estimates_keep_every_group(spark, sf001):
    sampled = trips.sampled_monthly_trip_estimate(spark, sf001, fraction=0.001)
    packed = trips.monthly_totals(spark, sf001)
    assert sampled.count() == packed.count()
    assert sampled.where("est_trips_stderr <= 0").count() == 0


def test_robust_scores_match_brute_force(spark, odd):
    rows = trips.learned_day_anomalies(spark, odd).toPandas()
    cal = trips.calendar_days(spark, odd).select("vendorID", "trip_date", "trip_count").toPandas()
    cal["weekday"] = [d.isoweekday() for d in cal.trip_date]
    cal["vendorID"] = cal.vendorID.fillna(-1)
    rows["vendorID"] = rows.vendorID.fillna(-1)
    assert len(rows) == len(cal)

    def lower_median(values):
        v = np.sort(np.asarray(values, dtype=float))
        return v[max(math.ceil(0.5 * len(v)) - 1, 0)]

    for (v, wd), g in cal.groupby(["vendorID", "weekday"]):
        med = lower_median(g.trip_count)
        mad = lower_median(np.abs(g.trip_count - med))
        got = rows[(rows.vendorID == v) & (rows.weekday == wd)]
        assert np.allclose(got.expected, med)
        assert np.allclose(got.scale, 1.4826 * mad)
        for _, r in got.iterrows():
            resid = abs(r.trip_count - med)
            want = resid / (1.4826 * mad) if mad > 0 else (0.0 if resid == 0 else math.inf)
            assert r.score == want or abs(r.score - want) < 1e-9
            assert r.is_anomaly == (want > 3.5)


def test_sampled_estimates_within_five_standard_errors(spark, sf001):
    est = {(r.vendorID, r.activity_month): r for r in trips.sampled_monthly_trip_estimate(spark, sf001).collect()}
    exact = (trips.trips(spark, sf001).where(F.col(TAXI.time_col).isNotNull())
             .groupBy("vendorID", F.trunc(F.to_date(TAXI.time_col), "MM").alias("m")).count().collect())
    checked = 0
    for r in exact:
        e = est.get((r.vendorID, r.m))
        if r["count"] >= 200:
            assert e is not None
            assert abs(e.est_trips - r["count"]) <= 5 * max(e.est_trips_stderr, 1.0)
            checked += 1
    assert checked > 0
